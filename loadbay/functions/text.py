"""Text normalisation shared by mappers, checks and reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# White space for trimming: the ASCII control characters and the space,
# U+0000 to U+0020. Non-breaking and other Unicode spaces are kept.
WHITESPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing U+0000..U+0020; NULL stays NULL."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def norm_upper(c: Column | str) -> Column:
    """Trim white space and upper-case, so case and padding don't matter."""
    return F.upper(strip_ws(c))


def norm_lower(c: Column | str) -> Column:
    """Trim white space and lower-case."""
    return F.lower(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or a value that is empty after trimming white space."""
    return _col(c).isNull() | (strip_ws(c) == F.lit(""))
