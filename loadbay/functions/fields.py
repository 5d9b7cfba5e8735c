"""Scalar field mappers: each turns one or more raw text columns into one
typed entity field. All are built-in expressions, so they stay inside
whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType

from loadbay.functions.text import _col, strip_ws

# A decimal numeral: optional sign, ASCII digits with at most one point,
# optional exponent. Anything else (thousands separators, currency, '_')
# is not a number.
DECIMAL_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The usual case, without an exponent.
PLAIN_NUMERAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
# Numerals with an exponent whose value is 0 at any usual scale: zero itself, and
# those with more places after the point than they have digits. A decimal of
# that scale would overflow or take very long to round.
VANISHING_NUMERAL = (r"^[+-]?(?:(?:0+\.?0*|\.0+)[eE][+-]?[0-9]+"
                     r"|(?=.{1,5000}$)(?:[0-9]+\.?[0-9]*|\.[0-9]+)[eE]-0*[1-9][0-9]{4,})$")
# A plain integer: optional sign and ASCII digits only.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"


def copy_text(c: Column | str) -> Column:
    """Copy a column unchanged: no trimming, no change of case, NULL stays NULL."""
    return _col(c)


def decimal_text(c: Column | str) -> Column:
    """The decimal-comma text normalised for reading: every ',' becomes '.'
    and outer white space is removed."""
    return strip_ws(F.translate(_col(c), ",", "."))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Read decimal-comma text as ``decimal(precision, scale)``.

    The value is rounded half away from zero to ``scale`` places. Text that
    is not a decimal numeral, or too large for the type, gives NULL instead
    of failing the job, and the raw text stays in its own column.
    """
    text = decimal_text(c)
    kind = DecimalType(precision, scale)
    return (F.when(text.rlike(PLAIN_NUMERAL), text.try_cast(kind))
            .when(text.rlike(VANISHING_NUMERAL), F.lit(0).cast(kind))
            .when(text.rlike(DECIMAL_NUMERAL), text.try_cast(kind)))


def parse_int32(c: Column | str) -> Column:
    """Read integer text as a 32-bit int: optional sign and digits, outer
    white space ignored; anything else or out of range gives NULL."""
    text = strip_ws(c)
    return F.when(text.rlike(INTEGER_NUMERAL), text.try_cast(IntegerType()))


def option_code(c: Column | str, mapping: Mapping[str, int],
                code_type: DataType = IntegerType()) -> Column:
    """Map a label to its option-set code by exact, case-sensitive match.

    ``mapping`` is a job's own small label -> code dictionary and becomes one
    literal map. An unknown or NULL label gives NULL. Option sets kept in a
    table are joined instead (see ``operators.mapping.join_option_set``).
    """
    if not mapping:
        return F.lit(None).cast(code_type)
    pairs = []
    for label, code in mapping.items():
        pairs += [F.lit(label), F.lit(code).cast(code_type)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def concat_key(*cols: Column | str, sep: str = "") -> Column:
    """Join values in order into a key. NULL parts are skipped and an all-NULL
    key is ''. With the default empty separator different pairs can collide,
    e.g. ('1', '23') and ('12', '3'); pass ``sep`` to avoid that."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def is_present(c: Column | str) -> Column:
    """A required field is present if it is non-NULL and, as text, not empty
    after trimming spaces (U+0020 only)."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col.cast("string")) != F.lit(""))
