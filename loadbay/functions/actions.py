"""Change actions as typed by senders: any case, padded with white space."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from loadbay.functions.text import norm_upper

# The actions a target table accepts.
ACTIONS = ("INSERT", "UPDATE", "DELETE")


def normalize_action(c: Column | str) -> Column:
    """Trim white space and upper-case; NULL stays NULL."""
    return norm_upper(c)


def is_known_action(c: Column | str) -> Column:
    """True if the normalised action is INSERT, UPDATE or DELETE (NULL -> False)."""
    return F.coalesce(normalize_action(c).isin(*ACTIONS), F.lit(False))
