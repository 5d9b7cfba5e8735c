"""Column -> Column building blocks: text clean-up and field mappers."""

from loadbay.functions.text import WHITESPACE, strip_ws, norm_upper, norm_lower, is_blank
from loadbay.functions.fields import (
    copy_text, parse_decimal, parse_int32, option_code, concat_key, is_present,
    decimal_text,
)
from loadbay.functions.actions import ACTIONS, normalize_action, is_known_action

__all__ = [
    "WHITESPACE", "strip_ws", "norm_upper", "norm_lower", "is_blank",
    "copy_text", "parse_decimal", "parse_int32", "option_code", "concat_key",
    "is_present", "decimal_text", "ACTIONS", "normalize_action", "is_known_action",
]
