"""Column expressions: number parsing, label recoding, dates and safe arithmetic."""

from panelkit.functions.dates import parse_year_month, year_to_date
from panelkit.functions.numbers import (
    DECIMAL_NUMBER_PATTERN,
    decimal_status,
    is_finite,
    parse_decimal,
    safe_log,
    safe_ratio,
)
from panelkit.functions.text import (
    MODEL_LABELS,
    MUN_TYPE_LABELS,
    code_prefix,
    recode,
    substring_range,
    text_from,
)

__all__ = [
    "DECIMAL_NUMBER_PATTERN",
    "MODEL_LABELS",
    "MUN_TYPE_LABELS",
    "code_prefix",
    "decimal_status",
    "is_finite",
    "parse_decimal",
    "parse_year_month",
    "recode",
    "safe_log",
    "safe_ratio",
    "substring_range",
    "text_from",
    "year_to_date",
]
