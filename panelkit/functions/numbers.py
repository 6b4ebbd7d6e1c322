"""Numbers published as text, and arithmetic that returns NULL instead of failing.

Statistics offices ship figures such as ``" 1.234,5 "``: padded, with ``.`` between
thousands and ``,`` as the decimal mark, and with ``NA``, ``-`` or ``…`` for missing
figures.  Spark's casts accept forms that are not numbers here (``1d``, ``1e5``,
``Infinity``), so the text is checked against a strict pattern before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional decimal comma followed by digits (after dropping '.').
DECIMAL_NUMBER_PATTERN = r"^[+-]?[0-9]+(,[0-9]+)?\z"

# Text that stands for "no figure" rather than a malformed one.
MISSING_MARKS = ("NA", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str, group_mark: str = ".", decimal_mark: str = ",") -> Column:
    """Parse decimal-comma text to double; anything that is not a plain number is NULL."""
    trimmed = F.trim(_col(c))
    digits = F.replace(trimmed, F.lit(group_mark), F.lit("")) if group_mark else trimmed
    pattern = DECIMAL_NUMBER_PATTERN if decimal_mark == "," else r"^[+-]?[0-9]+(\.[0-9]+)?\z"
    normalised = F.replace(digits, F.lit(decimal_mark), F.lit(".")) if decimal_mark != "." else digits
    return F.when(digits.rlike(pattern), normalised.try_cast("double"))


def decimal_status(c: Column | str) -> Column:
    """'null' for NULL, 'NA' or blank text; 'ok' when :func:`parse_decimal` succeeds; else 'bad'."""
    trimmed = F.trim(_col(c))
    return (
        F.when(trimmed.isNull() | trimmed.isin(*MISSING_MARKS), F.lit("null"))
        .when(parse_decimal(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def safe_log(c: Column | str) -> Column:
    """Natural log, NULL for NULL, zero or negative input (never -Infinity)."""
    x = _col(c)
    return F.when(x > 0, F.log(x))


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``scale * num / den``; NULL when either side is NULL or the denominator is zero."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n * F.lit(scale) / d)


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
