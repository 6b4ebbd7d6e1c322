"""Label recoding and fixed-width code fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Governance models of municipalities as published, with English labels
# (the city-manager label is spelled this way in the source data).
MODEL_LABELS: tuple[tuple[str, str], ...] = (
    ("Избираемый мэр", "Elected mayor"),
    ("Сити-менджер", "City manager"),
    ("Назначаемый мэр", "Appointed mayor"),
)

# Municipality types as published, with English labels.
MUN_TYPE_LABELS: tuple[tuple[str, str], ...] = (
    ("Городской округ, городской округ с внутригородским делением", "City"),
    ("Муниципальный район", "Municipal district"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, pairs: Sequence[tuple[str, str]], regex: bool = False) -> Column:
    """Apply replacements in order; every occurrence is replaced, other text passes.

    Literal substring replacement by default, case-sensitive; ``regex=True`` treats
    each source as a Java regular expression.  NULL stays NULL.
    """
    out = _col(c)
    for source, target in pairs:
        if regex:
            out = F.regexp_replace(out, source, target)
        else:
            out = F.replace(out, F.lit(source), F.lit(target))
    return out


def substring_range(c: Column | str, start: int, stop: int) -> Column:
    """Characters ``start``..``stop`` (1-based, inclusive); NULL stays NULL."""
    return F.substring(_col(c), start, stop - start + 1)


def text_from(c: Column | str, start: int) -> Column:
    """Characters from ``start`` (1-based) to the end, untrimmed."""
    return F.substr(_col(c), F.lit(start))


def code_prefix(c: Column | str, width: int = 2) -> Column:
    """Leading ``width`` characters of a territorial code, kept as text (leading zeros stay)."""
    return F.substring(_col(c), 1, width)
