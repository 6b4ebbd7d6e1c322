"""Year and year-month text to dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted year-month spellings: 1975M01 and 1975-01.
_YEAR_MONTH = r"^([0-9]{4})(M|-)(0[1-9]|1[0-2])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_to_date(c: Column | str) -> Column:
    """1 January of the given year."""
    return F.make_date(_col(c), F.lit(1), F.lit(1))


def parse_year_month(c: Column | str) -> Column:
    """First day of the month named by ``yyyyMmm`` or ``yyyy-mm``; other text gives NULL."""
    x = _col(c)
    ok = x.rlike(_YEAR_MONTH)
    year = F.regexp_extract(x, _YEAR_MONTH, 1).cast("int")
    month = F.regexp_extract(x, _YEAR_MONTH, 3).cast("int")
    return F.when(ok, F.make_date(year, month, F.lit(1)))
