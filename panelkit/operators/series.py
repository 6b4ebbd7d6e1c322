"""Time-series operators within each entity: chained indices, differences and lags.

All windows are partitioned by the entity (and series) keys, never by period:
a few periods would otherwise make a few huge tasks.  Callers reduce raw rows to
one row per (entity, period) first, so a window partition holds one entity's
periods only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import safe_log


def _window(keys: Sequence[str], time: str):
    return Window.partitionBy(*keys).orderBy(time)


def chain_index(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    factor: str,
    index_col: str = "index",
    log_col: str | None = "log_index",
) -> DataFrame:
    """Running product of ``factor`` per entity in time order, and its natural log.

    Rows with a NULL factor must be dropped before, so a missing year acts as no
    growth.  A zero factor makes every later index 0 (its log NULL): the product
    is taken directly, never as ``exp(sum(log))``, which would skip the zero.
    """
    w = _window(keys, time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.withColumn(index_col, F.product(F.col(factor)).over(w))
    if log_col:
        out = out.withColumn(log_col, safe_log(index_col))
    return out


def first_difference(
    df: DataFrame, keys: Sequence[str], time: str, col: str, out_col: str, gap_col: str | None = None
) -> DataFrame:
    """Value minus the value on the previous row of the same entity (by row, across gaps)."""
    w = _window(keys, time)
    out = df.withColumn(out_col, F.col(col) - F.lag(col, 1).over(w))
    if gap_col:
        out = out.withColumn(gap_col, (F.col(time) - F.lag(time, 1).over(w)).cast("int"))
    return out


def panel_lag(
    df: DataFrame, keys: Sequence[str], time: str, col: str, out_col: str, periods: int = 1
) -> DataFrame:
    """The same entity's value exactly ``periods`` periods earlier; NULL after a gap.

    A range frame on the integer period picks the row at ``time - periods`` only,
    which differs from a row shift whenever a period is missing.
    """
    w = _window(keys, time).rangeBetween(-periods, -periods)
    return df.withColumn(out_col, F.max(col).over(w))


def previous_observed(
    df: DataFrame, keys: Sequence[str], time: str, col: str, prev_time_col: str, change_col: str
) -> DataFrame:
    """Previous observed period of the entity and the change of ``col`` against it."""
    w = _window(keys, time)
    return df.withColumn(prev_time_col, F.lag(time, 1).over(w)).withColumn(
        change_col, F.col(col) - F.lag(col, 1).over(w)
    )


def state_spells(df: DataFrame, entity: str, time: str, state: str) -> DataFrame:
    """Longest runs of consecutive periods in which an entity keeps one state.

    ``df`` has one row per (entity, period) and no NULL state; a missing period
    ends a run.  Returns ``entity``, ``state``, ``first``, ``last`` and ``next``,
    the state right after the run (NULL if the entity has no row there).

    Within one state, the period minus the row's number stays the same as long as
    no period is missing, which names the run.
    """
    following = F.max(state).over(_window([entity], time).rangeBetween(1, 1))
    run = F.col(time) - F.row_number().over(_window([entity, state], time))
    return (
        df.select(entity, time, state, following.alias("__next"), run.alias("__run"))
        .groupBy(entity, state, "__run")
        .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.max_by("__next", time).alias("next"))
        .drop("__run")
    )
