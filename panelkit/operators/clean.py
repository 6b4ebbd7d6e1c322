"""Cleaning operators: latest revisions, exact repeats, incomplete rows, duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_revision(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: dict[str, Column | str],
    series: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``.

    Rows are first dealt over tasks by ``series``, some of the keys (all by
    default).  Keys are nearly unique, so grouping before the shuffle would hold
    a task's whole input and drop next to nothing.  Rows of a series lie together
    and compress well, and later windows over it need no other shuffle.  Exact
    repeats of a row (equal order values) give the same answer, so no separate
    distinct pass is needed.  A NULL value on the latest row stays NULL; it does
    not fall back to an older revision.

    ``tasks`` is the number of tasks; by default Spark's setting limits it, and
    with it a task's share grows with the table.
    """
    named = {name: F.col(c) if isinstance(c, str) else c for name, c in columns.items()}
    rows = df.select(*keys, F.col(order_col).alias("__order"), *[c.alias(f"__{name}") for name, c in named.items()])
    return rows.repartition(*([tasks] if tasks else []), *(series or keys)).groupBy(*keys).agg(
        F.max("__order").alias(order_col), *[F.max_by(f"__{name}", "__order").alias(name) for name in named])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove fully identical rows (NULLs compare equal)."""
    return df.distinct()


def distinct_in_parts(df: DataFrame, series: Sequence[str], first: str) -> DataFrame:
    """Remove fully identical rows of a large table in which few rows repeat.

    Rows are dealt over tasks by ``series``, so that like rows lie together and
    compress well, and are compared in sorted order, by the column ``first``
    before all others, so no task holds a table of all its rows.
    """
    same = Window.partitionBy(first, *[c for c in df.columns if c != first]).orderBy(first)
    return df.repartition(*series).withColumn("__copy", F.row_number().over(same)).filter("__copy = 1").drop("__copy")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (all by default); infinities stay."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def duplicate_key_rows(df: DataFrame, keys: Sequence[str], count_col: str = "n_key", series: Sequence[str] | None = None) -> DataFrame:
    """Every row whose key occurs on two or more rows, with the key's row count.

    NULL parts of a key are equal.  Rows are dealt over tasks once, by
    ``series``, some of the keys (all by default), and counted there in sorted
    order, so no task holds a table of all its keys.
    """
    counted = df.repartition(*(series or keys)).withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.filter(F.col(count_col) > 1)
