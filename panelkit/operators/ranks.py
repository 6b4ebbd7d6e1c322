"""Exact order statistics of groups of any size.

``percentile`` gathers all distinct values of a group in one task.  Here the
distinct values are dealt over tasks in ranges, the rows of each range are
counted, and only the ranges that hold a wanted rank are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str, ranks: Column) -> DataFrame:
    """``(keys..., total, rank, <value>)``: the values that stand at ``ranks`` of each group's sorted values.

    Ranks count from 0 over the rows whose ``value`` is not NULL, ``total`` of
    them in the group.  ``ranks`` is an ``array<bigint>`` expression that may use
    the column ``total``.  Equal values are counted before they are dealt out, so
    a value that most rows share costs one row.  NULL keys form a group.
    """
    keys = list(keys)
    # keys under fixed names, so that no column of the input can clash with the counts below
    names = [f"key{i}" for i in range(len(keys))] or ["key0"]
    columns = [F.col(k) for k in keys] or [F.lit(0)]
    counted = (
        df.where(F.col(value).isNotNull())
        .select(*[c.alias(n) for c, n in zip(columns, names)], F.col(value).alias("value"))
        .groupBy(*names, "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ordered = materialize(
        counted.repartitionByRange(*names, "value").withColumn("range", F.spark_partition_id()), "value-ranges"
    )
    group = Window.partitionBy(*names)
    ranges = (
        ordered.groupBy(*names, "range")
        .agg(F.sum("n").alias("size"))
        .withColumn("total", F.sum("size").over(group))
        .withColumn("before", F.sum("size").over(group.orderBy("range")) - F.col("size"))
        .withColumn("wanted", F.filter(F.array_distinct(ranks), lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size"))))
        .where(F.size("wanted") > 0)
    )
    same = [F.col(f"o.{n}").eqNullSafe(F.col(f"r.{n}")) for n in names]
    hit = ordered.alias("o").join(ranges.alias("r"), [*same, F.col("o.range") == F.col("r.range")]).select(
        "o.*", "total", "before", "wanted"
    )
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*names, "range").orderBy("value"))
    found = hit.withColumn("upto", upto).select(
        *names, "total", "value",
        F.explode(F.filter("wanted", lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))).alias("rank"),
    )
    return found.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], "total", "rank", F.col("value").alias(value))


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probabilities: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles of each group as columns ``names``, interpolated at position ``(n - 1) p`` between neighbours.

    Groups without a value have no row.
    """
    place = lambda p: (F.col("total") - 1) * F.lit(float(p))
    ranks = F.array(*[f(place(p)).cast("bigint") for p in probabilities for f in (F.floor, F.ceil)])
    at = values_at_ranks(df, keys, value, ranks)

    def quantile(p: float) -> Column:
        low, high = F.floor(place(p)), F.ceil(place(p))
        a = F.max(F.when(F.col("rank") == low, F.col(value)))
        b = F.max(F.when(F.col("rank") == high, F.col(value)))
        # the position depends on the group's total alone
        position = F.max(place(p))
        return F.when(a == b, a).otherwise((F.ceil(position) - position) * a + (position - F.floor(position)) * b)

    return at.groupBy(*keys).agg(*[quantile(p).cast("double").alias(n) for p, n in zip(probabilities, names)])
