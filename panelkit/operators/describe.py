"""Descriptive operators: counts, category shares, summary statistics and chart data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.ranks import exact_quantiles
from panelkit.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def group_count(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per key combination; a NULL key part is its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))


def category_shares(
    df: DataFrame, keys: Sequence[str], col: str, labels: dict[str, str], known_col: str | None = None
) -> DataFrame:
    """Share of rows equal to each label among rows where ``col`` is not NULL.

    ``labels`` maps output column to label.  Labels not listed count in the
    denominator only; a group without any non-NULL value gets NULL shares.
    All buffers are counts, so the aggregate combines map-side before the shuffle.
    """
    known = F.count(F.col(col))
    aggs: list[Column] = [known.alias("__known")]
    for out, label in labels.items():
        aggs.append(F.count(F.when(F.col(col) == F.lit(label), True)).alias(f"__n_{out}"))
    grouped = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    if known_col:
        cols.append(F.col("__known").cast("bigint").alias(known_col))
    cols += [
        F.when(F.col("__known") > 0, F.col(f"__n_{out}") / F.col("__known")).alias(out) for out in labels
    ]
    return grouped.select(*cols)


def _long_values(df: DataFrame, cols: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name_col, value_col
    )


def summary_statistics(
    df: DataFrame,
    cols: Sequence[str],
    exact: bool = True,
    accuracy: int = 10_000,
    name_col: str = "column",
) -> DataFrame:
    """Per column: n, min, p25, median, mean, sd, p75, max over its non-NULL values.

    ``exact=True`` interpolates quartiles between order statistics (position
    (n - 1) q), found by rank over ranges of values, so no task holds a whole
    column.  ``exact=False`` takes one pass with a mergeable quantile sketch
    whose rank error is at most n / ``accuracy``.
    """
    long = _long_values(df, cols, name_col, "__v")
    return summarize(long, [name_col], "__v", exact=exact, accuracy=accuracy)


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Grouped n, min, quartiles, mean, sample sd and max of ``value`` (NULLs skipped)."""
    v = F.col(value)
    names = ["p25", "median", "p75"]
    aggs = [
        F.count(v).cast("bigint").alias("n"),
        F.min(v).cast("double").alias("min"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"),
        F.max(v).cast("double").alias("max"),
    ]
    if exact:
        # Read by the plain aggregate and by the search for ranks: computed once.
        df = materialize(df.select(*keys, value), "summary-values")
        quartiles = exact_quantiles(df, keys, value, QUARTILES, names)
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"q.{k}")) for k in keys]
        grouped = df.groupBy(*keys).agg(*aggs).alias("s").join(quartiles.alias("q"), same, "left").select("s.*", *names)
    else:
        sketch = F.percentile_approx(v, list(QUARTILES), accuracy).alias("__q")
        grouped = df.groupBy(*keys).agg(*aggs, sketch).withColumns(
            {name: F.col("__q")[i].cast("double") for i, name in enumerate(names)}
        )
    return grouped.select(
        *keys, "n", "min", "p25", "median", "mean", F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "p75", "max"
    )


def stacked_bands(
    counts: DataFrame, facet_keys: Sequence[str], category: str, n_col: str = "n"
) -> DataFrame:
    """Lower and upper band of each category in a stacked area chart.

    Within each facet, categories are stacked in descending order (NULL last);
    ``ymax`` is the running sum of counts and ``ymin = ymax - n``.  The window
    runs over already aggregated counts.
    """
    w = (
        Window.partitionBy(*facet_keys)
        .orderBy(F.col(category).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ymax = F.sum(n_col).over(w).cast("bigint")
    return counts.withColumn("ymax", ymax).withColumn("ymin", (F.col("ymax") - F.col(n_col)).cast("bigint"))


def histogram(
    values: DataFrame, group: str, value: str, bins: int = 30, edge_slack: float = 0.0
) -> DataFrame:
    """One histogram per group on shared, centred bins, with counts and densities.

    ``width = (max - min) / (bins - 1)`` over all groups, bin ``b = ceil(x / width - 0.5)``
    with centre ``b * width``.  Every group gets every bin between the lowest and
    the highest used one, empty bins with count 0.  ``density = count / (group
    size * width)``; with a single bin (all values equal) the width is zero, the
    bin is 0 at the common value and the density is NULL.  Only the global min and
    max reach the driver.  ``edge_slack``, in bin widths, keeps values that rounding
    pushed just over an edge in the lower bin.
    """
    v = F.col(value)
    shift = 0.5 + edge_slack
    data = values.filter(v.isNotNull()).select(group, v.alias("__x"))
    lo, hi = data.agg(F.min("__x"), F.max("__x")).first()
    if lo is None:
        return values.sparkSession.createDataFrame(
            [], f"{group} int, bin bigint, center double, count bigint, density double"
        )
    width = (hi - lo) / (bins - 1) if hi > lo else 0.0
    if width > 0:
        bin_expr = F.ceil(F.col("__x") / F.lit(width) - F.lit(shift)).cast("bigint")
    else:
        bin_expr = F.lit(0).cast("bigint")
    binned = data.withColumn("bin", bin_expr)
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count"))
    sizes = binned.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    # Bins are monotone in x, so the lowest and highest used bins are those of min and max.
    if width > 0:
        b_lo, b_hi = math.ceil(lo / width - shift), math.ceil(hi / width - shift)
    else:
        b_lo = b_hi = 0
    grid = sizes.select(group, "__size", F.explode(F.sequence(F.lit(b_lo).cast("bigint"), F.lit(b_hi).cast("bigint"))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left").withColumn(
        "count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    )
    center = F.col("bin") * F.lit(width) if width > 0 else F.lit(lo)
    density = (
        F.col("count") / (F.col("__size") * F.lit(width)) if width > 0 else F.lit(None).cast("double")
    )
    return out.select(
        group, "bin", center.cast("double").alias("center"), "count", density.cast("double").alias("density")
    )


def scale_to_max(df: DataFrame, col: str, out_col: str, min_relative: float) -> DataFrame:
    """Divide ``col`` by its overall maximum and keep rows at or above ``min_relative``.

    The maximum is one number, computed first and passed back as a literal.
    """
    top = df.agg(F.max(col)).first()[0]
    if top is None:
        return df.withColumn(out_col, F.lit(None).cast("double")).limit(0)
    return df.withColumn(out_col, F.col(col) / F.lit(float(top))).filter(F.col(out_col) >= F.lit(min_relative))


def binned_scatter(
    df: DataFrame, group: str, x: str, y: str, x_width: float, y_width: float
) -> DataFrame:
    """Scatter reduced to grid cells: rows, mean x and mean y per (group, xbin, ybin)."""
    data = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    return (
        data.withColumn("xbin", F.floor(F.col(x) / F.lit(x_width)).cast("bigint"))
        .withColumn("ybin", F.floor(F.col(y) / F.lit(y_width)).cast("bigint"))
        .groupBy(group, "xbin", "ybin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
        )
    )
