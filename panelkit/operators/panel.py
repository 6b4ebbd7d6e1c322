"""Panel operators: key validation, dimensions, ordering, factor levels and wide joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import materialize


class PanelKeyError(ValueError):
    """Raised in strict mode when a declared panel has NULL or duplicate keys."""


def validate_keys(df: DataFrame, entity: str, time: str, strict: bool = False) -> DataFrame:
    """One report row: n_rows, n_null_keys, n_duplicate_keys, n_duplicate_rows, valid.

    Reduced to one row on the executors (a grouped count, then a global sum), so
    only the report reaches the driver.  ``strict=True`` runs it and raises on
    any violation.
    """
    per_key = df.groupBy(entity, time).agg(
        F.count(F.lit(1)).alias("n"),
    )
    per_key = per_key.withColumn("null_key", F.col(entity).isNull() | F.col(time).isNull())
    report = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("null_key"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_keys"),
        F.count(F.when(~F.col("null_key") & (F.col("n") > 1), True)).cast("bigint").alias("n_duplicate_keys"),
        F.coalesce(F.sum(F.when(~F.col("null_key") & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("n_duplicate_rows"),
    )
    report = report.withColumn(
        "valid",
        (F.col("n_null_keys") == 0) & (F.col("n_duplicate_keys") == 0) & (F.col("n_duplicate_rows") == 0),
    )
    if strict:
        row = report.first()
        if not row["valid"]:
            raise PanelKeyError(
                f"panel ({entity}, {time}) is not valid: {row['n_null_keys']} null keys, "
                f"{row['n_duplicate_keys']} duplicate keys on {row['n_duplicate_rows']} rows"
            )
    return report


def panel_dimensions(df: DataFrame, entity: str, time: str) -> DataFrame:
    """Rows, entities, fewest and most rows per entity, distinct periods and balance."""
    per_entity = df.groupBy(entity).agg(F.count(F.lit(1)).alias("t_i"))
    ent = per_entity.agg(
        F.sum("t_i").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_entities"),
        F.min("t_i").cast("bigint").alias("min_periods"),
        F.max("t_i").cast("bigint").alias("max_periods"),
    )
    n_periods = df.select(time).distinct().count()
    return ent.select(
        "n_rows",
        "n_entities",
        "min_periods",
        "max_periods",
        F.lit(n_periods).cast("bigint").alias("n_periods"),
        ((F.col("min_periods") == F.lit(n_periods)) & (F.col("max_periods") == F.lit(n_periods))).alias("balanced"),
    )


def order_panel(df: DataFrame, entity: str, time: str, seq_col: str = "seq", count_col: str = "n_periods") -> DataFrame:
    """Number each entity's rows in time order (1-based) and count them."""
    w = Window.partitionBy(entity).orderBy(time)
    return df.withColumn(seq_col, F.row_number().over(w).cast("int")).withColumn(
        count_col, F.count(F.lit(1)).over(Window.partitionBy(entity)).cast("bigint")
    )


def encode_factor(
    df: DataFrame, col: str, level_col: str = "level", count_col: str = "n_rows", partitions: int | None = None
) -> DataFrame:
    """Distinct non-NULL values of ``col`` with 1-based levels in code-point order.

    Ranked without a global window: the distinct values are range-partitioned
    and numbered within each range; the ranges' sizes (one number per
    partition) give each range its offset.
    """
    levels = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # written once: ranges come from a sample, so a second run would cut them elsewhere
    ranged = materialize(levels.repartitionByRange(n, col).withColumn("__part", F.spark_partition_id()), "factor-levels")
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(col)))
    sizes = sorted((r[0], r[1]) for r in ranged.groupBy("__part").count().collect())
    offsets, total = {}, 0
    for part, size in sizes:
        offsets[part] = total
        total += size
    offset = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    base = F.element_at(offset, F.col("__part")) if offset is not None else F.lit(0)
    return local.select(col, (base + F.col("__local")).cast("int").alias(level_col), count_col)

