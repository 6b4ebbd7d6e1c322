"""Governance-model shares per region and year, maintained from a stream of municipal records.

Counts per (region, year) live in the streaming aggregation's state (kept in
the checkpoint), so a late record for an earlier year updates that year.  Each
micro-batch writes the groups it changed, tagged with its batch id; reading
takes each group's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import MODEL_LABELS, recode, text_from
from panelkit.plans.municipal import SHARE_COLUMNS
from panelkit.session import list_children, path_exists, scratch_path
from panelkit.sources.tables import MUNICIPAL_MODELS, table_files

KEYS = ["region_name", "year"]


def share_counts(records: DataFrame) -> DataFrame:
    """Known-model and per-label counts per region name and year (streaming or batch)."""
    labelled = records.select(
        text_from("region", 6).alias("region_name"), "year", recode("model", MODEL_LABELS).alias("model_eng")
    )
    return labelled.groupBy(*KEYS).agg(
        F.count("model_eng").alias("n_known"),
        *[F.count(F.when(F.col("model_eng") == F.lit(label), True)).alias(f"n_{out}") for out, label in SHARE_COLUMNS.items()],
    )


def _write_updates(df: DataFrame, epoch: int, table_dir: str) -> None:
    df.withColumn("batch", F.lit(epoch).cast("bigint")).write.mode("overwrite").parquet(f"{table_dir}/batch={epoch:012d}")


def read_shares(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current shares: each group's counts from the latest batch that updated it."""
    paths = [
        f"{table_dir}/{n}"
        for n in list_children(spark, table_dir)
        if n.startswith("batch=") and path_exists(spark, f"{table_dir}/{n}/_SUCCESS")
    ]
    cols = ["n_known", *[f"n_{o}" for o in SHARE_COLUMNS]]
    if not paths:
        return spark.createDataFrame(
            [], "region_name string, year int, share_city_manager double, share_elected double, share_appointed double"
        )
    rows = spark.read.parquet(*paths)
    latest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*cols), "batch").alias("c")).select(*KEYS, "c.*")
    return latest.select(
        *KEYS,
        *[F.when(F.col("n_known") > 0, F.col(f"n_{o}") / F.col("n_known")).alias(o) for o in SHARE_COLUMNS],
    )


def stream_shares(spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet",
                  files_per_trigger: int = 1_000) -> DataFrame:
    """Drain a folder of municipal record files through the stateful share aggregation."""
    table_dir, checkpoint = f"{work_dir}/table", f"{work_dir}/checkpoint"
    stream = (
        spark.readStream.schema(MUNICIPAL_MODELS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        share_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, epoch: _write_updates(df, epoch, table_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_shares(spark, table_dir)


def stream_municipal_shares(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Governance-model shares per region and year, maintained while records stream in."""
    source, files = table_files(spark, base_dir, "municipal_models")
    return stream_shares(spark, source, work_dir or scratch_path(spark, "municipal_stream"), file_glob=files)
