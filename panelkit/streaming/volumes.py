"""Chained volume indices of every activity and territory, kept up to date while figures stream in.

Each micro-batch appends its figures to a table and works out anew the indices of
the series that it touches.  A new year adds to the chain; a late or revised
figure changes every later year.  Either way the series is written again with the
number of the batch, and readers take each year's rows of the highest number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import parse_decimal
from panelkit.operators.clean import latest_revision
from panelkit.operators.series import chain_index, first_difference
from panelkit.plans.indicators import PARSE_SQL
from panelkit.plans.labels import CONSTANT_PRICES, EXCLUDED_REGION_CODE
from panelkit.session import path_exists, scratch_path
from panelkit.sources.tables import INDICATOR_OBS, table_files

SERIES = ["kind_of_activity", "territory"]
VALUES = ["factor", "chain_index", "log_index", "diff_log_index"]
FIGURES = "kind_of_activity string, territory string, year int, id bigint, okato string, factor double, batch bigint"
UPDATES = ("kind_of_activity string, territory string, year int, okato string, "
           "factor double, chain_index double, log_index double, diff_log_index double, batch bigint")


def chained_figures(figures: DataFrame) -> DataFrame:
    """Indices of the latest figure of each series and year; years without a usable one have no values."""
    now = latest_revision(figures, [*SERIES, "year"], "id", {"okato": "okato", "factor": "factor"}, SERIES)
    # a missing factor acts as no growth, and a missing log would break the difference to the year before
    usable = now.withColumn("factor", F.when(F.col("okato").isNotNull(), F.col("factor")))
    known = chain_index(usable.where("factor is not null"), SERIES, "year", "factor", "chain_index", "log_index")
    return first_difference(known, SERIES, "year", "log_index", "diff_log_index").select(*SERIES, "year", "okato", *VALUES)


def update_indices(batch: DataFrame, number: int, work_dir: str) -> None:
    """Add a batch of figures to the table, and write the indices of its series; a batch that comes again replaces itself."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{work_dir}/figures/batch={number}")
    figures = spark.read.schema(FIGURES).parquet(f"{work_dir}/figures").where(F.col("batch") <= number)
    if number:
        touched = figures.where(F.col("batch") == number).select(*SERIES).distinct()
        figures = figures.join(touched, SERIES, "leftsemi")
    chained_figures(figures).write.mode("overwrite").parquet(f"{work_dir}/updates/batch={number}")


def read_indices(spark: SparkSession, work_dir: str) -> DataFrame:
    """The indices as of the last update; the excluded region is left out."""
    if not path_exists(spark, f"{work_dir}/updates"):
        return spark.createDataFrame([], UPDATES).drop("okato", "batch")
    updates = spark.read.schema(UPDATES).parquet(f"{work_dir}/updates")
    # a year that a revision made unusable is missing from the newest batch of its series
    newest = updates.groupBy(*SERIES).agg(F.max("batch").alias("batch"))
    return updates.join(newest, [*SERIES, "batch"]).where(~F.col("okato").startswith(EXCLUDED_REGION_CODE)).select(*SERIES, "year", *VALUES)


def stream_indices(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet", files_per_trigger: int = 1_000
) -> DataFrame:
    """Take all new files of a folder of indicator rows into the indices under ``work_dir``.

    Files may come in any order and hold rows that came before.  Spark's
    checkpoint remembers the files read and the number of each batch, so a
    restart goes on where the last run stopped.
    """
    stream = (
        spark.readStream.schema(INDICATOR_OBS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
        .where(F.col("units").contains(CONSTANT_PRICES))
        .select(*SERIES, "year", "id", "okato", (parse_decimal("value") / 100).alias("factor"))
    )
    stream.writeStream.foreachBatch(lambda batch, number: update_indices(batch, number, work_dir)).option(
        "checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return read_indices(spark, work_dir)


def stream_volume_indices(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Chained volume index of every activity and territory, maintained from a stream of the indicator rows."""
    source, files = table_files(spark, base_dir, "indicator_obs")
    return stream_indices(spark, source, work_dir or scratch_path(spark, "volume_indices"), file_glob=files)


STREAM_VOLUME_INDICES_SQL = f"""
WITH f AS (SELECT kind_of_activity, territory, year, okato, ({PARSE_SQL}) / 100 AS factor FROM (
             SELECT *, row_number() OVER (PARTITION BY kind_of_activity, territory, year ORDER BY id DESC) AS __rn
             FROM indicator_obs WHERE units LIKE '%{CONSTANT_PRICES}%') WHERE __rn = 1),
c AS (SELECT *, product(factor) OVER (PARTITION BY kind_of_activity, territory ORDER BY year
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_index
      FROM f WHERE factor IS NOT NULL AND okato IS NOT NULL),
l AS (SELECT *, CASE WHEN chain_index > 0 THEN ln(chain_index) END AS log_index FROM c),
d AS (SELECT *, log_index - lag(log_index) OVER (PARTITION BY kind_of_activity, territory ORDER BY year) AS diff_log_index FROM l)
SELECT kind_of_activity, territory, year, factor, chain_index, log_index, diff_log_index
FROM d WHERE NOT starts_with(okato, '{EXCLUDED_REGION_CODE}')
"""
