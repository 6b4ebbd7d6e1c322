"""The latest figure of every regional series, kept up to date from deliveries or from a stream of files.

"Highest id wins" does not depend on the order of arrival, and a row that comes
twice changes nothing.  So rows are only ever appended, by Spark's own writers,
and one grouped ``max_by`` finds the latest ones on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import parse_decimal
from panelkit.operators.clean import latest_revision
from panelkit.session import path_exists, scratch_path
from panelkit.sources.tables import INDICATOR_OBS, read_table, table_files

SERIES_KEY = ["territory", "indicator", "kind_of_activity", "units", "year"]
TABLE = ("territory string, indicator string, kind_of_activity string, units string, year int, "
         "id bigint, okato string, value double")
#: Rows that one task sorts to find the latest, about.
TASK_ROWS = 500_000


def parsed(rows: DataFrame) -> DataFrame:
    """The columns of the kept table, with the value as a number."""
    return rows.select(*SERIES_KEY, "id", "okato", parse_decimal("value").alias("value"))


def latest(rows: DataFrame) -> DataFrame:
    """Of parsed rows, the one with the highest id per series and year; a larger table takes more tasks, not larger ones."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))
    found = latest_revision(rows, SERIES_KEY, "id", {"okato": "okato", "value": "value"}, SERIES_KEY[:-1], tasks)
    return found.select(*SERIES_KEY, "id", "okato", "value")


def merge_deliveries(spark: SparkSession, deliveries: dict[str, DataFrame], table_dir: str) -> DataFrame:
    """Add named deliveries of raw rows to the table, and return its latest rows.

    A delivery is one folder, complete or not there at all.  After a stop, the same
    call goes on with the deliveries that are missing; one that is there is not
    written again.  Deliveries may overlap and come in any order.
    """
    for name, rows in deliveries.items():
        if not path_exists(spark, f"{table_dir}/delivery={name}/_SUCCESS"):
            parsed(rows).write.mode("overwrite").parquet(f"{table_dir}/delivery={name}")
    return latest(spark.read.schema(TABLE).parquet(table_dir))


def upsert_indicator_batch(
    spark: SparkSession, base_dir: str, table_dir: str | None = None, delivery: str = "first"
) -> DataFrame:
    """Merge the indicator rows of a folder into the kept table, as one delivery, and return the latest figures."""
    rows = read_table(spark, base_dir, "indicator_obs")
    return merge_deliveries(spark, {delivery: rows}, table_dir or scratch_path(spark, "indicator_latest"))


def stream_into_table(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, file_glob: str = "*.parquet",
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Append raw rows from new files of a folder to the table, and return its latest rows.

    Spark's checkpoint remembers which files were read, and the log of its file
    sink which rows belong to the table, so a restart neither loses nor doubles any.
    """
    stream = (
        spark.readStream.schema(INDICATOR_OBS)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )
    parsed(stream).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True).start(table_dir).awaitTermination()
    return latest(spark.read.schema(TABLE).parquet(table_dir))


def stream_indicator_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the indicator rows into the latest-revision table, restartable from its checkpoint."""
    work = work_dir or scratch_path(spark, "indicator_stream")
    source, files = table_files(spark, base_dir, "indicator_obs")
    return stream_into_table(spark, source, f"{work}/table", f"{work}/checkpoint", file_glob=files)
