"""Writers for results: partitioned Parquet for tables, CSV with a header for reports.

Every writer overwrites its target, so a rerun replaces all earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from panelkit.functions.sql_text import quote

# NULL is written as \N; text that starts with a backslash gets another one, so no value can look like it.
_NULL = "\\N"
_CSV = {"header": True, "nullValue": _NULL, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(partition_by)
    writer.parquet(path)


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(quote(f.name))).alias(f.name) if isinstance(f.dataType, StringType) else F.col(quote(f.name)) for f in df.schema])


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header that :func:`read_csv` gives back row for row.

    Empty text, the text ``NA``, spaces around a value and line breaks are kept apart from NULL.
    """
    marked = _texts(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode("overwrite").options(**_CSV).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a report written by :func:`write_csv`; each of its files is read by one task."""
    raw = spark.read.schema(schema).options(**_CSV, multiLine=True, lineSep="\n").csv(path)
    return _texts(raw, lambda c: F.when(c.startswith("\\"), F.substr(c, F.lit(2))).otherwise(c))


def write_bucketed(df: DataFrame, table: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Save ``df`` as a catalog table whose files are split and sorted by ``keys``, and return it.

    Two tables with the same keys and number of buckets join on those keys
    without moving or sorting their rows again.
    """
    # one file a bucket, so that its order holds for the whole bucket
    dealt = df.repartition(buckets, *keys)
    dealt.write.mode("overwrite").option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table)
    return df.sparkSession.table(table)
