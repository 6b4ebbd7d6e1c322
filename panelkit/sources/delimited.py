"""Delimited text exports: semicolon files with decimal commas, and plain comma files.

Columns are found by their header names, in any order, and read as text, then
trimmed; ``NA`` and empty fields become NULL; numbers are parsed
with :func:`panelkit.functions.parse_decimal`.  Quoted fields may hold line
breaks, and large files still split across tasks (:mod:`panelkit.sources.records`).
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelkit.functions import parse_decimal
from panelkit.functions.sql_text import quote
from panelkit.session import materialize
from panelkit.sources.records import quoted_records, text_blocks
from panelkit.sources.tables import INDICATOR_OBS, MUNICIPAL_MODELS

MISSING_TEXT = ("NA", "")
BYTE_ORDER_MARK = "\ufeff"


def read_delimited_text(spark: SparkSession, path: str, columns: StructType, sep: str) -> DataFrame:
    """Read the schema's columns as text, found by name in the header.

    Further columns are left out.  A declared column that the header lacks is an
    error, and so is a file whose header differs from the others in the folder.
    Header names hold no line breaks.  Blank lines are skipped.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": "NA", "mode": "FAILFAST"}
    blocks = materialize(text_blocks(spark, path), "text-blocks")
    headers = blocks.where("start = 0").select(F.rtrim(F.ltrim("first_line", F.lit(BYTE_ORDER_MARK)), F.lit("\r")).alias("line")).distinct()
    found = [next(csv.reader([r["line"]], delimiter=sep)) for r in headers.limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"the files in {path} differ in their headers" if found else f"{path} has no header")
    lacking = set(columns.fieldNames()) - set(found[0])
    if lacking:
        raise ValueError(f"the header lacks {', '.join(sorted(lacking))}")
    if blocks.where("broken").isEmpty():  # no field holds a line break: every line is a record
        return spark.read.options(**options, header=True, enforceSchema=False, encoding="UTF-8").csv(path).select(*columns.fieldNames())
    ddl = ", ".join(f"{quote(name)} string" for name in found[0])
    records = quoted_records(spark, path, blocks).select(F.rtrim("record", F.lit("\r")).alias("record")).where("record <> ''")
    return records.select(F.from_csv("record", ddl, options).alias("r")).select(
        *[F.col("r").getField(name).alias(name) for name in columns.fieldNames()])


def clean_text(c: str):
    """Trimmed text, NULL for NA and empty fields."""
    t = F.trim(F.col(c))
    return F.when(~t.isin(*MISSING_TEXT), t)


def typed(df: DataFrame, schema: StructType, decimal_columns: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns to the schema's types; ``decimal_columns`` use the decimal-comma parse."""
    out = []
    for f in schema.fields:
        if f.name in decimal_columns:
            out.append(parse_decimal(f.name).alias(f.name))
        elif isinstance(f.dataType, StringType):
            out.append(clean_text(f.name).alias(f.name))
        else:
            out.append(clean_text(f.name).try_cast(f.dataType).alias(f.name))
    return df.select(*out)


def read_indicator_csv(spark: SparkSession, path: str) -> DataFrame:
    """Regional indicators from ``;``-separated UTF-8 text (optional byte-order mark)."""
    schema = StructType([f if f.name != "value" else StructField("value", StringType()) for f in INDICATOR_OBS.fields])
    raw = read_delimited_text(spark, path, schema, ";")
    out = typed(raw, schema)
    return out.withColumn("value", parse_decimal("value")).select(*[f.name for f in INDICATOR_OBS.fields])


def read_municipal_csv(spark: SparkSession, path: str) -> DataFrame:
    """Municipality governance records from comma-separated text with a header."""
    raw = read_delimited_text(spark, path, MUNICIPAL_MODELS, ",")
    return typed(raw, MUNICIPAL_MODELS)
