"""Explicit schemas of the input tables and a reader that enforces them.

Codes such as OKATO and OKTMO are text: reading them as numbers would drop the
leading zeros that carry the region code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelkit.session import is_folder


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


INDICATOR_OBS = _schema(
    ("id", LongType()),
    ("okato", StringType()),
    ("territory", StringType()),
    ("indicator", StringType()),
    ("kind_of_activity", StringType()),
    ("units", StringType()),
    ("year", IntegerType()),
    ("value", StringType()),
)

OKVED_INDICATOR_OBS = _schema(
    ("id", LongType()),
    ("okato", StringType()),
    ("location", StringType()),
    ("indicator", StringType()),
    ("okved_version", StringType()),
    ("okved_section", StringType()),
    ("okved_name", StringType()),
    ("units", StringType()),
    ("year", IntegerType()),
    ("value", DoubleType()),
)

OKVED_GROWTH_OBS = _schema(
    *[(f.name, f.dataType) for f in OKVED_INDICATOR_OBS.fields],
    ("base_value", DoubleType()),
)

MUNICIPAL_MODELS = _schema(
    ("region", StringType()),
    ("municipality", StringType()),
    ("oktmo", StringType()),
    ("mun_type", StringType()),
    ("year", IntegerType()),
    ("model", StringType()),
)

OIL_SHOCK_MONTHS = _schema(
    ("date", StringType()),
    ("supply_shock", DoubleType()),
    ("news_shock", DoubleType()),
)

OKVED_CROSSWALK = _schema(
    ("okved_version", StringType()),
    ("name_by_okved", StringType()),
    ("generic_name", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "indicator_obs": INDICATOR_OBS,
    "okved_indicator_obs": OKVED_INDICATOR_OBS,
    "okved_growth_obs": OKVED_GROWTH_OBS,
    "municipal_models": MUNICIPAL_MODELS,
    "oil_shock_months": OIL_SHOCK_MONTHS,
    "okved_crosswalk": OKVED_CROSSWALK,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_files(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that a stream of the table reads: a table is one file or a folder of part files."""
    path = table_path(base_dir, name)
    return (path, "*.parquet") if is_folder(spark, path) else (base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
