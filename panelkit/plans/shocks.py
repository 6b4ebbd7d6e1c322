"""Monthly oil supply news shocks: parsing and yearly means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import parse_year_month
from panelkit.session import scratch_path
from panelkit.sources.tables import read_table


def oil_shock_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "oil_shock_months")


def monthly_shocks_from(df: DataFrame) -> DataFrame:
    """month (first day), year and oil_news_shock; the second column of the sheet is dropped."""
    named = df.drop(df.columns[1]).toDF("date", "oil_news_shock")
    month = parse_year_month("date")
    return named.select(month.alias("month"), F.year(month).alias("year"), "oil_news_shock")


def ingest_oil_shocks_from(df: DataFrame, out_dir: str) -> DataFrame:
    monthly = monthly_shocks_from(df)
    monthly.write.mode("overwrite").parquet(out_dir)
    return df.sparkSession.read.parquet(out_dir).select("month", "year", "oil_news_shock")


def ingest_oil_shocks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly oil news shock with parsed months, written as the monthly table."""
    return ingest_oil_shocks_from(oil_shock_months(spark, base_dir), out_dir or scratch_path(spark, "oil_shocks"))


_MONTH_SQL = (
    "CASE WHEN regexp_matches(date, '^[0-9]{4}(M|-)(0[1-9]|1[0-2])$') "
    "THEN make_date(CAST(substr(date, 1, 4) AS INTEGER), CAST(substr(date, 6, 2) AS INTEGER), 1) END"
)

INGEST_OIL_SHOCKS_SQL = f"""
SELECT {_MONTH_SQL} AS month, CAST(year({_MONTH_SQL}) AS INTEGER) AS year, news_shock AS oil_news_shock
FROM oil_shock_months
"""


def yearly_oil_shock_from(df: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Mean shock per calendar year; by default one missing month voids the year."""
    monthly = monthly_shocks_from(df).filter(F.col("month").isNotNull())
    g = monthly.groupBy("year").agg(
        F.avg("oil_news_shock").alias("__mean"),
        F.count("oil_news_shock").alias("__known"),
        F.count(F.lit(1)).cast("bigint").alias("n_months"),
    )
    shock = F.col("__mean") if skip_nulls else F.when(F.col("__known") == F.col("n_months"), F.col("__mean"))
    return g.select("year", shock.alias("oil_shock"), "n_months")


def yearly_oil_shock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average monthly oil news shock per year, voided by any missing month."""
    return yearly_oil_shock_from(oil_shock_months(spark, base_dir))


YEARLY_OIL_SHOCK_SQL = f"""
SELECT CAST(year(m) AS INTEGER) AS year,
       CASE WHEN count(news_shock) = count(*) THEN avg(news_shock) END AS oil_shock, count(*) AS n_months
FROM (SELECT {_MONTH_SQL} AS m, news_shock FROM oil_shock_months) WHERE m IS NOT NULL GROUP BY 1
"""
