"""Sector values under two classifier versions, harmonised through a crosswalk."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import is_finite, parse_decimal
from panelkit.operators.clean import latest_revision
from panelkit.operators.series import chain_index
from panelkit.plans.labels import GDP_INDICATOR
from panelkit.plans.indicators import PARSE_SQL
from panelkit.session import checked_broadcast, scratch_path
from panelkit.sources.tables import read_table

# A crosswalk maps a classifier's section names; it is small by nature, but its
# size is still checked before it is broadcast.
CROSSWALK_MAX_ROWS = 100_000


def _crosswalk(crosswalk: DataFrame) -> DataFrame:
    return checked_broadcast(
        crosswalk.select("okved_version", F.col("name_by_okved").alias("okved_name"), "generic_name").distinct(),
        CROSSWALK_MAX_ROWS,
    )


def harmonize_from(obs: DataFrame, crosswalk: DataFrame, deduplicated: bool = False) -> tuple[DataFrame, DataFrame]:
    """(harmonised sums per location, year and sector; unmatched labels with row counts).

    Exact repeats count once (pass ``deduplicated=True`` when ``obs`` already
    holds distinct rows).  Labels match on exact text of (version, name).  Sums
    skip NULL values and are NULL when every matched value is NULL.
    """
    rows = obs if deduplicated else obs.distinct()
    cw = _crosswalk(crosswalk)
    matched = rows.join(cw, ["okved_version", "okved_name"], "inner")
    harmonised = matched.groupBy("location", "year", "generic_name").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).cast("bigint").alias("n_sources")
    )
    unmatched = (
        rows.join(cw, ["okved_version", "okved_name"], "left_anti")
        .groupBy("okved_version", "okved_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )
    return harmonised, unmatched


def harmonize_okved_indicators(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sector values of both classifier versions summed under common sector names.

    Writes the harmonised table and the side report of unmatched labels, and
    returns the harmonised table as written.
    """
    out_dir = out_dir or scratch_path(spark, "okved_harmonised")
    # Both outputs start from the distinct rows: compute them once for the two writes.
    rows = read_table(spark, base_dir, "okved_indicator_obs").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        harmonised, unmatched = harmonize_from(rows, read_table(spark, base_dir, "okved_crosswalk"), deduplicated=True)
        harmonised.write.mode("overwrite").parquet(f"{out_dir}/harmonised")
        unmatched.write.mode("overwrite").parquet(f"{out_dir}/unmatched_labels")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{out_dir}/harmonised").select("location", "year", "generic_name", "value", "n_sources")


HARMONIZE_OKVED_INDICATORS_SQL = """
SELECT location, year, generic_name, sum(value) AS value, count(*) AS n_sources
FROM (SELECT DISTINCT * FROM okved_indicator_obs) o
JOIN (SELECT DISTINCT okved_version, name_by_okved, generic_name FROM okved_crosswalk) c
  ON o.okved_version = c.okved_version AND o.okved_name = c.name_by_okved
GROUP BY ALL
"""


def okved_unmatched_labels_from(obs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return (
        obs.join(_crosswalk(crosswalk), ["okved_version", "okved_name"], "left_anti")
        .groupBy("okved_version", "okved_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def okved_unmatched_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier labels of the unharmonised table that the crosswalk does not map."""
    return okved_unmatched_labels_from(
        read_table(spark, base_dir, "okved_indicator_obs"), read_table(spark, base_dir, "okved_crosswalk")
    )


OKVED_UNMATCHED_LABELS_SQL = """
SELECT okved_version, okved_name, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM okved_indicator_obs o
WHERE NOT EXISTS (SELECT 1 FROM okved_crosswalk c
                  WHERE c.okved_version = o.okved_version AND c.name_by_okved = o.okved_name)
GROUP BY ALL
"""


def harmonized_vs_reported_from(obs: DataFrame, crosswalk: DataFrame, indicators: DataFrame) -> DataFrame:
    harmonised, _ = harmonize_from(obs, crosswalk)
    reported = latest_revision(
        indicators.filter(F.col("indicator") == GDP_INDICATOR),
        ["territory", "year", "kind_of_activity"],
        "id",
        {"reported": parse_decimal("value")},
    ).select(
        F.col("territory").alias("location"), "year", F.col("kind_of_activity").alias("generic_name"), "reported"
    )
    joined = harmonised.join(reported, ["location", "year", "generic_name"], "left")
    return joined.select(
        "location",
        "year",
        "generic_name",
        F.col("value").alias("harmonised"),
        "reported",
        F.when(F.col("reported") != 0, F.col("value") / F.col("reported")).alias("ratio"),
    )


def harmonized_vs_reported_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Harmonised sector sums against the sector levels reported in the main indicator table."""
    return harmonized_vs_reported_from(
        read_table(spark, base_dir, "okved_indicator_obs"),
        read_table(spark, base_dir, "okved_crosswalk"),
        read_table(spark, base_dir, "indicator_obs"),
    )


HARMONIZED_VS_REPORTED_LEVELS_SQL = f"""
WITH h AS ({HARMONIZE_OKVED_INDICATORS_SQL}),
r AS (SELECT territory, year, kind_of_activity, {PARSE_SQL} AS reported FROM (
        SELECT *, row_number() OVER (PARTITION BY territory, year, kind_of_activity ORDER BY id DESC) AS __rn
        FROM indicator_obs WHERE indicator = '{GDP_INDICATOR}') WHERE __rn = 1)
SELECT h.location, h.year, h.generic_name, h.value AS harmonised, r.reported,
       CASE WHEN r.reported <> 0 THEN h.value / r.reported END AS ratio
FROM h LEFT JOIN r ON r.territory = h.location AND r.year = h.year AND r.kind_of_activity = h.generic_name
"""


def weighted_growth_from(obs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Growth and chained volume index per location, common sector and year.

    Sections of either classifier version that map to one sector are merged by the
    mean of their growth, weighted by the value added of the year before.  A
    section that stands alone needs no weight; among several, those without a
    positive weight are left out.  Adding the percentages up, or averaging them
    plainly, would let a tiny section move a large sector.
    """
    finite = lambda c: F.when(is_finite(c), F.col(c))
    latest = latest_revision(
        obs, ["location", "okved_version", "okved_name", "year"], "id", {"v": finite("value"), "w": finite("base_value")}
    ).filter(F.col("v").isNotNull())
    weight = F.when(F.col("w") > 0, F.col("w"))
    merged = latest.join(_crosswalk(crosswalk), ["okved_version", "okved_name"]).groupBy("location", "generic_name", "year").agg(
        F.count("v").alias("n"), F.max("v").alias("only"), F.count(weight).alias("n_weighted"),
        (F.sum(F.col("v") * weight) / F.sum(weight)).alias("mean"),
    )
    alone = F.col("n") == 1
    growth = merged.select(
        "location", "generic_name", "year", F.when(alone, F.col("only")).otherwise(F.col("mean")).alias("growth"),
        F.when(alone, F.lit(1)).otherwise(F.col("n_weighted")).cast("bigint").alias("n_sections"),
    ).filter(F.col("growth").isNotNull())
    chained = chain_index(
        growth.withColumn("__factor", F.col("growth") / 100), ["location", "generic_name"], "year", "__factor", "chain_index", "log_index"
    )
    return chained.drop("__factor")


def harmonized_sector_growth(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Growth and chained volume index of each common sector across the change of classifier.

    Writes the table and a report of the section names that the crosswalk does
    not know, with their row counts, and returns the table as written.
    """
    out_dir = out_dir or scratch_path(spark, "okved_growth")
    obs, crosswalk = read_table(spark, base_dir, "okved_growth_obs"), read_table(spark, base_dir, "okved_crosswalk")
    okved_unmatched_labels_from(obs.distinct(), crosswalk).write.mode("overwrite").parquet(f"{out_dir}/unmatched_labels")
    weighted_growth_from(obs, crosswalk).write.mode("overwrite").parquet(f"{out_dir}/growth")
    return spark.read.parquet(f"{out_dir}/growth")


HARMONIZED_SECTOR_GROWTH_SQL = """
WITH l AS (SELECT location, okved_version, okved_name, year,
                  CASE WHEN isfinite(value) THEN value END AS v,
                  CASE WHEN isfinite(base_value) AND base_value > 0 THEN base_value END AS w
           FROM (SELECT *, row_number() OVER (PARTITION BY location, okved_version, okved_name, year ORDER BY id DESC) AS __rn
                 FROM okved_growth_obs) WHERE __rn = 1),
g AS (SELECT location, generic_name, year,
             CASE WHEN count(v) = 1 THEN max(v) ELSE sum(v * w) / sum(w) END AS growth,
             CASE WHEN count(v) = 1 THEN 1 ELSE count(w) END AS n_sections
      FROM l JOIN okved_crosswalk c ON c.okved_version = l.okved_version AND c.name_by_okved = l.okved_name
      WHERE v IS NOT NULL GROUP BY ALL),
c AS (SELECT *, product(growth / 100) OVER (PARTITION BY location, generic_name ORDER BY year
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain_index
      FROM g WHERE growth IS NOT NULL)
SELECT location, generic_name, year, growth, n_sections, chain_index, CASE WHEN chain_index > 0 THEN ln(chain_index) END AS log_index
FROM c
"""
