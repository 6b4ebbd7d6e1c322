"""The extraction and governance panel with regions whose names are spelled differently in the two sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import MODEL_LABELS, recode, text_from
from panelkit.operators.describe import category_shares
from panelkit.plans import indicators as ind
from panelkit.plans import municipal as mun
from panelkit.session import materialize, scratch_path
from panelkit.sources.tables import read_table


def folded(name: Column | str) -> Column:
    """A name in lower case, with е for ё and single spaces."""
    lower = F.replace(F.lower(name), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(lower, r"(?U)\s+", " "))


def match_names(regions: DataFrame, territories: DataFrame) -> DataFrame:
    """``(region_name, territory, candidates, match)`` for distinct region names and territories.

    ``match`` is 'exact', 'folded' (the only territory that reads the same once
    case, spaces and ё are evened out), 'ambiguous' or 'unmatched'; the last two
    have no ``territory``.
    """
    by_name = territories.groupBy(folded("territory").alias("folded")).agg(
        F.count("*").alias("candidates"), F.min("territory").alias("only"))
    exact = territories.select(F.col("territory").alias("region_name"), F.lit(True).alias("same"))
    found = regions.join(exact, "region_name", "left").withColumn("folded", folded("region_name")).join(by_name, "folded", "left")
    count = F.coalesce("candidates", F.lit(0))
    match = F.when(F.col("same"), "exact").when(count == 1, "folded").when(count > 1, "ambiguous").otherwise("unmatched")
    return found.select(
        "region_name", F.when(F.col("same"), F.col("region_name")).when(count == 1, F.col("only")).alias("territory"),
        count.alias("candidates"), match.alias("match"))


def reconciled_panel_from(indicators: DataFrame, municipal: DataFrame, match_dir: str) -> DataFrame:
    """The panel, after writing the match of names to ``match_dir``."""
    index = materialize(ind.resource_chain_index_from(indicators).select("territory", "year", "resource_index", "log_resource_index"), "index")
    records = municipal.select(text_from("region", 6).alias("region_name"), "year", recode("model", MODEL_LABELS).alias("model_eng"))
    match_names(records.select("region_name").distinct(), index.select("territory").distinct()).write.mode("overwrite").parquet(match_dir)
    names = municipal.sparkSession.read.parquet(match_dir).where("territory is not null").select("region_name", "territory")
    matched = records.join(names, "region_name")
    shares = category_shares(matched, ["territory", "year"], "model_eng", mun.SHARE_COLUMNS, known_col="n_records")
    own_name = matched.where("model_eng is not null and region_name = territory").select("territory", "year", F.lit(False).alias("recovered")).distinct()
    return index.join(shares.where("n_records > 0"), ["territory", "year"]).join(own_name, ["territory", "year"], "left").select(
        "territory", "year", "resource_index", "log_resource_index",
        *[(F.col(c) * 100).alias(c) for c in ("share_elected", "share_city_manager", "share_appointed")],
        "n_records", F.coalesce("recovered", F.lit(True)).alias("recovered"))


def reconciled_extraction_panel(spark: SparkSession, base_dir: str, match_dir: str | None = None) -> DataFrame:
    """Extraction index and governance shares, with the regions that an exact join of names loses.

    ``recovered`` marks rows that rest on a differently spelled name alone.  The
    match of names is written to ``match_dir``, unmatched and ambiguous ones included.
    """
    return reconciled_panel_from(
        read_table(spark, base_dir, "indicator_obs"), read_table(spark, base_dir, "municipal_models"),
        match_dir or scratch_path(spark, "region_names"))


_FOLD_SQL = r"trim(regexp_replace(replace(lower({c}), 'ё', 'е'), '[\t-\r \x{{85}}\p{{Z}}]+', ' ', 'g'))"

RECONCILED_EXTRACTION_PANEL_SQL = f"""
WITH i AS ({ind.RESOURCE_CHAIN_INDEX_SQL}), t AS (SELECT DISTINCT territory FROM i),
f AS (SELECT {_FOLD_SQL.format(c="territory")} AS folded, count(*) AS n, min(territory) AS territory FROM t GROUP BY 1),
m AS (SELECT substr(region, 6) AS region_name, year, {mun.MODEL_ENG_SQL} AS model_eng FROM municipal_models),
r AS (SELECT m.*, CASE WHEN t.territory IS NOT NULL THEN t.territory WHEN f.n = 1 THEN f.territory END AS territory
      FROM m LEFT JOIN t ON t.territory = m.region_name LEFT JOIN f ON f.folded = {_FOLD_SQL.format(c="m.region_name")}),
s AS (SELECT territory, year, count(model_eng) AS n_records,
             100.0 * count(*) FILTER (WHERE model_eng = 'Elected mayor') / count(model_eng) AS share_elected,
             100.0 * count(*) FILTER (WHERE model_eng = 'City manager') / count(model_eng) AS share_city_manager,
             100.0 * count(*) FILTER (WHERE model_eng = 'Appointed mayor') / count(model_eng) AS share_appointed,
             count(*) FILTER (WHERE region_name = territory AND model_eng IS NOT NULL) = 0 AS recovered
      FROM r WHERE territory IS NOT NULL GROUP BY ALL HAVING count(model_eng) > 0)
SELECT i.territory, i.year, resource_index, log_resource_index, share_elected, share_city_manager, share_appointed, n_records, recovered
FROM i JOIN s ON s.territory = i.territory AND s.year = i.year
"""
