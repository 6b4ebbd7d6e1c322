"""Governance models of municipalities: recoding, counts, shares and transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import (
    MODEL_LABELS,
    MUN_TYPE_LABELS,
    code_prefix,
    recode,
    substring_range,
    text_from,
    year_to_date,
)
from panelkit.operators.describe import category_shares, group_count, histogram, stacked_bands
from panelkit.operators.series import previous_observed, state_spells
from panelkit.session import scratch_path
from panelkit.sources.tables import read_table

# English model labels and the share column each one feeds.
SHARE_COLUMNS = {
    "share_city_manager": "City manager",
    "share_elected": "Elected mayor",
    "share_appointed": "Appointed mayor",
}

MODEL_ENG_SQL = (
    "replace(replace(replace(model, 'Избираемый мэр', 'Elected mayor'), "
    "'Сити-менджер', 'City manager'), 'Назначаемый мэр', 'Appointed mayor')"
)
_MUN_TYPE_ENG_SQL = (
    "replace(replace(mun_type, 'Городской округ, городской округ с внутригородским делением', 'City'), "
    "'Муниципальный район', 'Municipal district')"
)


def with_english_labels(df: DataFrame) -> DataFrame:
    """Add model_eng, mun_type_eng, region_code, region_name, region_code_oktmo and year_date."""
    return df.select(
        *df.columns,
        recode("model", MODEL_LABELS).alias("model_eng"),
        recode("mun_type", MUN_TYPE_LABELS).alias("mun_type_eng"),
        substring_range("region", 3, 4).alias("region_code"),
        text_from("region", 6).alias("region_name"),
        code_prefix("oktmo").alias("region_code_oktmo"),
        year_to_date("year").alias("year_date"),
    )


def municipal_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "municipal_models")


# ---------------------------------------------------------------- ingest

def ingest_municipal_models_from(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the recoded records partitioned by year (replacing any earlier run) and read them back."""
    cleaned = with_english_labels(df)
    cleaned.write.mode("overwrite").partitionBy("year").parquet(out_dir)
    back = df.sparkSession.read.parquet(out_dir)
    return back.select(*cleaned.columns)


def ingest_municipal_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recode municipality-year records to English labels and split the region code and name."""
    return ingest_municipal_models_from(
        municipal_models(spark, base_dir), out_dir or scratch_path(spark, "municipal_models_clean")
    )


INGEST_MUNICIPAL_MODELS_SQL = f"""
SELECT region, municipality, oktmo, mun_type, year, model,
       {MODEL_ENG_SQL} AS model_eng, {_MUN_TYPE_ENG_SQL} AS mun_type_eng,
       substr(region, 3, 2) AS region_code, substr(region, 6) AS region_name,
       substr(oktmo, 1, 2) AS region_code_oktmo, make_date(year, 1, 1) AS year_date
FROM municipal_models
"""


# ---------------------------------------------------------------- counts and shares

def model_counts_by_year_from(df: DataFrame) -> DataFrame:
    labelled = df.select(
        recode("model", MODEL_LABELS).alias("model_eng"),
        "year",
        recode("mun_type", MUN_TYPE_LABELS).alias("mun_type_eng"),
    )
    return group_count(labelled, ["model_eng", "year", "mun_type_eng"])


def model_counts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality records per governance model, year and municipality type."""
    return model_counts_by_year_from(municipal_models(spark, base_dir))


MODEL_COUNTS_BY_YEAR_SQL = f"""
SELECT {MODEL_ENG_SQL} AS model_eng, year, {_MUN_TYPE_ENG_SQL} AS mun_type_eng, count(*) AS n
FROM municipal_models GROUP BY ALL
"""


def model_shares_by_region_from(df: DataFrame) -> DataFrame:
    labelled = df.select(
        text_from("region", 6).alias("region_name"), "year", recode("model", MODEL_LABELS).alias("model_eng")
    )
    return category_shares(labelled, ["region_name", "year"], "model_eng", SHARE_COLUMNS)


def model_shares_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of municipalities under each model per region name and year, ignoring missing models."""
    return model_shares_by_region_from(municipal_models(spark, base_dir))


_SHARES_SELECT = """
       CASE WHEN count(model_eng) > 0 THEN count(*) FILTER (WHERE model_eng = 'City manager') / count(model_eng) END AS share_city_manager,
       CASE WHEN count(model_eng) > 0 THEN count(*) FILTER (WHERE model_eng = 'Elected mayor') / count(model_eng) END AS share_elected,
       CASE WHEN count(model_eng) > 0 THEN count(*) FILTER (WHERE model_eng = 'Appointed mayor') / count(model_eng) END AS share_appointed
"""

MODEL_SHARES_BY_REGION_SQL = f"""
SELECT region_name, year, {_SHARES_SELECT}
FROM (SELECT substr(region, 6) AS region_name, year, {MODEL_ENG_SQL} AS model_eng FROM municipal_models)
GROUP BY region_name, year
"""


def yearly_model_shares_from(df: DataFrame) -> DataFrame:
    labelled = df.select(
        "year",
        recode("mun_type", MUN_TYPE_LABELS).alias("mun_type_eng"),
        recode("model", MODEL_LABELS).alias("model_eng"),
    )
    shares = category_shares(
        labelled,
        ["year", "mun_type_eng"],
        "model_eng",
        {"share_elected": "Elected mayor", "share_city_manager": "City manager", "share_appointed": "Appointed mayor"},
        known_col="n_known",
    )
    return shares


def yearly_model_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-wide share of records under each model per year and municipality type."""
    return yearly_model_shares_from(municipal_models(spark, base_dir))


YEARLY_MODEL_SHARES_SQL = f"""
SELECT year, mun_type_eng, count(model_eng) AS n_known,
       CASE WHEN count(model_eng) > 0 THEN count(*) FILTER (WHERE model_eng = 'Elected mayor') / count(model_eng) END AS share_elected,
       CASE WHEN count(model_eng) > 0 THEN count(*) FILTER (WHERE model_eng = 'City manager') / count(model_eng) END AS share_city_manager,
       CASE WHEN count(model_eng) > 0 THEN count(*) FILTER (WHERE model_eng = 'Appointed mayor') / count(model_eng) END AS share_appointed
FROM (SELECT year, {_MUN_TYPE_ENG_SQL} AS mun_type_eng, {MODEL_ENG_SQL} AS model_eng FROM municipal_models)
GROUP BY year, mun_type_eng
"""


def stacked_model_series_from(df: DataFrame) -> DataFrame:
    counts = model_counts_by_year_from(df)
    return stacked_bands(counts, ["mun_type_eng", "year"], "model_eng").select(
        "mun_type_eng", "year", "model_eng", "n", "ymin", "ymax"
    )


def stacked_model_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower and upper band of each model per year and municipality type (stacked area chart)."""
    return stacked_model_series_from(municipal_models(spark, base_dir))


STACKED_MODEL_SERIES_SQL = f"""
WITH c AS ({MODEL_COUNTS_BY_YEAR_SQL})
SELECT mun_type_eng, year, model_eng, n,
       sum(n) OVER w - n AS ymin, sum(n) OVER w AS ymax
FROM c
WINDOW w AS (PARTITION BY mun_type_eng, year ORDER BY model_eng DESC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def share_change_by_region_from(df: DataFrame) -> DataFrame:
    shares = model_shares_by_region_from(df)
    return previous_observed(
        shares, ["region_name"], "year", "share_elected", "prev_year", "change_elected"
    ).select("region_name", "year", "prev_year", "change_elected")


def share_change_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of each region's elected-mayor share against its previous observed year."""
    return share_change_by_region_from(municipal_models(spark, base_dir))


SHARE_CHANGE_BY_REGION_SQL = f"""
WITH s AS ({MODEL_SHARES_BY_REGION_SQL})
SELECT region_name, year,
       lag(year) OVER (PARTITION BY region_name ORDER BY year) AS prev_year,
       share_elected - lag(share_elected) OVER (PARTITION BY region_name ORDER BY year) AS change_elected
FROM s
"""


# ---------------------------------------------------------------- consistency and transitions

def region_code_consistency_from(df: DataFrame) -> DataFrame:
    coded = df.select(
        substring_range("region", 3, 4).alias("region_code"), code_prefix("oktmo").alias("oktmo_code"), "oktmo"
    )
    return coded.groupBy("region_code", "oktmo_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct("oktmo").cast("bigint").alias("n_municipalities"),
    ).withColumn("agree", F.coalesce(F.col("region_code") == F.col("oktmo_code"), F.lit(False)))


def region_code_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the region code packed in the region label agrees with the oktmo prefix."""
    return region_code_consistency_from(municipal_models(spark, base_dir))


REGION_CODE_CONSISTENCY_SQL = """
SELECT substr(region, 3, 2) AS region_code, substr(oktmo, 1, 2) AS oktmo_code,
       count(*) AS n_rows, count(DISTINCT oktmo) AS n_municipalities,
       coalesce(substr(region, 3, 2) = substr(oktmo, 1, 2), false) AS agree
FROM municipal_models GROUP BY 1, 2
"""


def yearly_model_from(df: DataFrame) -> DataFrame:
    """``(oktmo, year, model_eng)`` of municipality-years that have exactly one distinct row."""
    return df.distinct().groupBy("oktmo", "year").agg(
        F.count(F.lit(1)).alias("__rows"), F.max(recode("model", MODEL_LABELS)).alias("model_eng")
    ).filter(F.col("__rows") == 1).drop("__rows")


def municipal_model_transitions_from(df: DataFrame) -> DataFrame:
    """Pairs of consecutive years of one municipality, counted by (year, from, to).

    Exact repeats are removed first; a municipality-year with several distinct
    rows is ambiguous and skipped.  The previous year is found with a range
    window over one municipality's years (partitioned by oktmo, so no period
    ever becomes one huge task).
    """
    per_year = yearly_model_from(df).withColumnRenamed("model_eng", "to_model")
    w = Window.partitionBy("oktmo").orderBy("year").rangeBetween(-1, -1)
    pairs = per_year.withColumn("from_model", F.max("to_model").over(w)).filter(
        F.col("from_model").isNotNull() & F.col("to_model").isNotNull()
    )
    counted = pairs.groupBy("year", "from_model", "to_model").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    stayed = (
        counted.filter(F.col("from_model") == F.col("to_model"))
        .groupBy("year")
        .agg(F.sum("n").cast("bigint").alias("stayed"))
    )
    moved = counted.filter(F.col("from_model") != F.col("to_model"))
    return moved.join(stayed, "year", "left").select(
        "year", "from_model", "to_model", "n", F.coalesce("stayed", F.lit(0)).cast("bigint").alias("stayed")
    )


def municipal_model_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipalities switching governance model between consecutive years."""
    return municipal_model_transitions_from(municipal_models(spark, base_dir))


MUNICIPAL_MODEL_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM municipal_models),
y AS (SELECT oktmo, year, max({MODEL_ENG_SQL}) AS m FROM d GROUP BY oktmo, year HAVING count(*) = 1),
p AS (SELECT cur.year, prev.m AS from_model, cur.m AS to_model
      FROM y cur JOIN y prev ON cur.oktmo = prev.oktmo AND prev.year = cur.year - 1
      WHERE cur.m IS NOT NULL AND prev.m IS NOT NULL),
c AS (SELECT year, from_model, to_model, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT year, sum(n) AS stayed FROM c WHERE from_model = to_model GROUP BY year)
SELECT c.year, from_model, to_model, n, coalesce(s.stayed, 0) AS stayed
FROM c LEFT JOIN s ON c.year = s.year WHERE from_model <> to_model
"""


def governance_spells_from(df: DataFrame) -> DataFrame:
    spells = state_spells(yearly_model_from(df).filter(F.col("model_eng").isNotNull()), "oktmo", "year", "model_eng")
    return spells.select(
        "oktmo", "model_eng", F.col("first").alias("first_year"), F.col("last").alias("last_year"),
        (F.col("last") - F.col("first") + 1).cast("int").alias("n_years"), F.col("next").alias("next_model"),
    )


def governance_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each municipality keeps one governance model without a break, and which model follows.

    A year without a record, without a model or with contradicting records ends
    a spell; a model that returns later starts a new one.
    """
    return governance_spells_from(municipal_models(spark, base_dir))


GOVERNANCE_SPELLS_SQL = f"""
WITH y AS (SELECT oktmo, year, max({MODEL_ENG_SQL}) AS model_eng FROM (SELECT DISTINCT * FROM municipal_models)
           GROUP BY oktmo, year HAVING count(*) = 1 AND max(model) IS NOT NULL),
r AS (SELECT *, year - row_number() OVER (PARTITION BY oktmo, model_eng ORDER BY year) AS run FROM y),
s AS (SELECT oktmo, model_eng, min(year) AS first_year, max(year) AS last_year FROM r GROUP BY oktmo, model_eng, run)
SELECT s.*, CAST(last_year - first_year + 1 AS INTEGER) AS n_years, y.model_eng AS next_model
FROM s LEFT JOIN y ON y.oktmo = s.oktmo AND y.year = s.last_year + 1
"""


# ---------------------------------------------------------------- chart data

def elected_share_histogram_from(df: DataFrame, bins: int = 30) -> DataFrame:
    # shares are fractions of small counts: many lie exactly on an edge, where rounding must not decide
    return histogram(model_shares_by_region_from(df), "year", "share_elected", bins, edge_slack=1e-9)


def elected_share_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions by their share of elected mayors, per year on 30 shared bins (ridge chart data)."""
    return elected_share_histogram_from(municipal_models(spark, base_dir))


ELECTED_SHARE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT year, share_elected AS x FROM ({MODEL_SHARES_BY_REGION_SQL}) WHERE share_elected IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM v),
b AS (SELECT year, CASE WHEN w > 0 THEN CAST(ceil(x / w - 0.5 - 1e-9) AS BIGINT) ELSE 0 END AS bin FROM v, m),
sz AS (SELECT year, count(*) AS n FROM b GROUP BY 1),
sp AS (SELECT min(bin) AS blo, max(bin) AS bhi FROM b),
g AS (SELECT sz.year, sz.n, s.bin FROM sz, sp, generate_series(sp.blo, sp.bhi) s(bin)),
c AS (SELECT year, bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT g.year, g.bin, CASE WHEN m.w > 0 THEN g.bin * m.w ELSE m.lo END AS center, coalesce(c.cnt, 0) AS count,
       CASE WHEN m.w > 0 THEN coalesce(c.cnt, 0) / (g.n * m.w) END AS density
FROM g CROSS JOIN m LEFT JOIN c ON c.year = g.year AND c.bin = g.bin
"""
