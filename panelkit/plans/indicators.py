"""Long regional indicators: parsing, revisions, coverage, chained indices and GDP levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import code_prefix, decimal_status, parse_decimal, safe_log, safe_ratio, year_to_date
from panelkit.operators.clean import distinct_in_parts, duplicate_key_rows, latest_revision
from panelkit.operators.describe import summarize
from panelkit.operators.series import chain_index, first_difference
from panelkit.plans.labels import (
    CONSTANT_PRICES,
    EXCLUDED_REGION_CODE,
    EXTRACTION,
    GDP_INDICATOR,
    GDP_PC_INDICATOR,
    HOME_PRODUCTION,
    POPULATION_INDICATOR,
    SECTORS,
    TOTAL_ACTIVITY,
)
from panelkit.session import scratch_path
from panelkit.sources.tables import read_table

SERIES_KEY = ["territory", "indicator", "kind_of_activity", "units"]

# The value parse in SQL, for the reference queries below.
PARSE_SQL = (
    "CASE WHEN regexp_matches(replace(trim(value), '.', ''), '^[+-]?[0-9]+(,[0-9]+)?$') "
    "THEN CAST(replace(replace(trim(value), '.', ''), ',', '.') AS DOUBLE) END"
)
STATUS_SQL = (
    f"CASE WHEN value IS NULL OR trim(value) IN ('NA', '') THEN 'null' "
    f"WHEN ({PARSE_SQL}) IS NOT NULL THEN 'ok' ELSE 'bad' END"
)


def indicator_obs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "indicator_obs")


# ---------------------------------------------------------------- parsing and ingest

def parse_decimal_values_from(df: DataFrame) -> DataFrame:
    pairs = df.select("id", F.col("value").alias("raw")).distinct()
    return pairs.select("id", "raw", parse_decimal("raw").alias("value"), decimal_status("raw").alias("status"))


def parse_decimal_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw value text to numbers, with 'ok', 'null' or 'bad' per distinct (id, raw)."""
    return parse_decimal_values_from(indicator_obs(spark, base_dir))


PARSE_DECIMAL_VALUES_SQL = f"""
SELECT id, raw, {PARSE_SQL.replace('value', 'raw')} AS value, {STATUS_SQL.replace('value', 'raw')} AS status
FROM (SELECT DISTINCT id, value AS raw FROM indicator_obs)
"""

INGEST_COLUMNS = [
    "id", "okato", "okato_region", "territory", "indicator", "kind_of_activity", "units", "year", "year_date", "value",
]


def ingest_indicator_obs_from(df: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean table (partitioned by year) and the quarantine of unparseable values.

    Both outputs are overwritten on a rerun.  The clean table is read back, so
    later steps start from the written files rather than re-running the parse.
    """
    # rows of a series lie together and compress well in the shuffle
    clean = distinct_in_parts(df, SERIES_KEY, "id").select(
        "id", "okato", code_prefix("okato").alias("okato_region"), "territory", "indicator",
        "kind_of_activity", "units", "year", year_to_date("year").alias("year_date"),
        parse_decimal("value").alias("value"),
    )
    quarantine = df.filter(decimal_status("value") == "bad").distinct().select(
        "id", F.col("value").alias("raw"), F.lit("value is not a decimal-comma number").alias("reason")
    )
    clean.write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/clean")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return df.sparkSession.read.parquet(f"{out_dir}/clean").select(*INGEST_COLUMNS)


def ingest_indicator_obs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse codes, dates and numbers of the raw indicators; quarantine unparseable values."""
    return ingest_indicator_obs_from(indicator_obs(spark, base_dir), out_dir or scratch_path(spark, "indicator_obs"))


INGEST_INDICATOR_OBS_SQL = f"""
SELECT id, okato, substr(okato, 1, 2) AS okato_region, territory, indicator, kind_of_activity, units, year,
       make_date(year, 1, 1) AS year_date, {PARSE_SQL} AS value
FROM (SELECT DISTINCT * FROM indicator_obs)
"""


# ---------------------------------------------------------------- labels, duplicates, revisions, coverage

def first_seen_labels_from(df: DataFrame) -> DataFrame:
    stacked = df.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("kind_of_activity").alias("column"), F.col("kind_of_activity").alias("label")),
                F.struct(F.lit("indicator").alias("column"), F.col("indicator").alias("label")),
            )
        ).alias("s"),
    ).select("id", "s.column", "s.label")
    labels = stacked.filter(F.col("label").isNotNull()).groupBy("column", "label").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    w = Window.partitionBy("column").orderBy("first_id")
    return labels.select("column", F.row_number().over(w).cast("int").alias("position"), "label", "first_id", "n_rows")


def first_seen_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct activity and indicator labels in order of first appearance (smallest id)."""
    return first_seen_labels_from(indicator_obs(spark, base_dir))


FIRST_SEEN_LABELS_SQL = """
WITH l AS (SELECT 'kind_of_activity' AS "column", kind_of_activity AS label, id FROM indicator_obs
           UNION ALL SELECT 'indicator', indicator, id FROM indicator_obs),
g AS (SELECT "column", label, min(id) AS first_id, count(*) AS n_rows FROM l WHERE label IS NOT NULL GROUP BY ALL)
SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY first_id) AS INTEGER) AS position,
       label, first_id, n_rows
FROM g
"""


def duplicate_series_keys_from(df: DataFrame) -> DataFrame:
    rows = df.select("id", *SERIES_KEY, "year", "value")
    return duplicate_key_rows(rows, [*SERIES_KEY, "year"], series=SERIES_KEY).select(
        "id", "territory", "indicator", "kind_of_activity", "units", "year", "value", "n_key"
    )


def duplicate_series_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every indicator row whose series key and year occur on more than one row."""
    return duplicate_series_keys_from(indicator_obs(spark, base_dir))


DUPLICATE_SERIES_KEYS_SQL = """
SELECT id, territory, indicator, kind_of_activity, units, year, value, n_key FROM (
  SELECT *, count(*) OVER (PARTITION BY territory, indicator, kind_of_activity, units, year) AS n_key
  FROM indicator_obs) WHERE n_key > 1
"""


def revision_history_from(df: DataFrame) -> DataFrame:
    """Versions per series-year, first and latest values; repeats of an id are one version."""
    # Dealt by series once, the rows need no other shuffle; only keys with several ids are grouped.
    key = Window.partitionBy(*SERIES_KEY, "year")
    revised = df.select(*SERIES_KEY, "year", "id", parse_decimal("value").alias("v")).repartition(*SERIES_KEY).withColumn(
        "__revised", F.min("id").over(key) < F.max("id").over(key)).filter("__revised")
    # Rows equal in id are copies: one row per (key, id) first, then plain hash aggregates.
    versions = revised.groupBy(
        *SERIES_KEY, "year", "id"
    ).agg(F.max("v").alias("v"))
    g = versions.groupBy(*SERIES_KEY, "year").agg(
        F.count("id").cast("bigint").alias("n_versions"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min_by("v", "id").alias("first_value"),
        F.max_by("v", "id").alias("last_value"),
    )
    return g.filter(F.col("n_versions") >= 2).withColumn(
        "rel_change", F.when(F.col("first_value") != 0, F.col("last_value") / F.col("first_value") - 1)
    )


def revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series and year: revisions, first and latest value, and their relative change."""
    return revision_history_from(indicator_obs(spark, base_dir))


REVISION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM indicator_obs),
v AS (SELECT id, {PARSE_SQL} AS v FROM d),
k AS (SELECT territory, indicator, kind_of_activity, units, year, count(DISTINCT id) AS n_versions,
             min(id) AS first_id, max(id) AS last_id
      FROM d GROUP BY ALL HAVING count(DISTINCT id) >= 2)
SELECT k.*, f.v AS first_value, l.v AS last_value,
       CASE WHEN f.v <> 0 THEN l.v / f.v - 1 END AS rel_change
FROM k JOIN v f ON f.id = k.first_id JOIN v l ON l.id = k.last_id
"""


def territory_series_coverage_from(df: DataFrame) -> DataFrame:
    # Rows equal in id are copies, so distinct (key, year, id) rows are the distinct
    # rows; the shuffle then carries no code or value text.  In sorted order a row
    # or year is new if it differs from the one before.
    rows = df.select(*SERIES_KEY, "year", "id", parse_decimal("value").isNull().alias("__null")).repartition(*SERIES_KEY)
    order = Window.partitionBy(*SERIES_KEY).orderBy("year", "id", "__null")
    row = F.struct("year", "id", "__null")
    marked = rows.select(
        *SERIES_KEY, "year", "__null", (~row.eqNullSafe(F.lag(row).over(order))).alias("__new"),
        (~F.col("year").eqNullSafe(F.lag("year").over(order))).alias("__new_year"))
    g = marked.filter("__new").groupBy(*SERIES_KEY).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.when(F.col("__new_year"), F.col("year"))).alias("n_years"),
        F.count(F.when(F.col("__null"), True)).alias("n_null_values"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return g.select(
        *SERIES_KEY, "first_year", "last_year", "n_years",
        ((F.col("last_year") - F.col("first_year") + 1) - F.col("n_years")).cast("bigint").alias("n_gaps"),
        "n_null_values", "n_rows",
    )


def territory_series_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per territory and series: year span, missing years inside it and unusable values."""
    return territory_series_coverage_from(indicator_obs(spark, base_dir))


TERRITORY_SERIES_COVERAGE_SQL = f"""
SELECT territory, indicator, kind_of_activity, units, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years, (max(year) - min(year) + 1) - count(DISTINCT year) AS n_gaps,
       count(*) FILTER (WHERE {PARSE_SQL} IS NULL) AS n_null_values, count(*) AS n_rows
FROM (SELECT DISTINCT * FROM indicator_obs) GROUP BY ALL
"""


def approx_summary_statistics_from(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact n, min, max, mean and sd; quartiles from a mergeable sketch (rank error ≤ n/accuracy)."""
    values = df.select("indicator", "units", parse_decimal("value").alias("v"))
    return summarize(values, ["indicator", "units"], "v", exact=False, accuracy=accuracy)


def approx_summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of parsed values per indicator and units, with approximate quartiles."""
    return approx_summary_statistics_from(indicator_obs(spark, base_dir))


# ---------------------------------------------------------------- chained volume indices

def panel_series_wide(df: DataFrame, sectors: bool = True) -> DataFrame:
    """Per (territory, year): GDP, GDP per capita and (optionally) the ten sector log indices.

    One scan and one grouped pass keyed by (territory, year): every series is a
    conditional ``max_by`` over the rows that belong to it (a row may belong to
    several), so all buffers are numeric and combine map-side.  The sector
    chains are running products over one window partitioned by territory;
    ``product`` skips NULL factors, so a missing year acts as no growth, and a
    year without a factor of its own gets no index.
    """
    constant = F.col("units").contains(CONSTANT_PRICES)
    is_gdp = (F.col("indicator") == GDP_INDICATOR) & (F.col("kind_of_activity") == TOTAL_ACTIVITY)
    is_pc = F.col("indicator") == GDP_PC_INDICATOR
    flags = {"gdp": is_gdp, "gdp_pc": is_pc}
    if sectors:
        flags.update({s: constant & (F.col("kind_of_activity") == k) for s, k in SECTORS.items()})
    wanted = is_gdp | is_pc
    if sectors:
        wanted = wanted | (constant & F.col("kind_of_activity").isin(*SECTORS.values()))
    rows = df.filter(wanted).select(
        "territory", "year", "id", parse_decimal("value").alias("v"), *[c.alias(f"__is_{n}") for n, c in flags.items()]
    )
    latest = rows.groupBy("territory", "year").agg(
        *[
            F.max_by(F.when(F.col(f"__is_{n}"), F.col("v")), F.when(F.col(f"__is_{n}"), F.col("id"))).alias(f"__v_{n}")
            for n in flags
        ]
    )
    out = [F.col("territory"), F.col("year"), F.col("__v_gdp").alias("gdp"), F.col("__v_gdp_pc").alias("gdp_pc")]
    if sectors:
        w = Window.partitionBy("territory").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for sname in SECTORS:
            factor = F.col(f"__v_{sname}") / 100
            out.append(F.when(factor.isNotNull(), safe_log(F.product(factor).over(w))).alias(f"log_{sname}_gdp"))
    return latest.select(*out)


def _constant_price_rows(df: DataFrame, kinds: list[str]) -> DataFrame:
    return df.filter(F.col("kind_of_activity").isin(*kinds) & F.col("units").contains(CONSTANT_PRICES))


def resource_chain_index_from(df: DataFrame) -> DataFrame:
    """Mineral-extraction volume index per territory: factor, chained index, log and log growth.

    Latest revision per (territory, year), NULL factors and codes dropped, the
    chain per territory by year, and region code 45 removed at the end.
    """
    rows = _constant_price_rows(df, [EXTRACTION])
    latest = latest_revision(rows, ["territory", "year"], "id", {"v": parse_decimal("value"), "okato": F.col("okato")}, ["territory"])
    factors = latest.select("territory", "year", "okato", (F.col("v") / 100).alias("factor")).filter(
        F.col("factor").isNotNull() & F.col("okato").isNotNull()
    )
    chained = chain_index(factors, ["territory"], "year", "factor", "resource_index", "log_resource_index")
    chained = first_difference(chained, ["territory"], "year", "log_resource_index", "diff_log_resource_index")
    return chained.select(
        "territory", "year", code_prefix("okato").alias("okato_region"), "factor", "resource_index",
        "log_resource_index", "diff_log_resource_index",
    ).filter(F.col("okato_region") != EXCLUDED_REGION_CODE)


def resource_chain_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained volume index of mineral extraction per territory, its log and log growth."""
    return resource_chain_index_from(indicator_obs(spark, base_dir))


def latest_sql(where: str, keys: str = "territory, year") -> str:
    return f"""SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY id DESC) AS __rn
      FROM indicator_obs WHERE {where}) WHERE __rn = 1"""


RESOURCE_CHAIN_INDEX_SQL = f"""
WITH s AS ({latest_sql(f"kind_of_activity = '{EXTRACTION}' AND units LIKE '%{CONSTANT_PRICES}%'")}),
f AS (SELECT territory, year, okato, ({PARSE_SQL}) / 100 AS factor FROM s),
c AS (SELECT *, product(factor) OVER (PARTITION BY territory ORDER BY year
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS resource_index
      FROM f WHERE factor IS NOT NULL AND okato IS NOT NULL),
l AS (SELECT *, CASE WHEN resource_index > 0 THEN ln(resource_index) END AS log_resource_index FROM c),
d AS (SELECT territory, year, substr(okato, 1, 2) AS okato_region, factor, resource_index, log_resource_index,
             log_resource_index - lag(log_resource_index) OVER (PARTITION BY territory ORDER BY year)
                 AS diff_log_resource_index
      FROM l)
SELECT * FROM d WHERE okato_region <> '{EXCLUDED_REGION_CODE}'
"""


def sector_chain_indices_from(df: DataFrame) -> DataFrame:
    """Chained log volume index of the ten control sectors, in long form, in one pass.

    One scan and one grouped latest-revision aggregate serve all sectors; the
    window is partitioned by (series, territory).
    """
    series_of = F.create_map(*[x for s, k in SECTORS.items() for x in (F.lit(k), F.lit(s))])
    rows = _constant_price_rows(df, list(SECTORS.values())).withColumn(
        "series", F.element_at(series_of, F.col("kind_of_activity"))
    )
    latest = latest_revision(rows, ["series", "territory", "year"], "id", {"v": parse_decimal("value")}, ["series", "territory"])
    factors = latest.select("series", "territory", "year", (F.col("v") / 100).alias("factor")).filter(
        F.col("factor").isNotNull()
    )
    chained = chain_index(factors, ["series", "territory"], "year", "factor", "__index", "log_index")
    return chained.select("series", "territory", "year", "log_index")


def sector_chain_indices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained log volume index per territory and year for ten sectors, long form."""
    return sector_chain_indices_from(indicator_obs(spark, base_dir))


_SECTOR_VALUES_SQL = ", ".join(f"('{s}', '{k}')" for s, k in SECTORS.items())

SECTOR_CHAIN_INDICES_SQL = f"""
WITH m AS (SELECT * FROM (VALUES {_SECTOR_VALUES_SQL}) t(series, kind)),
r AS (SELECT m.series, i.* FROM indicator_obs i JOIN m ON i.kind_of_activity = m.kind
      WHERE i.units LIKE '%{CONSTANT_PRICES}%'),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series, territory, year ORDER BY id DESC) AS __rn
                     FROM r) WHERE __rn = 1),
f AS (SELECT series, territory, year, ({PARSE_SQL}) / 100 AS factor FROM s),
c AS (SELECT *, product(factor) OVER (PARTITION BY series, territory ORDER BY year
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
      FROM f WHERE factor IS NOT NULL)
SELECT series, territory, year, CASE WHEN idx > 0 THEN ln(idx) END AS log_index FROM c
"""


def activity_chain_indices_from(df: DataFrame) -> DataFrame:
    """``(kind_of_activity, territory, year, log_index)`` of every activity that has constant-price figures."""
    rows = df.filter(F.col("units").contains(CONSTANT_PRICES))
    latest = latest_revision(
        rows, ["kind_of_activity", "territory", "year"], "id", {"v": parse_decimal("value")}, ["kind_of_activity", "territory"])
    factors = latest.withColumn("__factor", F.col("v") / 100).filter(F.col("__factor").isNotNull())
    chained = chain_index(factors, ["kind_of_activity", "territory"], "year", "__factor", "__index", "log_index")
    return chained.select("kind_of_activity", "territory", "year", "log_index")


ACTIVITY_CHAIN_INDICES_SQL = f"""
WITH f AS (SELECT kind_of_activity, territory, year, ({PARSE_SQL}) / 100 AS factor
           FROM ({latest_sql(f"units LIKE '%{CONSTANT_PRICES}%'", "kind_of_activity, territory, year")})),
c AS (SELECT *, product(factor) OVER (PARTITION BY kind_of_activity, territory ORDER BY year
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
      FROM f WHERE factor IS NOT NULL)
SELECT kind_of_activity, territory, year, CASE WHEN idx > 0 THEN ln(idx) END AS log_index FROM c
"""


def index_revision_impact_from(df: DataFrame) -> DataFrame:
    """Chained index of the first published figures beside that of the latest ones.

    Both vintages come from one grouped pass and one window; a year that only
    one of them has stays, with NULL for the other.
    """
    v = parse_decimal("value") / 100
    vintages = df.filter(F.col("units").contains(CONSTANT_PRICES)).groupBy("kind_of_activity", "territory", "year").agg(
        F.min_by(v, "id").alias("first"), F.max_by(v, "id").alias("latest")
    ).filter(F.col("first").isNotNull() | F.col("latest").isNotNull())
    w = Window.partitionBy("kind_of_activity", "territory").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    index = lambda c: F.when(F.col(c).isNotNull(), F.product(F.col(c)).over(w)).alias(f"{c}_index")
    return vintages.select("kind_of_activity", "territory", "year", index("first"), index("latest")).withColumn(
        "ratio", safe_ratio("latest_index", "first_index")
    )


def index_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far later revisions of yearly growth figures moved the chained index of every activity and territory."""
    return index_revision_impact_from(indicator_obs(spark, base_dir))


_VINTAGE_SQL = f"""
SELECT kind_of_activity, territory, year, product(factor) OVER (
         PARTITION BY kind_of_activity, territory ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS idx
FROM (SELECT kind_of_activity, territory, year, ({PARSE_SQL}) / 100 AS factor FROM (
        SELECT *, row_number() OVER (PARTITION BY kind_of_activity, territory, year ORDER BY id __ORDER__) AS __rn
        FROM indicator_obs WHERE units LIKE '%{CONSTANT_PRICES}%') WHERE __rn = 1)
WHERE factor IS NOT NULL
"""

INDEX_REVISION_IMPACT_SQL = f"""
SELECT kind_of_activity, territory, year, f.idx AS first_index, l.idx AS latest_index,
       CASE WHEN f.idx <> 0 THEN l.idx / f.idx END AS ratio
FROM ({_VINTAGE_SQL.replace("__ORDER__", "ASC")}) f FULL JOIN ({_VINTAGE_SQL.replace("__ORDER__", "DESC")}) l
USING (kind_of_activity, territory, year)
"""


def home_production_offset_index_from(df: DataFrame, offset: float = 0.001) -> DataFrame:
    """Household-production index with ``offset`` added to each factor so zeros do not absorb it."""
    rows = _constant_price_rows(df, [HOME_PRODUCTION])
    latest = latest_revision(rows, ["territory", "year"], "id", {"v": parse_decimal("value")}, ["territory"])
    factors = latest.select("territory", "year", (F.col("v") / 100 + F.lit(offset)).alias("factor")).filter(
        F.col("factor").isNotNull()
    )
    return chain_index(factors, ["territory"], "year", "factor", "index", "log_index").select(
        "territory", "year", "index", "log_index"
    )


def home_production_offset_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained household-production index with 0.001 added to every yearly factor."""
    return home_production_offset_index_from(indicator_obs(spark, base_dir))


HOME_PRODUCTION_OFFSET_INDEX_SQL = f"""
WITH s AS ({latest_sql(f"kind_of_activity = '{HOME_PRODUCTION}' AND units LIKE '%{CONSTANT_PRICES}%'")}),
f AS (SELECT territory, year, ({PARSE_SQL}) / 100 + 0.001 AS factor FROM s),
c AS (SELECT territory, year, product(factor) OVER (PARTITION BY territory ORDER BY year
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "index"
      FROM f WHERE factor IS NOT NULL)
SELECT territory, year, "index", CASE WHEN "index" > 0 THEN ln("index") END AS log_index FROM c
"""


def sector_log_growth_from(df: DataFrame) -> DataFrame:
    indices = sector_chain_indices_from(df)
    return first_difference(indices, ["series", "territory"], "year", "log_index", "growth", "gap_years").select(
        "series", "territory", "year", "growth", "gap_years"
    )


def sector_log_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log growth of each sector index between consecutive observed years of a territory."""
    return sector_log_growth_from(indicator_obs(spark, base_dir))


SECTOR_LOG_GROWTH_SQL = f"""
WITH s AS ({SECTOR_CHAIN_INDICES_SQL})
SELECT series, territory, year,
       log_index - lag(log_index) OVER (PARTITION BY series, territory ORDER BY year) AS growth,
       CAST(year - lag(year) OVER (PARTITION BY series, territory ORDER BY year) AS INTEGER) AS gap_years
FROM s
"""


# ---------------------------------------------------------------- GDP levels

def _levels(df: DataFrame, with_population: bool = False) -> DataFrame:
    """Latest GDP, GDP per capita (and population) per (territory, year) in one grouped pass."""
    v = parse_decimal("value")
    is_gdp = (F.col("indicator") == GDP_INDICATOR) & (F.col("kind_of_activity") == TOTAL_ACTIVITY)
    is_pc = F.col("indicator") == GDP_PC_INDICATOR
    is_pop = F.col("indicator") == POPULATION_INDICATOR
    wanted = is_gdp | is_pc | is_pop if with_population else is_gdp | is_pc
    rows = df.filter(wanted).select(
        "territory", "year", "id", v.alias("v"), is_gdp.alias("g"), is_pc.alias("p"), is_pop.alias("q")
    )

    def latest(flag: str):
        return F.max_by(F.when(F.col(flag), F.col("v")), F.when(F.col(flag), F.col("id")))

    aggs = [
        latest("g").alias("gdp"),
        latest("p").alias("gdp_pc"),
        F.max(F.when(F.col("g") | F.col("p"), F.lit(1))).alias("__has"),
    ]
    if with_population:
        aggs.append(latest("q").alias("population"))
    return rows.groupBy("territory", "year").agg(*aggs)


def extract_indicator_from(df: DataFrame) -> DataFrame:
    lv = _levels(df).filter(F.col("__has").isNotNull())
    return lv.select(
        "territory", "year", "gdp", safe_log("gdp").alias("log_gdp"), "gdp_pc", safe_log("gdp_pc").alias("log_gdp_pc")
    )


def extract_indicator(spark: SparkSession, base_dir: str) -> DataFrame:
    """Economy-wide GDP and GDP per capita as level and log per territory and year."""
    return extract_indicator_from(indicator_obs(spark, base_dir))


_LEVELS_SQL = f"""
SELECT territory, year, indicator, {PARSE_SQL} AS v FROM (
  SELECT *, row_number() OVER (PARTITION BY territory, year, indicator ORDER BY id DESC) AS __rn
  FROM indicator_obs
  WHERE (indicator = '{GDP_INDICATOR}' AND kind_of_activity = '{TOTAL_ACTIVITY}')
     OR indicator = '{GDP_PC_INDICATOR}' OR indicator = '{POPULATION_INDICATOR}') WHERE __rn = 1
"""

EXTRACT_INDICATOR_SQL = f"""
WITH l AS ({_LEVELS_SQL}),
w AS (SELECT territory, year,
             max(v) FILTER (WHERE indicator = '{GDP_INDICATOR}') AS gdp,
             max(v) FILTER (WHERE indicator = '{GDP_PC_INDICATOR}') AS gdp_pc
      FROM l WHERE indicator <> '{POPULATION_INDICATOR}' GROUP BY territory, year)
SELECT territory, year, gdp, CASE WHEN gdp > 0 THEN ln(gdp) END AS log_gdp,
       gdp_pc, CASE WHEN gdp_pc > 0 THEN ln(gdp_pc) END AS log_gdp_pc
FROM w
"""


def population_ratio_from(df: DataFrame) -> DataFrame:
    lv = _levels(df, with_population=True).filter(F.col("__has").isNotNull())
    implied = safe_ratio(F.col("gdp"), F.col("gdp_pc"), 1000.0)
    return lv.select(
        "territory",
        "year",
        implied.alias("implied_population"),
        F.col("population").alias("reported_population"),
    ).withColumn("ratio", safe_ratio("implied_population", "reported_population"))


def population_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population implied by GDP over GDP per capita against reported average population."""
    return population_ratio_from(indicator_obs(spark, base_dir))


POPULATION_RATIO_SQL = f"""
WITH l AS ({_LEVELS_SQL}),
w AS (SELECT territory, year,
             max(v) FILTER (WHERE indicator = '{GDP_INDICATOR}') AS gdp,
             max(v) FILTER (WHERE indicator = '{GDP_PC_INDICATOR}') AS gdp_pc,
             max(v) FILTER (WHERE indicator = '{POPULATION_INDICATOR}') AS pop,
             count(*) FILTER (WHERE indicator <> '{POPULATION_INDICATOR}') AS has
      FROM l GROUP BY territory, year),
i AS (SELECT territory, year, CASE WHEN gdp_pc <> 0 THEN gdp * 1000.0 / gdp_pc END AS implied_population,
             pop AS reported_population FROM w WHERE has > 0)
SELECT *, CASE WHEN reported_population <> 0 THEN implied_population / reported_population END AS ratio FROM i
"""


def sector_value_shares_from(df: DataFrame) -> DataFrame:
    latest = latest_revision(
        df.filter(F.col("indicator") == GDP_INDICATOR), ["territory", "year", "kind_of_activity"], "id", {"value": parse_decimal("value")}
    )
    is_total = F.col("kind_of_activity") == TOTAL_ACTIVITY
    total = F.max(F.when(is_total, F.col("value"))).over(Window.partitionBy("territory", "year"))
    return latest.withColumn("total", total).filter(~is_total).select(
        "territory", "year", "kind_of_activity", "value", "total", safe_ratio("value", "total").alias("share")
    )


def sector_value_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity's share of a territory's reported value added per year: how far regions live on extraction."""
    return sector_value_shares_from(indicator_obs(spark, base_dir))


SECTOR_VALUE_SHARES_SQL = f"""
WITH v AS (SELECT territory, year, kind_of_activity, {PARSE_SQL} AS value
           FROM ({latest_sql(f"indicator = '{GDP_INDICATOR}'", "territory, year, kind_of_activity")}))
SELECT v.territory, v.year, v.kind_of_activity, v.value, t.value AS total, CASE WHEN t.value <> 0 THEN v.value / t.value END AS share
FROM v LEFT JOIN v t ON t.territory = v.territory AND t.year = v.year AND t.kind_of_activity = '{TOTAL_ACTIVITY}'
WHERE v.kind_of_activity <> '{TOTAL_ACTIVITY}'
"""
