"""The territory x year analysis panel and the jobs that check, describe and chart it."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import is_finite, safe_log, safe_ratio
from panelkit.operators.clean import distinct_rows, drop_incomplete
from panelkit.operators.describe import binned_scatter, histogram, scale_to_max, summarize
from panelkit.operators.describe import summary_statistics as column_statistics
from panelkit.operators.panel import encode_factor, order_panel as number_panel_rows
from panelkit.operators.panel import panel_dimensions as dimensions_of
from panelkit.operators.panel import validate_keys
from panelkit.operators.series import panel_lag
from panelkit.plans import indicators as ind
from panelkit.plans import municipal as mun
from panelkit.plans import shocks
from panelkit.plans.labels import CONSTANT_PRICES, SECTOR_COLUMNS, SECTORS
from panelkit.session import checked_broadcast, materialize, scratch_path
from panelkit.sources.tables import read_table

ENTITY, TIME = "territory", "year"
SHARES = ["share_elected", "share_city_manager", "share_appointed"]
PANEL_COLUMNS = [
    "territory", "year", "resource_index", "log_resource_index", *SHARES,
    "gdp", "log_gdp", "gdp_pc", "log_gdp_pc", "population", "oil_shock",
]
REGRESSORS = ["log_resource_index", "log_gdp_pc", "log_gdp", *SECTOR_COLUMNS]
PANEL_SCHEMA = "territory string, year int, " + ", ".join(f"{c} double" for c in PANEL_COLUMNS[2:])
# The published models control for population; GDP per capita would say the same beside GDP.
PUBLISHED_REGRESSORS = ["log_resource_index", "log_gdp", "log_population", *SECTOR_COLUMNS]
INSTRUMENT = "instrument"
# Calendar years of a monthly series: a bounded dimension, broadcast after a size check.
YEARS_MAX_ROWS = 10_000


class PanelInputs:
    """The three source tables of the panel, read once per job."""

    def __init__(self, indicators: DataFrame, municipal: DataFrame, oil: DataFrame):
        self.indicators, self.municipal, self.oil = indicators, municipal, oil

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "PanelInputs":
        return cls(
            read_table(spark, base_dir, "indicator_obs"),
            read_table(spark, base_dir, "municipal_models"),
            read_table(spark, base_dir, "oil_shock_months"),
        )


def index_share_rows_from(p: PanelInputs) -> DataFrame:
    """Extraction index joined to governance shares (fractions), repeated rows collapsed."""
    rci = ind.resource_chain_index_from(p.indicators).select(ENTITY, TIME, "resource_index", "log_resource_index")
    shares = mun.model_shares_by_region_from(p.municipal).withColumnRenamed("region_name", ENTITY)
    joined = rci.join(shares, [ENTITY, TIME], "inner").filter(
        F.col("share_elected").isNotNull() & F.col("resource_index").isNotNull()
    )
    return distinct_rows(joined)


def distinct_panel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows of the index-share join, before further series are attached."""
    rows = index_share_rows_from(PanelInputs.read(spark, base_dir))
    return rows.select(ENTITY, TIME, "resource_index", "share_city_manager", "share_elected", "share_appointed")


def _joined_panel(p: PanelInputs, sectors: bool = True) -> DataFrame:
    """Index-share rows with every indicator series and the yearly shock attached.

    The extraction chain and the wide sector/GDP frame are the only two passes
    over the indicator table; both join on (territory, year) and the shock on year.
    """
    core = index_share_rows_from(p)
    wide = ind.panel_series_wide(p.indicators, sectors)
    shock = checked_broadcast(shocks.yearly_oil_shock_from(p.oil).select(TIME, "oil_shock"), YEARS_MAX_ROWS)
    panel = core.join(wide, [ENTITY, TIME], "left").join(shock, TIME, "left")
    return panel.select(
        ENTITY, TIME, "resource_index", "log_resource_index",
        *[(F.col(s) * 100).alias(s) for s in SHARES],
        "gdp", safe_log("gdp").alias("log_gdp"), "gdp_pc", safe_log("gdp_pc").alias("log_gdp_pc"),
        safe_ratio("gdp", "gdp_pc").alias("population"), "oil_shock", *(SECTOR_COLUMNS if sectors else []),
    )


def extraction_panel_from(p: PanelInputs) -> DataFrame:
    """Territory x year panel: extraction index, shares in percent, GDP levels, population, shock."""
    return _joined_panel(p, sectors=False).select(*PANEL_COLUMNS)


def panel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extraction panel computed from the tables, for jobs that go on from it."""
    return extraction_panel_from(PanelInputs.read(spark, base_dir))


def publish_extraction_panel(
    spark: SparkSession, base_dir: str, out_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the panel key, write the report and the panel partitioned by year.

    Partitions are overwritten dynamically, so a rerun after a stop replaces
    the years it writes instead of appending to them.  Returns the report row.
    """
    panel = panel_rows(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)  # checked, then written
    try:
        validate_keys(panel, ENTITY, TIME, strict=strict).write.mode("overwrite").json(f"{out_dir}/key_report")
        write_partitioned(panel, f"{out_dir}/panel", TIME)
    finally:
        panel.unpersist()
    return spark.read.json(f"{out_dir}/key_report")


def extraction_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extraction index, governance shares, GDP, GDP per capita and yearly oil shock per territory-year.

    The panel is checked for repeated keys and published by year (see
    :func:`publish_extraction_panel`); what is returned is read from there.
    """
    out_dir = out_dir or scratch_path(spark, "extraction_panel")
    publish_extraction_panel(spark, base_dir, out_dir)
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{out_dir}/panel").select(*PANEL_COLUMNS)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (idempotent on rerun)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


_CORE_SQL = f"""
SELECT DISTINCT r.territory, r.year, r.resource_index, r.log_resource_index,
       s.share_elected, s.share_city_manager, s.share_appointed
FROM ({ind.RESOURCE_CHAIN_INDEX_SQL}) r JOIN ({mun.MODEL_SHARES_BY_REGION_SQL}) s
  ON r.territory = s.region_name AND r.year = s.year
WHERE s.share_elected IS NOT NULL AND r.resource_index IS NOT NULL
"""

DISTINCT_PANEL_ROWS_SQL = f"""
SELECT territory, year, resource_index, share_city_manager, share_elected, share_appointed FROM ({_CORE_SQL})
"""

EXTRACTION_PANEL_SQL = f"""
SELECT c.territory, c.year, c.resource_index, c.log_resource_index,
       100 * c.share_elected AS share_elected, 100 * c.share_city_manager AS share_city_manager,
       100 * c.share_appointed AS share_appointed,
       e.gdp, CASE WHEN e.gdp > 0 THEN ln(e.gdp) END AS log_gdp,
       e.gdp_pc, CASE WHEN e.gdp_pc > 0 THEN ln(e.gdp_pc) END AS log_gdp_pc,
       CASE WHEN e.gdp_pc <> 0 THEN e.gdp / e.gdp_pc END AS population, o.oil_shock
FROM ({_CORE_SQL}) c
LEFT JOIN ({ind.EXTRACT_INDICATOR_SQL}) e ON e.territory = c.territory AND e.year = c.year
LEFT JOIN ({shocks.YEARLY_OIL_SHOCK_SQL}) o ON o.year = c.year
"""


# ---------------------------------------------------------------- checks and dimensions

def validate_panel_keys(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """One report row on the panel key: rows, NULL keys, duplicate keys and their rows; ``strict`` raises if any is wrong."""
    return validate_keys(panel_rows(spark, base_dir), ENTITY, TIME, strict=strict)


VALIDATE_PANEL_KEYS_SQL = f"""
WITH k AS (SELECT territory, year, count(*) AS n FROM ({EXTRACTION_PANEL_SQL}) GROUP BY ALL),
r AS (SELECT coalesce(sum(n), 0) AS n_rows,
             coalesce(sum(n) FILTER (WHERE territory IS NULL OR year IS NULL), 0) AS n_null_keys,
             count(*) FILTER (WHERE territory IS NOT NULL AND year IS NOT NULL AND n > 1) AS n_duplicate_keys,
             coalesce(sum(n) FILTER (WHERE territory IS NOT NULL AND year IS NOT NULL AND n > 1), 0)
                 AS n_duplicate_rows
      FROM k)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null_keys AS BIGINT) AS n_null_keys,
       CAST(n_duplicate_keys AS BIGINT) AS n_duplicate_keys, CAST(n_duplicate_rows AS BIGINT) AS n_duplicate_rows,
       n_null_keys = 0 AND n_duplicate_keys = 0 AND n_duplicate_rows = 0 AS valid
FROM r
"""

PANEL_DOUBLE_COLUMNS = [c for c in PANEL_COLUMNS if c not in (ENTITY, TIME)]


def summary_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric panel column: n, min, quartiles, mean, sd and max (exact, interpolated)."""
    return column_statistics(panel_rows(spark, base_dir), PANEL_DOUBLE_COLUMNS)


_LONG_PANEL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS v FROM p" for c in PANEL_DOUBLE_COLUMNS
)

SUMMARY_STATISTICS_SQL = f"""
WITH p AS ({EXTRACTION_PANEL_SQL})
SELECT "column", count(v) AS n, min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS sd,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM ({_LONG_PANEL_SQL})
GROUP BY "column"
"""


def encode_territory_factor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level number of each territory in code-point order, with its panel rows."""
    return encode_factor(panel_rows(spark, base_dir), ENTITY)


ENCODE_TERRITORY_FACTOR_SQL = f"""
SELECT territory, CAST(row_number() OVER (ORDER BY territory) AS INTEGER) AS level, n_rows
FROM (SELECT territory, count(*) AS n_rows FROM ({EXTRACTION_PANEL_SQL}) WHERE territory IS NOT NULL GROUP BY 1)
"""


def order_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each territory's panel rows numbered in year order, with the territory's row count."""
    panel = panel_rows(spark, base_dir).select(ENTITY, TIME)
    return number_panel_rows(panel, ENTITY, TIME)


ORDER_PANEL_SQL = f"""
SELECT territory, year, CAST(row_number() OVER (PARTITION BY territory ORDER BY year) AS INTEGER) AS seq,
       count(*) OVER (PARTITION BY territory) AS n_periods
FROM ({EXTRACTION_PANEL_SQL})
"""


# ---------------------------------------------------------------- lags, instrument, sectors

def with_lag_and_instrument(panel: DataFrame) -> DataFrame:
    """Add the one-period lag of the log extraction index and the shock-exposure instrument."""
    lagged = panel_lag(panel, [ENTITY], TIME, "log_resource_index", "lag_log_resource_index", 1)
    return lagged.withColumn(INSTRUMENT, F.col("oil_shock") * F.col("lag_log_resource_index"))


def panel_lag_log_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log extraction index one year earlier per territory, NULL after a gap."""
    lagged = with_lag_and_instrument(panel_rows(spark, base_dir))
    return lagged.select(ENTITY, TIME, "log_resource_index", "lag_log_resource_index")


_LAG_SQL = f"""
SELECT *, max(log_resource_index) OVER (PARTITION BY territory ORDER BY year
                                        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS lag_log_resource_index
FROM ({EXTRACTION_PANEL_SQL})
"""

PANEL_LAG_LOG_INDEX_SQL = f"SELECT territory, year, log_resource_index, lag_log_resource_index FROM ({_LAG_SQL})"


def shock_exposure_instrument(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly oil news shock times the territory's log extraction index one year earlier."""
    lagged = with_lag_and_instrument(panel_rows(spark, base_dir))
    return lagged.select(ENTITY, TIME, "oil_shock", "lag_log_resource_index", INSTRUMENT)


SHOCK_EXPOSURE_INSTRUMENT_SQL = f"""
SELECT territory, year, oil_shock, lag_log_resource_index, oil_shock * lag_log_resource_index AS instrument
FROM ({_LAG_SQL})
"""


def join_sector_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel rows with the ten sector log indices as columns."""
    return _joined_panel(PanelInputs.read(spark, base_dir)).select(ENTITY, TIME, *SECTOR_COLUMNS)


_SECTOR_WIDE_SQL = f"""
SELECT territory, year, {", ".join(f"max(log_index) FILTER (WHERE series = '{s}') AS log_{s}_gdp" for s in SECTORS)}
FROM ({ind.SECTOR_CHAIN_INDICES_SQL}) GROUP BY territory, year
"""

_WITH_SECTORS_SQL = f"""
SELECT p.*, {", ".join(f"w.log_{s}_gdp" for s in SECTORS)}
FROM ({_LAG_SQL}) p LEFT JOIN ({_SECTOR_WIDE_SQL}) w ON w.territory = p.territory AND w.year = p.year
"""

JOIN_SECTOR_SERIES_SQL = f"SELECT territory, year, {', '.join(SECTOR_COLUMNS)} FROM ({_WITH_SECTORS_SQL})"


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows with sector indices where no column is NULL or NaN (infinities kept)."""
    joined = _joined_panel(PanelInputs.read(spark, base_dir))
    return drop_incomplete(joined.select(*PANEL_COLUMNS, *SECTOR_COLUMNS))


_ALL_WIDE = [*PANEL_COLUMNS, *SECTOR_COLUMNS]
DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT {", ".join(_ALL_WIDE)} FROM ({_WITH_SECTORS_SQL})
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _ALL_WIDE)}
  AND {" AND ".join(f"NOT isnan({c})" for c in _ALL_WIDE if c not in (ENTITY, TIME))}
"""


def analysis_panel_from(p: PanelInputs) -> DataFrame:
    """Full panel: extraction panel, lag and instrument (from the full panel), sector indices."""
    return with_lag_and_instrument(_joined_panel(p))


def build_analysis_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full territory x year analysis panel used by the models and reports."""
    return analysis_panel_from(PanelInputs.read(spark, base_dir))


MODEL_FRAME_COLUMNS = [
    ENTITY, TIME, *SHARES, "log_resource_index", "log_gdp_pc", "log_gdp", "log_population", *SECTOR_COLUMNS, INSTRUMENT,
]


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` are all present and finite."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & is_finite(c)
    return df.filter(keep)


def model_frame_from(p: PanelInputs) -> DataFrame:
    """Complete-case estimation sample; lags come from the full panel before rows are dropped."""
    full = analysis_panel_from(p).withColumn("log_population", safe_log("population"))
    return complete_rows(full.select(*MODEL_FRAME_COLUMNS), MODEL_FRAME_COLUMNS[2:])


def published_sample_from(p: PanelInputs) -> DataFrame:
    """Rows with the three shares and the published regressors; the instrument plays no part."""
    columns = [*SHARES, *PUBLISHED_REGRESSORS]
    full = _joined_panel(p).withColumn("log_population", safe_log("population"))
    return complete_rows(full.select(ENTITY, TIME, *columns), columns)


def model_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcomes, regressors and the instrument on complete, finite rows."""
    return model_frame_from(PanelInputs.read(spark, base_dir))


MODEL_FRAME_SQL = f"""
SELECT {", ".join(MODEL_FRAME_COLUMNS)}
FROM (SELECT *, oil_shock * lag_log_resource_index AS instrument, CASE WHEN population > 0 THEN ln(population) END AS log_population
      FROM ({_WITH_SECTORS_SQL}))
WHERE {" AND ".join(f"{c} IS NOT NULL AND isfinite({c})" for c in MODEL_FRAME_COLUMNS[2:])}
"""


def panel_dimensions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, territories, fewest and most years per territory, distinct years, balance."""
    return dimensions_of(model_frame(spark, base_dir), ENTITY, TIME)


PANEL_DIMENSIONS_SQL = f"""
WITH m AS ({MODEL_FRAME_SQL}), e AS (SELECT territory, count(*) AS t FROM m GROUP BY 1),
d AS (SELECT sum(t) AS n_rows, count(*) AS n_entities, min(t) AS min_periods, max(t) AS max_periods FROM e),
y AS (SELECT count(DISTINCT year) AS n_periods FROM m)
SELECT CAST(n_rows AS BIGINT) AS n_rows, n_entities, min_periods, max_periods, n_periods,
       min_periods = n_periods AND max_periods = n_periods AS balanced
FROM d, y
"""


# ---------------------------------------------------------------- name matching

def unmatched_region_names_from(p: PanelInputs) -> DataFrame:
    left = (
        ind.resource_chain_index_from(p.indicators)
        .groupBy(F.col(ENTITY).alias("name"))
        .agg(F.countDistinct(TIME).cast("bigint").alias("n_years"))
    )
    right = (
        p.municipal.select(F.substr(F.col("region"), F.lit(6)).alias("name"), TIME)
        .groupBy("name")
        .agg(F.countDistinct(TIME).cast("bigint").alias("n_years"))
    )
    only_left = left.join(right.select("name"), "name", "left_anti").withColumn("side", F.lit("indicators"))
    only_right = right.join(left.select("name"), "name", "left_anti").withColumn("side", F.lit("municipal"))
    return only_left.unionByName(only_right).select("name", "side", "n_years")


def unmatched_region_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Territory and region names that find no partner in the panel join (exact text)."""
    return unmatched_region_names_from(PanelInputs.read(spark, base_dir))


UNMATCHED_REGION_NAMES_SQL = f"""
WITH l AS (SELECT territory AS name, count(DISTINCT year) AS n_years FROM ({ind.RESOURCE_CHAIN_INDEX_SQL}) GROUP BY 1),
r AS (SELECT substr(region, 6) AS name, count(DISTINCT year) AS n_years FROM municipal_models GROUP BY 1)
SELECT name, 'indicators' AS side, n_years FROM l WHERE name NOT IN (SELECT name FROM r WHERE name IS NOT NULL)
UNION ALL
SELECT name, 'municipal' AS side, n_years FROM r WHERE name NOT IN (SELECT name FROM l WHERE name IS NOT NULL)
"""


# ---------------------------------------------------------------- chart data

def scatter_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elected-mayor share against log extraction index, reduced to grid cells per year."""
    panel = panel_rows(spark, base_dir)
    return binned_scatter(panel, TIME, "log_resource_index", "share_elected", 0.1, 5.0)


SCATTER_GRID_SQL = f"""
SELECT year, CAST(floor(log_resource_index / 0.1) AS BIGINT) AS xbin, CAST(floor(share_elected / 5) AS BIGINT) AS ybin,
       count(*) AS n, avg(log_resource_index) AS mean_x, avg(share_elected) AS mean_y
FROM ({EXTRACTION_PANEL_SQL}) WHERE log_resource_index IS NOT NULL AND share_elected IS NOT NULL
GROUP BY ALL
"""


def elected_share_gdp_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elected-mayor share against log GDP per capita, reduced to grid cells per year."""
    return binned_scatter(panel_rows(spark, base_dir), TIME, "log_gdp_pc", "share_elected", 0.1, 5.0)


ELECTED_SHARE_GDP_GRID_SQL = f"""
SELECT year, CAST(floor(log_gdp_pc / 0.1) AS BIGINT) AS xbin, CAST(floor(share_elected / 5) AS BIGINT) AS ybin,
       count(*) AS n, avg(log_gdp_pc) AS mean_x, avg(share_elected) AS mean_y
FROM ({EXTRACTION_PANEL_SQL}) WHERE log_gdp_pc IS NOT NULL AND share_elected IS NOT NULL
GROUP BY ALL
"""


def resource_index_histogram_from(indicators: DataFrame, bins: int = 30) -> DataFrame:
    values = ind.resource_chain_index_from(indicators).select(TIME, "log_resource_index")
    return histogram(values, TIME, "log_resource_index", bins)


def resource_index_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the log extraction index per year on 30 shared bins (ridge chart data)."""
    return resource_index_histogram_from(read_table(spark, base_dir, "indicator_obs"))


RESOURCE_INDEX_HISTOGRAM_SQL = f"""
WITH v AS (SELECT year, log_resource_index AS x FROM ({ind.RESOURCE_CHAIN_INDEX_SQL}) WHERE log_resource_index IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29 AS w FROM v),
b AS (SELECT year, CASE WHEN w > 0 THEN CAST(ceil(x / w - 0.5) AS BIGINT) ELSE 0 END AS bin FROM v, m),
sz AS (SELECT year, count(*) AS n FROM b GROUP BY 1),
sp AS (SELECT min(bin) AS blo, max(bin) AS bhi FROM b),
g AS (SELECT sz.year, sz.n, s.bin FROM sz, sp, generate_series(sp.blo, sp.bhi) s(bin)),
c AS (SELECT year, bin, count(*) AS cnt FROM b GROUP BY ALL)
SELECT g.year, g.bin, CASE WHEN m.w > 0 THEN g.bin * m.w ELSE m.lo END AS center,
       coalesce(c.cnt, 0) AS count,
       CASE WHEN m.w > 0 THEN coalesce(c.cnt, 0) / (g.n * m.w) END AS density
FROM g CROSS JOIN m LEFT JOIN c ON c.year = g.year AND c.bin = g.bin
"""


def ridge_heights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram densities over the tallest bin of all years; bins under 1% of it removed."""
    hist = resource_index_histogram(spark, base_dir).filter(F.col("density").isNotNull())
    return scale_to_max(hist, "density", "height", 0.01).select(TIME, "bin", "center", "height")


RIDGE_HEIGHTS_SQL = f"""
WITH h AS ({RESOURCE_INDEX_HISTOGRAM_SQL}),
d AS (SELECT year, bin, center, density / (SELECT max(density) FROM h) AS height FROM h WHERE density IS NOT NULL)
SELECT * FROM d WHERE height >= 0.01
"""


def sector_index_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of each sector's log index across territories per year."""
    sectors = ind.sector_chain_indices_from(read_table(spark, base_dir, "indicator_obs"))
    s = summarize(sectors, ["series", TIME], "log_index", exact=True)
    return s.select("series", TIME, "n", "mean", "sd", "min", "median", "max")


SECTOR_INDEX_SUMMARY_SQL = f"""
SELECT series, year, count(log_index) AS n, avg(log_index) AS mean,
       CASE WHEN count(log_index) >= 2 THEN stddev_samp(log_index) END AS sd,
       min(log_index) AS min, quantile_cont(log_index, 0.5) AS median, max(log_index) AS max
FROM ({ind.SECTOR_CHAIN_INDICES_SQL}) GROUP BY series, year
"""


def sector_panel_coverage_from(p: PanelInputs) -> DataFrame:
    panel = materialize(extraction_panel_from(p).select(ENTITY, TIME), "panel-keys")
    indices = ind.activity_chain_indices_from(p.indicators).filter(F.col("log_index").isNotNull())
    covered = panel.join(indices, [ENTITY, TIME]).groupBy("kind_of_activity").agg(
        F.count(F.lit(1)).alias("n_covered"), F.countDistinct(ENTITY).alias("n_territories"),
        F.min(TIME).alias("first_year"), F.max(TIME).alias("last_year"),
    )
    activities = p.indicators.filter(F.col("units").contains(CONSTANT_PRICES)).select("kind_of_activity").distinct()
    n_panel = F.lit(panel.count()).cast("bigint")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return activities.join(covered, "kind_of_activity", "left").select(
        "kind_of_activity", n_panel.alias("n_panel"), count("n_covered"),
        F.when(n_panel > 0, F.coalesce("n_covered", F.lit(0)) / n_panel).alias("coverage"),
        count("n_territories"), "first_year", "last_year",
    )


def sector_panel_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For how much of the panel each activity has a volume index: the ground for choosing the sectors in the models."""
    return sector_panel_coverage_from(PanelInputs.read(spark, base_dir))


SECTOR_PANEL_COVERAGE_SQL = f"""
WITH p AS (SELECT territory, year FROM ({EXTRACTION_PANEL_SQL})),
a AS (SELECT DISTINCT kind_of_activity FROM indicator_obs WHERE units LIKE '%{CONSTANT_PRICES}%'),
c AS (SELECT kind_of_activity, count(*) AS n_covered, count(DISTINCT territory) AS n_territories,
             min(year) AS first_year, max(year) AS last_year
      FROM p JOIN ({ind.ACTIVITY_CHAIN_INDICES_SQL}) i USING (territory, year) WHERE log_index IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS n_panel FROM p)
SELECT a.kind_of_activity, n_panel, coalesce(n_covered, 0) AS n_covered,
       CASE WHEN n_panel > 0 THEN coalesce(n_covered, 0) / n_panel END AS coverage,
       coalesce(n_territories, 0) AS n_territories, first_year, last_year
FROM a CROSS JOIN n LEFT JOIN c ON c.kind_of_activity = a.kind_of_activity
"""
