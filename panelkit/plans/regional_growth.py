"""What regional growth owes to extraction and to demand from outside, and what extraction does to local elections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import MODEL_LABELS, parse_decimal, recode, text_from
from panelkit.models import cluster_covariance, fit_twfe, within_transform
from panelkit.models.linear import cross_products, solve_determined
from panelkit.operators.series import panel_lag
from panelkit.plans import indicators as ind
from panelkit.plans.labels import CONSTANT_PRICES, EXTRACTION, GDP_INDICATOR, TOTAL_ACTIVITY
from panelkit.plans.municipal import SHARE_COLUMNS
from panelkit.plans.panel import PanelInputs, complete_rows, extraction_panel_from
from panelkit.session import checked_broadcast, materialize
from panelkit.sources.tables import read_table


#: Years of territories whose extraction is looked up by broadcast; more are joined by shuffle.
BROADCAST_TERRITORY_YEARS = 1_000_000


# ---------------------------------------------------------------- spillovers of extraction

def extraction_spillovers_from(indicators: DataFrame) -> DataFrame:
    """One fixed-effects elasticity per activity, all fitted in one go.

    Each activity has territory and year effects of its own.  With effects named
    by activity and territory, and by activity and year, the activities are
    unconnected parts of one panel, so one transform removes all effects.
    """
    kind = "kind_of_activity"
    activities = indicators.filter(F.col("units").contains(CONSTANT_PRICES) & (F.col(kind) != EXTRACTION)).select(kind).distinct()
    extraction = materialize(ind.resource_chain_index_from(indicators).select("territory", "year", "log_resource_index"), "extraction")
    extraction = checked_broadcast(extraction, BROADCAST_TERRITORY_YEARS)
    rows = ind.activity_chain_indices_from(indicators).filter(F.col(kind) != EXTRACTION).join(extraction, ["territory", "year"])
    named = rows.dropna(subset=["log_index", "log_resource_index"]).select(
        "log_index", "log_resource_index", F.struct(kind, "territory").alias("series"), F.struct(kind, "year").alias("period"))
    w = within_transform(named, "series", "period", ["log_index", "log_resource_index"], method="gradient")
    frame = w.frame.select("*", "series.*")
    y, x = (F.col(w.columns[c]) for c in ("log_index", "log_resource_index"))
    fits = frame.groupBy(kind).agg(
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(F.col("log_resource_index") ** 2).alias("raw"), F.count("*").alias("n_obs"))
    # where the effects absorb extraction, what is left of it is rounding
    fits = fits.withColumn("estimate", F.when(F.col("sxx") > 1e-18 * F.col("raw"), F.col("sxy") / F.col("sxx")))
    scores = frame.join(fits.select(kind, "estimate"), kind).groupBy(kind, "territory").agg(F.sum(x * (y - F.col("estimate") * x)).alias("s"))
    errors = scores.groupBy(kind).agg(F.sqrt(F.sum(F.col("s") ** 2)).alias("spread"), F.count("*").alias("n_territories"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return activities.join(fits, kind, "left").join(errors, kind, "left").select(
        kind, "estimate", F.when(F.col("estimate").isNotNull(), F.col("spread") / F.col("sxx")).alias("std_error"),
        count("n_obs"), count("n_territories"))


def extraction_spillovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which other activities grow or shrink where extraction expands: an elasticity each, with errors clustered by territory."""
    return extraction_spillovers_from(read_table(spark, base_dir, "indicator_obs"))


# ---------------------------------------------------------------- demand from outside

def shift_share_growth_from(indicators: DataFrame) -> DataFrame:
    """Growth that a territory's activities had elsewhere, weighted by what they were worth to it the year before."""
    level, growth = F.col("indicator") == GDP_INDICATOR, F.col("units").contains(CONSTANT_PRICES)

    series = ["territory", "kind_of_activity"]
    rows = indicators.filter(level | growth).select(
        *series, "year", "id", level.alias("is_level"), growth.alias("is_growth"),
        F.when(F.col("okato").isNotNull(), parse_decimal("value")).alias("v"))
    latest = lambda flag, name: F.max_by(F.when(F.col(flag), F.col("v")), F.when(F.col(flag), F.col("id"))).alias(name)
    # dealt by series once, neither the latest figures nor the lag need another shuffle
    figures = rows.repartition(*series).groupBy(*series, "year").agg(latest("is_level", "level"), latest("is_growth", "growth"))
    weighted = materialize(panel_lag(figures, series, "year", "level", "w", 1).filter("growth is not null").drop("level"), "weighted-growth")
    is_total = F.col("kind_of_activity") == TOTAL_ACTIVITY
    cells = weighted.filter(~is_total & F.col("growth").isNotNull() & (F.col("w") > 0))
    everywhere = cells.groupBy("kind_of_activity", "year").agg(
        F.sum("w").alias("all_w"), F.sum(F.col("w") * F.col("growth")).alias("all_wg"), F.count("*").alias("n"))
    elsewhere = (F.col("all_wg") - F.col("w") * F.col("growth")) / (F.col("all_w") - F.col("w"))
    predicted = cells.join(checked_broadcast(everywhere), ["kind_of_activity", "year"]).filter("n > 1 and all_w > w").groupBy("territory", "year").agg(
        (F.sum(F.col("w") * elsewhere) / F.sum("w")).alias("predicted_growth"), F.count("*").alias("n_activities"))
    actual = weighted.filter(is_total).select("territory", "year", F.col("growth").alias("actual_growth"))
    return predicted.join(actual, ["territory", "year"], "left").select("territory", "year", "predicted_growth", "actual_growth", "n_activities")


def shift_share_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """The growth each territory would have had if its activities had grown as they did elsewhere, beside its actual growth."""
    return shift_share_growth_from(read_table(spark, base_dir, "indicator_obs"))


SHIFT_SHARE_GROWTH_SQL = f"""
WITH l AS (SELECT territory, kind_of_activity, year, {ind.PARSE_SQL} AS w
           FROM ({ind.latest_sql(f"indicator = '{GDP_INDICATOR}'", "territory, kind_of_activity, year")}) WHERE okato IS NOT NULL),
g AS (SELECT territory, kind_of_activity, year, {ind.PARSE_SQL} AS growth
      FROM ({ind.latest_sql(f"units LIKE '%{CONSTANT_PRICES}%'", "territory, kind_of_activity, year")}) WHERE okato IS NOT NULL),
c AS (SELECT g.*, l.w FROM g JOIN l ON l.territory = g.territory AND l.kind_of_activity = g.kind_of_activity AND l.year = g.year - 1
      WHERE growth IS NOT NULL AND w > 0 AND g.kind_of_activity <> '{TOTAL_ACTIVITY}'),
e AS (SELECT a.territory, a.year, a.kind_of_activity, any_value(a.w) AS w, sum(b.w * b.growth) / sum(b.w) AS elsewhere
      FROM c a JOIN c b ON b.kind_of_activity = a.kind_of_activity AND b.year = a.year AND b.territory <> a.territory GROUP BY ALL),
p AS (SELECT territory, year, sum(w * elsewhere) / sum(w) AS predicted_growth, count(*) AS n_activities FROM e GROUP BY ALL)
SELECT p.territory, p.year, predicted_growth, g.growth AS actual_growth, n_activities
FROM p LEFT JOIN g ON g.territory = p.territory AND g.year = p.year AND g.kind_of_activity = '{TOTAL_ACTIVITY}'
"""


# ---------------------------------------------------------------- losses of mayoral elections

def election_risk_from(p: PanelInputs) -> DataFrame:
    """``(oktmo, territory, year, lost, log_resource_index, log_gdp_pc)`` of municipalities that elected their mayor the year before.

    ``lost`` is 100 where the election was given up that year, else 0; the other
    figures are those of the year before.  Municipality-years with contradicting
    records are left out.
    """
    yearly = p.municipal.distinct().groupBy("oktmo", "year").agg(
        F.count("*").alias("n"), F.max(recode("model", MODEL_LABELS)).alias("model"), F.max(text_from("region", 6)).alias("territory")
    ).filter("n = 1")
    known = F.col("model").isin(*SHARE_COLUMNS.values())
    now = yearly.filter(known).select("oktmo", "year", F.when(F.col("model") == "Elected mayor", 0.0).otherwise(100.0).alias("lost"))
    before = yearly.filter(F.col("model") == "Elected mayor").select("oktmo", (F.col("year") + 1).alias("year"), "territory")
    panel = extraction_panel_from(p).select("territory", (F.col("year") + 1).alias("year"), "log_resource_index", "log_gdp_pc")
    rows = now.join(before, ["oktmo", "year"]).join(panel, ["territory", "year"])
    return complete_rows(rows, ["log_resource_index", "log_gdp_pc"])


def mayoral_election_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do municipalities in extraction-rich regions keep mayoral elections longer?

    The yearly risk of losing them, in percent, on the region's extraction and GDP
    per capita the year before, with territory and year effects and errors
    clustered by territory.  What the observations do not determine is NULL.
    """
    terms = ["log_resource_index", "log_gdp_pc"]
    fit = fit_twfe(election_risk_from(PanelInputs.read(spark, base_dir)), "territory", "year", ["lost"], terms)[0]
    frame = fit.within.frame
    sums = frame.agg(F.count(F.when(F.col("lost") > 0, 1)), *[F.var_pop(c) for c in terms]).first()
    mat, n = cross_products(frame, fit.x_cols())
    known = solve_determined(mat, mat @ fit.beta, [float(v or 0.0) * n for v in sums[1:]])
    errors = cluster_covariance([fit])[0].entity.diagonal() ** 0.5
    rows = [(t, float(b), float(s), fit.n_obs, sums[0], fit.n_entities) if b == b else (t, None, None, fit.n_obs, sums[0], fit.n_entities)
            for t, b, s in zip(terms, known, errors)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, n_obs bigint, n_lost bigint, n_territories bigint")
