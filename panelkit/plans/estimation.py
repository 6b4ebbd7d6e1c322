"""Fixed-effects, instrumental-variable and pooled models of governance shares on the panel.

Fits run on the complete-case model frame.  Rows stay in Spark; the result
tables (one row per term, outcome or pair of terms) are built from the k x k
matrices the fits return.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelkit.models import cluster_covariance, fit_pooled, fit_twfe, fit_twfe_iv, t_two_sided_p, within_transform
from panelkit.models.linear import FixedEffectsFit
from panelkit.models.leave_out import leave_one_out
from panelkit.operators.panel import panel_dimensions as dimensions_of
from panelkit.plans.panel import (
    ENTITY, INSTRUMENT, PUBLISHED_REGRESSORS, REGRESSORS, SHARES, TIME, PanelInputs, complete_rows, model_frame_from, panel_rows,
    published_sample_from,
)
from panelkit.session import scratch_path

OUTCOME = "share_elected"
ENDOGENOUS = "log_resource_index"
CONTROLS = [r for r in REGRESSORS if r != ENDOGENOUS]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _num(x) -> float | None:
    if x is None:
        return None
    x = float(x)
    return None if math.isnan(x) else x


def _frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return model_frame_from(PanelInputs.read(spark, base_dir))


def _fits(spark: SparkSession, base_dir: str, outcomes=tuple(SHARES)) -> list[FixedEffectsFit]:
    return fit_twfe(_frame(spark, base_dir), ENTITY, TIME, list(outcomes), REGRESSORS)


def within_transform_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shares and regressors with territory and year effects removed, in long form."""
    cols = [*SHARES, *REGRESSORS]
    w = within_transform(_frame(spark, base_dir), ENTITY, TIME, cols)
    wide = w.frame.select(ENTITY, TIME, *[F.col(w.columns[c]).alias(c) for c in cols])
    return wide.unpivot([ENTITY, TIME], cols, "column", "value_within")


def twfe_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-way fixed-effects coefficients of the elected-mayor share."""
    fit = _fits(spark, base_dir, [OUTCOME])[0]
    rows = [(t, _num(b)) for t, b in zip(fit.terms, fit.beta)]
    return spark.createDataFrame(rows, _schema(("term", StringType()), ("estimate", DoubleType())))


def twfe_multi_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fixed-effects design for the three shares: estimates and classical errors."""
    rows = []
    for fit in _fits(spark, base_dir):
        for t, b, s in zip(fit.terms, fit.beta, fit.classical_se()):
            rows.append((fit.outcome, t, _num(b), _num(s)))
    return spark.createDataFrame(
        rows,
        _schema(("outcome", StringType()), ("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType())),
    )


def coefficient_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate, classical error, t and two-sided p per term of the elected-share model."""
    fit = _fits(spark, base_dir, [OUTCOME])[0]
    rows = [
        (r["term"], _num(r["estimate"]), _num(r["std_error"]), _num(r["t_stat"]), _num(r["p_value"]), fit.df_resid)
        for r in fit.coefficient_table()
    ]
    return spark.createDataFrame(
        rows,
        _schema(
            ("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType()),
            ("t_stat", DoubleType()), ("p_value", DoubleType()), ("df", LongType()),
        ),
    )


def fit_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """RSS, TSS, within R², adjusted R², F and its p value per share outcome."""
    rows = [
        (f.outcome, f.n_obs, _num(f.rss), _num(f.tss), _num(f.r2), _num(f.adj_r2), _num(f.f_stat), f.df_resid,
         _num(f.f_p_value))
        for f in _fits(spark, base_dir)
    ]
    return spark.createDataFrame(
        rows,
        _schema(
            ("outcome", StringType()), ("n_obs", LongType()), ("rss", DoubleType()), ("tss", DoubleType()),
            ("r2", DoubleType()), ("adj_r2", DoubleType()), ("f_stat", DoubleType()), ("df", LongType()),
            ("f_p_value", DoubleType()),
        ),
    )


def vcov_double_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covariance clustered by territory plus by year minus the heteroskedastic part (k² rows)."""
    fit = _fits(spark, base_dir, [OUTCOME])[0]
    parts = cluster_covariance([fit], hc3=False)[0]
    rows = []
    for i, a in enumerate(fit.terms):
        for j, b in enumerate(fit.terms):
            rows.append(
                (a, b, _num(parts.entity[i, j]), _num(parts.time[i, j]), _num(parts.white[i, j]),
                 _num(parts.double[i, j]))
            )
    return spark.createDataFrame(
        rows,
        _schema(
            ("term_row", StringType()), ("term_col", StringType()), ("entity_part", DoubleType()),
            ("time_part", DoubleType()), ("white_part", DoubleType()), ("value", DoubleType()),
        ),
    )


def _double_cluster_se(parts) -> list[float | None]:
    diag = parts.double.diagonal()
    return [math.sqrt(d) if d >= 0 else None for d in diag]


def vcov_double_cluster_hc3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leverage-adjusted double-clustered errors next to the classical ones."""
    fit = _fits(spark, base_dir, [OUTCOME])[0]
    parts = cluster_covariance([fit], hc3=True)[0]
    schema = _schema(
        ("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType()),
        ("classical_std_error", DoubleType()),
    )
    if parts.undefined:
        return spark.createDataFrame([], schema)
    rows = [
        (t, _num(b), _num(s), _num(c))
        for t, b, s, c in zip(fit.terms, fit.beta, _double_cluster_se(parts), fit.classical_se())
    ]
    return spark.createDataFrame(rows, schema)


def twfe_iv(spark: SparkSession, base_dir: str) -> DataFrame:
    """2SLS with both effects: extraction instrumented by shock x lagged extraction."""
    fit = fit_twfe_iv(_frame(spark, base_dir), ENTITY, TIME, OUTCOME, REGRESSORS, [ENDOGENOUS], [INSTRUMENT])
    rows = [(t, _num(b), _num(s), _num(fit.first_stage_f)) for t, b, s in zip(fit.terms, fit.beta, fit.std_errors())]
    return spark.createDataFrame(
        rows,
        _schema(("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType()),
                ("first_stage_f", DoubleType())),
    )


def twfe_first_stage_from(frame: DataFrame) -> DataFrame:
    """Within first stage of :func:`twfe_iv` on a model frame (see :func:`twfe_first_stage`)."""
    fit = fit_twfe(frame, ENTITY, TIME, [ENDOGENOUS], [INSTRUMENT, *CONTROLS])[0]
    table = fit.coefficient_table()
    t_instrument = table[0]["t_stat"]
    instrument_f = None if t_instrument is None else t_instrument * t_instrument
    rows = [
        (r["term"], _num(r["estimate"]), _num(r["std_error"]), _num(r["t_stat"]), _num(r["p_value"]), fit.df_resid,
         _num(instrument_f))
        for r in table
    ]
    return frame.sparkSession.createDataFrame(
        rows,
        _schema(
            ("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType()),
            ("t_stat", DoubleType()), ("p_value", DoubleType()), ("df", LongType()), ("instrument_f", DoubleType()),
        ),
    )


def twfe_first_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within first stage of the IV model: the log extraction index on the instrument and the controls.

    Territory and year effects are removed as in :func:`twfe_iv`, so this is the
    regression whose instrument F that model reports (``instrument_f``, the
    squared t of the instrument, equals its ``first_stage_f``).  Unlike
    :func:`pooled_first_stage`, which ignores both effects, it shows how much
    the instrument moves extraction within a territory over time.  Classical
    errors with ``df = N - n - T + 1 - 13``.
    """
    return twfe_first_stage_from(_frame(spark, base_dir))


def pooled_first_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled OLS of the log extraction index on an intercept, the instrument and the controls."""
    fit = fit_pooled(_frame(spark, base_dir), ENDOGENOUS, [INSTRUMENT, *CONTROLS])
    rows = [
        (r["term"], _num(r["estimate"]), _num(r["std_error"]), _num(r["t_stat"]), _num(r["p_value"]), _num(r["r2"]))
        for r in fit.coefficient_table()
    ]
    return spark.createDataFrame(
        rows,
        _schema(
            ("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType()),
            ("t_stat", DoubleType()), ("p_value", DoubleType()), ("r2", DoubleType()),
        ),
    )


def stars(p: float | None) -> str:
    """Significance marks: *** below 0.01, ** below 0.05, * below 0.1."""
    if p is None:
        return ""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""


# Which covariance each error column of the comparison table uses.
COMPARE_COLUMN_LABELS = {
    "std_error": "double-clustered by territory and year, HC3 leverage-adjusted residuals",
    "classical_std_error": "classical s^2 (X'X)^-1 on within-transformed regressors",
}


def _comparison(spark: SparkSession, fits: list[FixedEffectsFit], extra: dict[str, object] | None = None) -> DataFrame:
    """One row per (outcome, term) of fits that share a sample, with both kinds of errors, stars, N and F.

    ``extra`` adds whole numbers that are the same on every row.  The error
    columns say in their metadata which covariance they use.
    """
    extra = extra or {}
    rows = []
    for fit, part in zip(fits, cluster_covariance(fits, hc3=True)):
        robust = [None] * fit.k if part.undefined else _double_cluster_se(part)
        for t, b, s, c in zip(fit.terms, fit.beta, robust, fit.classical_se()):
            p = t_two_sided_p(float(b) / s, fit.df_resid) if s else None
            rows.append((fit.outcome, t, _num(b), _num(s), _num(c), _num(p), stars(_num(p)), fit.n_obs, _num(fit.f_stat),
                         _num(fit.f_p_value), *extra.values()))
    schema = _schema(
        ("outcome", StringType()), ("term", StringType()), ("estimate", DoubleType()), ("std_error", DoubleType()),
        ("classical_std_error", DoubleType()), ("p_value", DoubleType()), ("stars", StringType()),
        ("n_obs", LongType()), ("f_stat", DoubleType()), ("f_p_value", DoubleType()), *[(name, LongType()) for name in extra],
    )
    df = spark.createDataFrame(rows, schema)
    return df.select(
        *[F.col(c).alias(c, metadata={"covariance": COMPARE_COLUMN_LABELS[c]}) if c in COMPARE_COLUMN_LABELS else F.col(c)
          for c in df.columns]
    )


def _published(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` (replacing an earlier run) and read back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def compare_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The three share models side by side: estimates, HC3 double-clustered errors, stars, N and F.

    The table is written to ``out_dir`` and returned as written.
    """
    table = _comparison(spark, _fits(spark, base_dir)).drop("f_p_value")
    return _published(table, out_dir or scratch_path(spark, "compare_models"))


def published_share_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main results table: three governance shares on extraction, GDP, population and ten sectors.

    Unlike :func:`compare_models` it controls for population and also uses rows
    without an instrument.  ``min_periods`` and ``max_periods`` are the fewest and
    most rows of one territory.  The table is written to ``out_dir`` and returned
    as written.
    """
    fits = fit_twfe(published_sample_from(PanelInputs.read(spark, base_dir)), ENTITY, TIME, SHARES, PUBLISHED_REGRESSORS)
    size = dimensions_of(fits[0].within.frame, ENTITY, TIME).first()
    table = _comparison(spark, fits, {"n_territories": size["n_entities"], "min_periods": size["min_periods"], "max_periods": size["max_periods"]})
    table = table.select(
        "outcome", "term", "estimate", "std_error", "classical_std_error", "p_value", "stars", "n_obs",
        "n_territories", "min_periods", "max_periods", "f_stat", "f_p_value",
    )
    return _published(table, out_dir or scratch_path(spark, "published_share_models"))


def baseline_share_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The elected-mayor share on extraction and GDP per capita alone, with territory and year effects.

    All panel rows with these three values count, so the sample is larger than
    that of the full models.
    """
    regressors = [ENDOGENOUS, "log_gdp_pc"]
    sample = complete_rows(panel_rows(spark, base_dir).select(ENTITY, TIME, OUTCOME, *regressors), [OUTCOME, *regressors])
    fit = fit_twfe(sample, ENTITY, TIME, [OUTCOME], regressors)[0]
    shared = (fit.n_obs, fit.df_resid, _num(fit.r2), _num(fit.adj_r2), _num(fit.f_stat), _num(fit.f_p_value))
    rows = [(r["term"], *[_num(r[c]) for c in ("estimate", "std_error", "t_stat", "p_value")], *shared) for r in fit.coefficient_table()]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_stat double, p_value double, n_obs bigint, df bigint, "
        "r2 double, adj_r2 double, f_stat double, f_p_value double")


def leave_one_territory_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does a single region drive the published extraction effect?  Its coefficient without each territory in turn."""
    sample = published_sample_from(PanelInputs.read(spark, base_dir))
    return leave_one_out(sample, ENTITY, TIME, OUTCOME, PUBLISHED_REGRESSORS, ENDOGENOUS)
