"""Fixed-effects report tables for any entity x time panel given as a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.models import cluster_covariance, fit_twfe, fit_twfe_iv, within_transform
from panelkit.models.linear import cross_products, solve_determined
from panelkit.operators.parts import count_parts


def _num(x):
    return None if x is None or math.isnan(float(x)) else float(x)


def twfe_table(df: DataFrame, entity: str, time: str, outcome: str, regressors: Sequence[str]) -> DataFrame:
    """term, estimate, classical std_error, n_obs, n_entities, df of a two-way fixed-effects fit."""
    fit = fit_twfe(df, entity, time, [outcome], list(regressors))[0]
    rows = [
        (t, _num(b), _num(s), fit.n_obs, fit.n_entities, fit.df_resid)
        for t, b, s in zip(fit.terms, fit.beta, fit.classical_se())
    ]
    return df.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, n_obs bigint, n_entities bigint, df bigint"
    )


def double_cluster_table(df: DataFrame, entity: str, time: str, outcome: str, regressors: Sequence[str]) -> DataFrame:
    """term, estimate, HC3 double-clustered std_error (NULL when the variance is negative).

    Empty when some row has leverage 1, which leaves the adjustment undefined.
    """
    fit = fit_twfe(df, entity, time, [outcome], list(regressors))[0]
    parts = cluster_covariance([fit], hc3=True)[0]
    schema = "term string, estimate double, std_error double"
    if parts.undefined:
        return df.sparkSession.createDataFrame([], schema)
    diag = parts.double.diagonal()
    rows = [(t, _num(b), math.sqrt(v) if v >= 0 else None) for t, b, v in zip(fit.terms, fit.beta, diag)]
    return df.sparkSession.createDataFrame(rows, schema)


def iv_table(
    df: DataFrame, entity: str, time: str, outcome: str, regressors: Sequence[str],
    endogenous: Sequence[str], instruments: Sequence[str],
) -> DataFrame:
    """term, estimate, classical std_error of two-way fixed-effects 2SLS."""
    data = df.dropna(subset=[outcome, *regressors, *instruments])
    fit = fit_twfe_iv(data, entity, time, outcome, list(regressors), list(endogenous), list(instruments))
    rows = [(t, _num(b), _num(s)) for t, b, s in zip(fit.terms, fit.beta, fit.std_errors())]
    return df.sparkSession.createDataFrame(rows, "term string, estimate double, std_error double")


def many_levels_table(df: DataFrame, entity: str, time: str, outcome: str, regressors: Sequence[str]) -> DataFrame:
    """A two-way fixed-effects fit where both effects may have any number of levels, in any number of unconnected parts.

    term, estimate, classical std_error, n_obs, n_entities, n_periods, n_parts and
    df.  Each part of entities and periods that share no rows with the rest has
    one effect less to estimate, which the degrees of freedom take into account.
    What the rows do not determine is NULL.
    """
    regressors = list(regressors)
    w = within_transform(df, entity, time, [outcome, *regressors], method="gradient")
    fit = fit_twfe(df, entity, time, [outcome], regressors, within=w)[0]
    parts = count_parts(w.frame, entity, time)
    dof = w.n_obs - w.n_entities - w.n_periods + parts - len(regressors)
    spread = w.frame.agg(*[F.var_pop(c) for c in regressors]).first()
    known = ~np.isnan(solve_determined(cross_products(w.frame, fit.x_cols())[0], np.zeros(fit.k), np.array([float(v or 0) for v in spread]) * w.n_obs))
    rows = [
        (t, _num(b) if ok else None, math.sqrt(v * fit.rss / dof) if ok and dof > 0 else None,
         w.n_obs, w.n_entities, w.n_periods, parts, dof)
        for t, b, v, ok in zip(fit.terms, fit.beta, fit.xtx_inv.diagonal(), known)
    ]
    return df.sparkSession.createDataFrame(
        rows, "term string, estimate double, std_error double, n_obs bigint, n_entities bigint, n_periods bigint, n_parts bigint, df bigint"
    )
