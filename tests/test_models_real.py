"""Panel models on the real estimation sample, checked against NumPy dummy-variable regressions."""

import os

import numpy as np
import pytest

from panelkit.models import fit_twfe, fit_twfe_iv, within_transform
from panelkit.plans.panel import ENTITY, INSTRUMENT, REGRESSORS, SHARES, TIME, PanelInputs, model_frame_from


@pytest.fixture(scope="module")
def frame(spark, data_root):
    return model_frame_from(PanelInputs.read(spark, os.path.join(data_root, "sf0.01"))).toPandas()


def _dummies(pdf):
    ents = sorted(pdf[ENTITY].unique())
    years = sorted(pdf[TIME].unique())
    e = (pdf[ENTITY].values[:, None] == np.array(ents)[None, :]).astype(float)
    t = (pdf[TIME].values[:, None] == np.array(years)[None, 1:]).astype(float)
    return np.hstack([e, t])


def test_twfe_against_dummies(spark, frame):
    pdf = frame
    fits = fit_twfe(spark.createDataFrame(pdf), ENTITY, TIME, SHARES, REGRESSORS)
    x = pdf[REGRESSORS].values
    d = _dummies(pdf)
    full = np.hstack([x, d])
    for fit in fits:
        y = pdf[fit.outcome].values
        coef, *_ = np.linalg.lstsq(full, y, rcond=None)
        resid = y - full @ coef
        assert np.allclose(fit.beta, coef[: len(REGRESSORS)], rtol=1e-6, atol=1e-6)
        assert fit.rss == pytest.approx(float(resid @ resid), rel=1e-7)
    # Outcomes that sum to 100 give coefficients that sum to zero.
    pdf = pdf.assign(rest=100.0 - pdf["share_elected"] - pdf["share_city_manager"])
    parts = fit_twfe(spark.createDataFrame(pdf), ENTITY, TIME, ["share_elected", "share_city_manager", "rest"], REGRESSORS)
    assert np.max(np.abs(sum(f.beta for f in parts))) < 1e-6


def test_within_laws(spark, frame):
    df = spark.createDataFrame(frame).repartition(5)
    w = within_transform(df, ENTITY, TIME, ["share_elected"])
    pdf = w.frame.toPandas()
    col = w.columns["share_elected"]
    scale = float(np.abs(frame["share_elected"]).max())
    assert pdf.groupby(ENTITY)[col].sum().abs().max() < 1e-8 * scale
    assert pdf.groupby(TIME)[col].sum().abs().max() < 1e-8 * scale
    again = within_transform(w.frame, ENTITY, TIME, [col], suffix="_2").frame.toPandas()
    merged = pdf.merge(again[[ENTITY, TIME, f"{col}_2"]], on=[ENTITY, TIME])
    assert np.allclose(merged[col], merged[f"{col}_2"], atol=1e-8 * scale)


def test_entity_constant_leaves_estimates(spark, frame):
    pdf = frame.copy()
    base = fit_twfe(spark.createDataFrame(pdf), ENTITY, TIME, ["share_elected"], REGRESSORS)[0].beta
    codes = pdf[ENTITY].astype("category").cat.codes.astype(float)
    pdf["share_elected"] = pdf["share_elected"] + 3.0 * codes
    pdf["log_gdp"] = pdf["log_gdp"] - 0.5 * codes
    moved = fit_twfe(spark.createDataFrame(pdf), ENTITY, TIME, ["share_elected"], REGRESSORS)[0].beta
    assert np.allclose(base, moved, rtol=1e-6, atol=1e-7)


def test_iv_against_numpy(spark, frame):
    pdf = frame
    fit = fit_twfe_iv(spark.createDataFrame(pdf), ENTITY, TIME, "share_elected", REGRESSORS, ["log_resource_index"], [INSTRUMENT])
    d = _dummies(pdf)
    proj = lambda m: m - d @ np.linalg.lstsq(d, m, rcond=None)[0]
    x = proj(pdf[REGRESSORS].values)
    z = proj(pdf[[INSTRUMENT, *REGRESSORS[1:]]].values)
    y = proj(pdf["share_elected"].values)
    pz = z @ np.linalg.solve(z.T @ z, z.T)
    beta = np.linalg.solve(x.T @ pz @ x, x.T @ pz @ y)
    assert np.allclose(fit.beta, beta, rtol=1e-6, atol=1e-6)


def test_within_first_stage_matches_numpy_and_iv(spark, frame):
    from panelkit.plans.estimation import twfe_first_stage_from

    df = spark.createDataFrame(frame)
    got = {r.term: r for r in twfe_first_stage_from(df).collect()}
    terms = [INSTRUMENT, *REGRESSORS[1:]]
    assert list(got) == terms
    d = _dummies(frame)
    full = np.hstack([frame[terms].values, d])
    y = frame["log_resource_index"].values
    coef, *_ = np.linalg.lstsq(full, y, rcond=None)
    assert [got[t].estimate for t in terms] == pytest.approx(list(coef[: len(terms)]), rel=1e-6, abs=1e-9)
    iv = fit_twfe_iv(df, ENTITY, TIME, "share_elected", REGRESSORS, ["log_resource_index"], [INSTRUMENT])
    assert got[INSTRUMENT].instrument_f == pytest.approx(iv.first_stage_f, rel=1e-8)


def test_gradient_within_agrees_with_exact_on_real_sample(spark, frame):
    df = spark.createDataFrame(frame)
    cols = ["share_elected", "log_gdp"]
    exact = within_transform(df, ENTITY, TIME, cols)
    alt = within_transform(df, ENTITY, TIME, cols, method="gradient")
    assert exact.method == "exact" and alt.method == "gradient"
    assert (alt.n_obs, alt.n_entities, alt.n_periods) == (exact.n_obs, exact.n_entities, exact.n_periods)
    a = exact.frame.toPandas().set_index([ENTITY, TIME]).sort_index()
    b = alt.frame.toPandas().set_index([ENTITY, TIME]).sort_index()
    assert a.index.equals(b.index)
    for c in cols:
        scale = float(np.abs(frame[c]).max())
        assert np.abs(a[f"{c}_within"] - b[f"{c}_within"]).max() < 1e-9 * scale
