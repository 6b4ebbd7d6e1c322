"""The published tables of the models against NumPy regressions on the same rows."""

import math

import numpy as np
import pytest

from panelkit.models import fit_pooled, fit_twfe_iv, t_two_sided_p
from panelkit.models.leave_out import leave_one_out
from panelkit.plans import estimation
from panelkit.plans.fixed_effects import many_levels_table
from panelkit.plans.panel import (
    ENTITY, PUBLISHED_REGRESSORS, REGRESSORS, SHARES, TIME, PanelInputs, model_frame_from, published_sample_from,
)


def least_squares(pdf, entity, time, y, xs):
    """Coefficients, residuals, effect-free regressors and effect-free outcome of a fit with both effects as dummies."""
    one = lambda c, skip: (pdf[c].to_numpy()[:, None] == np.array(sorted(pdf[c].unique()))[None, skip:]).astype(float)
    d = np.hstack([one(entity, 0), one(time, 1)])
    free = lambda m: m - d @ np.linalg.lstsq(d, m, rcond=None)[0]
    x, out = free(pdf[xs].to_numpy(float)), free(pdf[y].to_numpy(float))
    beta = np.linalg.lstsq(x, out, rcond=None)[0]
    return beta, out - x @ beta, x, out


def double_cluster_errors(pdf, x, e):
    a = np.linalg.inv(x.T @ x)
    u = x * (e / (1 - np.einsum("ij,jk,ik->i", x, a, x)))[:, None]
    part = lambda keys: sum(np.outer(s, s) for s in (u[keys == k].sum(axis=0) for k in np.unique(keys)))
    v = a @ (part(pdf[ENTITY].to_numpy()) + part(pdf[TIME].to_numpy()) - u.T @ u) @ a
    return [math.sqrt(s) if s >= 0 else None for s in v.diagonal()]


@pytest.fixture(scope="module")
def sample(spark, sf_dir):
    return published_sample_from(PanelInputs.read(spark, sf_dir)).toPandas()


def test_published_models(spark, sf_dir, sample, tmp_path):
    table = estimation.published_share_models(spark, sf_dir, str(tmp_path / "table"))
    assert "double-clustered" in table.schema["std_error"].metadata["covariance"]
    rows = table.toPandas()
    assert len(rows) == len(spark.read.parquet(str(tmp_path / "table")).toPandas()) == 39
    per_territory = sample.groupby(ENTITY).size()
    df = len(sample) - len(per_territory) - sample[TIME].nunique() + 1 - 13
    for outcome in SHARES:
        got = rows[rows["outcome"] == outcome].set_index("term").loc[PUBLISHED_REGRESSORS]
        beta, e, x, y = least_squares(sample, ENTITY, TIME, outcome, PUBLISHED_REGRESSORS)
        classical = np.sqrt(np.linalg.inv(x.T @ x).diagonal() * (e @ e) / df)
        robust = np.array(double_cluster_errors(sample, x, e), float)
        assert got["estimate"].to_numpy() == pytest.approx(beta, rel=1e-6)
        assert got["classical_std_error"].to_numpy() == pytest.approx(classical, rel=1e-6)
        assert got["std_error"].to_numpy(float) == pytest.approx(robust, rel=1e-5, nan_ok=True)
        p = [None if math.isnan(s) else t_two_sided_p(b / s, df) for b, s in zip(beta, robust)]
        assert got["p_value"].to_numpy(float) == pytest.approx(np.array(p, float), abs=1e-7, nan_ok=True)
        assert list(got["stars"]) == [estimation.stars(v) for v in p]
        assert got["f_stat"].iloc[0] == pytest.approx((1 - e @ e / (y @ y)) / 13 / (e @ e / (y @ y) / df), rel=1e-6)
    assert set(map(tuple, rows[["n_obs", "n_territories", "min_periods", "max_periods"]].to_numpy())) == {
        (len(sample), len(per_territory), per_territory.min(), per_territory.max())}


def test_leaving_a_territory_out_equals_refitting(spark, sf_dir, sample):
    rows = estimation.leave_one_territory_out(spark, sf_dir).toPandas().set_index("territory")
    assert sorted(rows.index) == sorted(sample[ENTITY].unique())
    full = least_squares(sample, ENTITY, TIME, "share_elected", PUBLISHED_REGRESSORS)[0][0]
    assert rows["full_estimate"].to_numpy() == pytest.approx(full, rel=1e-6)
    for territory in sorted(rows.index)[::9]:
        rest = sample[sample[ENTITY] != territory]
        assert rows.loc[territory, "n_obs"] == len(rest)
        assert rows.loc[territory, "estimate"] == pytest.approx(
            least_squares(rest, ENTITY, TIME, "share_elected", PUBLISHED_REGRESSORS)[0][0], rel=1e-6)


def test_leaving_out_what_identifies_a_term(spark):
    """Made-up panel where only A moves x against the years, C has one row, and one year is A's alone."""
    rows = [("A", 1, 1.0, 2.0), ("A", 2, 5.0, 3.5), ("A", 3, 2.0, 9.0), ("B", 1, 1.0, 4.0), ("B", 2, 2.0, 1.0), ("D", 1, 0.0, 1.0),
            ("D", 2, 1.0, 7.0), ("C", 2, 4.0, 4.0), ("A", 4, 8.0, 1.0)]
    df = spark.createDataFrame(rows, "rows string, cells int, x double, y double")
    got = {r["rows"]: r for r in leave_one_out(df, "rows", "cells", "y", ["x"], "x").collect()}
    assert got["A"].estimate is None and got["B"].estimate is not None
    assert got["C"].estimate == pytest.approx(got["C"].full_estimate, rel=1e-9) and got["C"].n_obs == 8


def test_classical_tables(spark, sf_dir):
    frame = model_frame_from(PanelInputs.read(spark, sf_dir)).toPandas()
    beta, e, x, y = least_squares(frame, ENTITY, TIME, "share_elected", REGRESSORS)
    df = len(frame) - frame[ENTITY].nunique() - frame[TIME].nunique() + 1 - 13
    errors = np.sqrt(np.linalg.inv(x.T @ x).diagonal() * (e @ e) / df)
    tests = estimation.coefficient_tests(spark, sf_dir).toPandas()
    assert tests["estimate"].to_numpy() == pytest.approx(beta, rel=1e-6)
    assert tests["std_error"].to_numpy() == pytest.approx(errors, rel=1e-6)
    assert tests["t_stat"].to_numpy() == pytest.approx(beta / errors, rel=1e-6) and set(tests["df"]) == {df}
    assert tests["p_value"].to_numpy() == pytest.approx([t_two_sided_p(t, df) for t in beta / errors], abs=1e-7)
    fit = next(r for r in estimation.fit_statistics(spark, sf_dir).collect() if r.outcome == "share_elected")
    assert (fit.rss, fit.tss, fit.n_obs, fit.df) == (pytest.approx(e @ e), pytest.approx(y @ y), len(frame), df)
    assert fit.r2 == pytest.approx(1 - fit.rss / fit.tss) and fit.adj_r2 == pytest.approx(1 - (1 - fit.r2) * (len(frame) - 1) / df)


def test_baseline_model(spark, sf_dir):
    from panelkit.plans.panel import complete_rows, panel_rows

    xs = ["log_resource_index", "log_gdp_pc"]
    frame = complete_rows(panel_rows(spark, sf_dir), ["share_elected", *xs]).toPandas()
    beta, e, x, _ = least_squares(frame, ENTITY, TIME, "share_elected", xs)
    df = len(frame) - frame[ENTITY].nunique() - frame[TIME].nunique() + 1 - 2
    rows = estimation.baseline_share_model(spark, sf_dir).toPandas()
    assert rows["estimate"].to_numpy() == pytest.approx(beta, rel=1e-6)
    assert rows["std_error"].to_numpy() == pytest.approx(np.sqrt(np.linalg.inv(x.T @ x).diagonal() * (e @ e) / df), rel=1e-6)
    assert set(rows["df"]) == {df} and set(rows["n_obs"]) == {len(frame)}


def test_samples_that_determine_nothing(spark):
    none = spark.createDataFrame([], "e string, t int, y double, x double, z double")
    iv = fit_twfe_iv(none, "e", "t", "y", ["x"], ["x"], ["z"])
    assert np.isnan(iv.beta).all() and np.isnan(iv.std_errors()).all()
    assert all(math.isnan(r["estimate"]) for r in fit_pooled(none, "y", ["x"]).coefficient_table())
    two = spark.createDataFrame([("a", 1, 1.0, 2.0, 0.0), ("a", 2, 3.0, 5.0, 1.0)], none.schema)
    exact = fit_pooled(two, "y", ["x"]).coefficient_table()
    assert exact[1]["estimate"] == pytest.approx(2 / 3) and math.isnan(exact[1]["std_error"])


def test_many_levels_in_unconnected_parts(spark):
    """Made-up panel of 60 customers over 1,500 days in three parts, one of them a long chain; x2 is fixed by the customer."""
    rng = np.random.default_rng(11)
    rows = [("a", int(c), int(d)) for c in range(40) for d in rng.integers(0, 1200, 80)]
    rows += [("b", c, 2000 + 10 * (c - 40) + k) for c in range(40, 59) for k in range(11)] + [("c", 59, 5000)]
    values = [(f"{p}{c}", d, float(rng.normal() + c + d / 100), float(rng.normal() + d % 7), float(c)) for p, c, d in rows]
    df = spark.createDataFrame(values, "customer string, day int, y double, x1 double, x2 double").repartition(4)
    pdf = df.toPandas()
    got = {r.term: r for r in many_levels_table(df, "customer", "day", "y", ["x1", "x2"]).collect()}
    assert got["x1"].n_parts == 3 and got["x1"].n_periods == pdf["day"].nunique() > 1000
    beta, e, x, _ = least_squares(pdf, "customer", "day", "y", ["x1"])
    assert got["x1"].estimate == pytest.approx(beta[0], rel=1e-8)
    assert got["x1"].std_error == pytest.approx(math.sqrt(e @ e / got["x1"].df / (x[:, 0] @ x[:, 0])), rel=1e-7)
    assert got["x2"].estimate is None and got["x2"].std_error is None


def clustered(x, e, keys):
    a = np.linalg.inv(x.T @ x)
    sums = [(x[keys == k] * e[keys == k][:, None]).sum(axis=0) for k in np.unique(keys)]
    return np.sqrt((a @ sum(np.outer(s, s) for s in sums) @ a).diagonal())


def test_extraction_spillovers(spark, sf_dir):
    from panelkit.plans import indicators as ind
    from panelkit.plans.regional_growth import extraction_spillovers

    obs = ind.indicator_obs(spark, sf_dir)
    index = ind.resource_chain_index_from(obs).toPandas()[["territory", "year", "log_resource_index"]]
    rows = ind.activity_chain_indices_from(obs).toPandas().merge(index, on=["territory", "year"]).dropna()
    got = extraction_spillovers(spark, sf_dir).toPandas().set_index("kind_of_activity")
    assert len(got) == 20 and "Добыча полезных ископаемых" not in got.index
    for kind in list(got.index)[:4]:
        own = rows[rows["kind_of_activity"] == kind]
        beta, e, x, _ = least_squares(own, "territory", "year", "log_index", ["log_resource_index"])
        want = (beta[0], clustered(x, e, own["territory"].to_numpy())[0], len(own), own["territory"].nunique())
        assert tuple(got.loc[kind]) == pytest.approx(want, rel=1e-6)


def test_election_losses(spark, sf_dir):
    from panelkit.plans.regional_growth import election_risk_from, mayoral_election_losses

    rows = election_risk_from(PanelInputs.read(spark, sf_dir)).toPandas()
    terms = ["log_resource_index", "log_gdp_pc"]
    beta, e, x, _ = least_squares(rows, "territory", "year", "lost", terms)
    got = mayoral_election_losses(spark, sf_dir).toPandas()
    assert got["estimate"].to_numpy() == pytest.approx(beta, rel=1e-6)
    assert got["std_error"].to_numpy() == pytest.approx(clustered(x, e, rows["territory"].to_numpy()), rel=1e-6)
    assert set(map(tuple, got[["n_obs", "n_lost"]].to_numpy())) == {(len(rows), int((rows["lost"] == 100).sum()))} and set(rows["lost"]) == {0, 100}
