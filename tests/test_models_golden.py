"""Model estimates on a 17-row unbalanced panel, against NumPy dummy-variable regressions."""

import numpy as np
import pytest

from panelkit.models import cluster_covariance, fit_pooled, fit_twfe, fit_twfe_iv, within_transform
from panelkit.models.distributions import f_upper_tail, t_two_sided_p

PANEL = [
    ("A", 2001, 10, 1, 5, 2), ("A", 2002, 14, 3, 4, 3), ("A", 2003, 15, 4, 6, 5), ("A", 2004, 22, 7, 5, 6),
    ("B", 2001, 20, 2, 1, 1), ("B", 2002, 19, 2, 3, 4), ("B", 2004, 30, 6, 2, 5),
    ("C", 2002, 7, 5, 8, 4), ("C", 2003, 13, 6, 5, 7), ("C", 2004, 11, 5, 7, 3),
    ("D", 2001, 31, 4, 2, 5), ("D", 2002, 29, 3, 3, 1), ("D", 2003, 40, 8, 3, 8), ("D", 2004, 37, 6, 4, 7),
    ("E", 2001, 5, 0, 4, 1), ("E", 2002, 12, 4, 6, 6), ("E", 2003, 10, 2, 3, 2),
]
SCHEMA = "entity string, year int, y double, x1 double, x2 double, z double"
PANEL = [(e, t, *map(float, v)) for e, t, *v in PANEL]


@pytest.fixture(scope="module")
def panel(spark):
    return spark.createDataFrame(PANEL, SCHEMA).repartition(3)


def dummy_design(rows):
    ents = sorted({r[0] for r in rows})
    years = sorted({r[1] for r in rows})
    d = np.array([[1.0 * (r[0] == e) for e in ents] + [1.0 * (r[1] == t) for t in years[1:]] for r in rows])
    return d


def test_twfe_matches_dummy_regression(panel):
    fit = fit_twfe(panel, "entity", "year", ["y"], ["x1", "x2"])[0]
    x = np.array([[r[3], r[4]] for r in PANEL])
    y = np.array([r[2] for r in PANEL])
    full = np.hstack([x, dummy_design(PANEL)])
    coef = np.linalg.lstsq(full, y, rcond=None)[0]
    assert np.allclose(fit.beta, coef[:2], atol=1e-9)
    assert fit.beta == pytest.approx([1.863391, -0.572570], abs=1e-6)
    assert fit.classical_se() == pytest.approx([0.164789, 0.239258], abs=1e-6)
    assert fit.df_resid == 7
    assert fit.rss == pytest.approx(4.148499, abs=1e-6)
    assert fit.tss == pytest.approx(80.493506, abs=1e-6)
    assert fit.r2 == pytest.approx(0.948462, abs=1e-6)
    assert fit.f_stat == pytest.approx(64.410659, abs=1e-5)


def test_hc3_double_cluster(panel):
    fit = fit_twfe(panel, "entity", "year", ["y"], ["x1", "x2"])[0]
    parts = cluster_covariance([fit], hc3=True)[0]
    se = lambda m: np.sqrt(np.diag(m))
    assert se(parts.entity) == pytest.approx([0.138923, 0.188079], abs=1e-6)
    assert se(parts.time) == pytest.approx([0.172789, 0.172179], abs=1e-6)
    assert se(parts.white) == pytest.approx([0.131901, 0.192081], abs=1e-6)
    assert se(parts.double) == pytest.approx([0.178207, 0.167704], abs=1e-6)


@pytest.mark.parametrize("hc3", [False, True])
def test_cluster_sums_match_numpy(panel, hc3):
    parts = cluster_covariance(fit_twfe(panel, "entity", "year", ["y"], ["x1", "x2"]), hc3=hc3)[0]
    d = dummy_design(PANEL)
    data = np.array([r[2:5] for r in PANEL])
    y, x1, x2 = (data - d @ np.linalg.lstsq(d, data, rcond=None)[0]).T
    x = np.stack([x1, x2], axis=1)
    inv = np.linalg.inv(x.T @ x)
    e = y - x @ (inv @ x.T @ y)
    if hc3:
        e = e / (1 - np.einsum("ij,jk,ik->i", x, inv, x))
    for part, keys in (("entity", [r[0] for r in PANEL]), ("time", [r[1] for r in PANEL]), ("white", range(len(PANEL)))):
        sums = np.array([(x * e[:, None])[[k == g for k in keys]].sum(axis=0) for g in sorted(set(keys))])
        assert np.allclose(getattr(parts, part), inv @ sums.T @ sums @ inv, rtol=1e-9)


def test_tails_match_published_critical_values():
    assert [t_two_sided_p(t, df) for t, df in ((12.706, 1), (2.228, 10), (2.750, 30), (1.980, 120))] == pytest.approx(
        [0.05, 0.05, 0.01, 0.05], rel=2e-3)
    assert [f_upper_tail(f, a, b) for f, a, b in ((4.965, 1, 10), (3.326, 5, 10), (2.165, 10, 30), (4.103, 2, 10))] == pytest.approx(
        [0.05] * 4, rel=2e-3)
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, rel=1e-13)
    assert t_two_sided_p(1.959964, 10**7) == pytest.approx(0.05, rel=1e-5)


def test_no_degrees_of_freedom_left(spark):
    rows = [("A", 1, 1.0, 2.0), ("A", 2, 2.0, 5.0), ("B", 1, 4.0, 1.0), ("B", 2, 3.0, 3.0)]
    fit = fit_twfe(spark.createDataFrame(rows, "entity string, year int, y double, x double"), "entity", "year", ["y"], ["x"])[0]
    assert fit.df_resid == 0
    assert np.isnan([fit.adj_r2, fit.f_stat]).all() and fit.f_p_value is None


def test_iv(panel):
    fit = fit_twfe_iv(panel, "entity", "year", "y", ["x1", "x2"], ["x1"], ["z"])
    assert fit.beta == pytest.approx([1.993010, -0.596254], abs=1e-6)
    assert fit.std_errors() == pytest.approx([0.219713, 0.250856], abs=1e-6)


def test_pooled(panel):
    fit = fit_pooled(panel, "x1", ["z", "x2"])
    rows = fit.coefficient_table()
    assert [r["estimate"] for r in rows] == pytest.approx([0.465034, 0.813041, 0.044810], abs=1e-6)
    assert [r["std_error"] for r in rows] == pytest.approx([0.907289, 0.143841, 0.173083], abs=1e-6)
    assert fit.r2 == pytest.approx(0.705276, abs=1e-6)


def test_within_sums_to_zero_and_gradient_agrees(panel):
    exact = within_transform(panel, "entity", "year", ["y", "x1"])
    alt = within_transform(panel, "entity", "year", ["y", "x1"], method="gradient")
    assert exact.method == "exact" and alt.method == "gradient"
    a = {(r["entity"], r["year"]): r["y_within"] for r in exact.frame.collect()}
    b = {(r["entity"], r["year"]): r["y_within"] for r in alt.frame.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key], abs=1e-7)
    sums = {}
    for (e, t), v in a.items():
        sums[e] = sums.get(e, 0.0) + v
        sums[t] = sums.get(t, 0.0) + v
    assert max(abs(v) for v in sums.values()) < 1e-9


def test_swapping_roles_keeps_coefficients(spark):
    swapped = spark.createDataFrame([(r[1], r[0], *r[2:]) for r in PANEL], "entity int, year string, y double, x1 double, x2 double, z double")
    fit = fit_twfe(swapped, "entity", "year", ["y"], ["x1", "x2"])[0]
    assert fit.beta == pytest.approx([1.863391, -0.572570], abs=1e-6)


def test_period_names_with_quotes_and_backslashes(spark):
    # Made-up period labels with characters that need escaping in SQL text.
    labels = {"A": "Край 'Север'", "B": "back\\slash", "C": "two  spaces", "D": "ё`tick", "E": "plain"}
    swapped = spark.createDataFrame(
        [(r[1], labels[r[0]], *r[2:]) for r in PANEL],
        "entity int, year string, y double, x1 double, x2 double, z double",
    )
    fit = fit_twfe(swapped, "entity", "year", ["y"], ["x1", "x2"])[0]
    assert fit.beta == pytest.approx([1.863391, -0.572570], abs=1e-6)


def test_sql_text_literals_round_trip(spark):
    import datetime as dt

    from panelkit.functions import sql_text as sq

    values = [0.1, -1.5e-300, 1e22, 2**-1074, 2001, "it's", "a\\b", "Край", dt.date(2003, 1, 1), True]
    for escaped in ("false", "true"):
        spark.conf.set("spark.sql.parser.escapedStringLiterals", escaped)
        try:
            row = spark.range(1).selectExpr(*[f"{sq.literal(v)} AS c{i}" for i, v in enumerate(values)]).first()
        finally:
            spark.conf.unset("spark.sql.parser.escapedStringLiterals")
        assert list(row) == values
    nan_inf = spark.range(1).selectExpr(f"{sq.double(float('nan'))} AS a", f"{sq.double(float('-inf'))} AS b").first()
    assert nan_inf.a != nan_inf.a and nan_inf.b == float("-inf")


def test_within_frame_keeps_only_input_and_transformed_columns(panel):
    w = within_transform(panel, "entity", "year", ["y", "x1"], keep=["z"])
    assert w.frame.columns == ["entity", "year", "z", "y", "x1", "y_within", "x1_within"]
    assert w.columns == {"y": "y_within", "x1": "x1_within"}
