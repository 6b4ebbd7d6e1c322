"""Small hand-built cases: number parsing, codes, dates, shares, quartiles, incomplete rows, chains."""

import math

import pytest
from pyspark.sql import functions as F

from panelkit.functions import decimal_status, parse_decimal, parse_year_month, substring_range, text_from, year_to_date
from panelkit.operators.clean import drop_incomplete, latest_revision
from panelkit.operators.describe import category_shares, histogram, summary_statistics
from panelkit.operators.series import chain_index, first_difference, panel_lag


def test_decimal_parse(spark):
    raw = ["1.234,5", " 101,1 ", "NA", "", "-", "…", None, "x", "1e5", "1d", "Infinity", "+3", "-2,50", ",5", "5,"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = df.select(parse_decimal("raw").alias("v"), decimal_status("raw").alias("s")).collect()
    values = [r.v for r in got]
    status = [r.s for r in got]
    assert values == [1234.5, 101.1, None, None, None, None, None, None, None, None, None, 3.0, -2.5, None, None]
    assert status == ["ok", "ok", "null", "null", "bad", "bad", "null", "bad", "bad", "bad", "bad", "ok", "ok", "bad", "bad"]


def test_codes_and_dates(spark):
    df = spark.createDataFrame([("RU46 Курская область", "2006", "1975M01")], "region string, y string, m string")
    r = df.select(
        substring_range("region", 3, 4).alias("code"), text_from("region", 6).alias("name"),
        year_to_date(F.col("y").cast("int")).alias("d"), parse_year_month("m").alias("m"),
        parse_year_month(F.lit("1975-13")).alias("bad"), parse_year_month(F.lit("1975-02")).alias("dash"),
    ).first()
    assert (r.code, r.name) == ("46", "Курская область")
    assert (str(r.d), str(r.m), r.bad, str(r.dash)) == ("2006-01-01", "1975-01-01", None, "1975-02-01")


def test_share_ignores_missing(spark):
    df = spark.createDataFrame([("g", "a"), ("g", "b"), ("g", None), ("h", None)], "g string, c string")
    out = {r.g: r.share_a for r in category_shares(df, ["g"], "c", {"share_a": "a"}).collect()}
    assert out == {"g": 0.5, "h": None}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "x double")
    r = summary_statistics(df, ["x"]).first()
    assert (r.p25, r.median, r.p75) == (1.75, 3.0, 5.0)
    assert r.sd == pytest.approx(3.095696, abs=1e-6)


def test_drop_incomplete_keeps_infinities(spark):
    df = spark.createDataFrame([(float("nan"),), (float("-inf"),), (None,), (1.0,)], "x double")
    got = [r.x for r in drop_incomplete(df).collect()]
    assert sorted(got) == [float("-inf"), 1.0]


def test_chain_with_gap_and_zero(spark):
    rows = [("A", 2005, 110.0), ("A", 2006, 90.0), ("A", 2008, 120.0), ("B", 2005, 100.0), ("B", 2006, 0.0), ("B", 2007, 150.0)]
    df = spark.createDataFrame(rows, "entity string, year int, value double").withColumn("factor", F.col("value") / 100)
    out = chain_index(df, ["entity"], "year", "factor")
    out = first_difference(out, ["entity"], "year", "log_index", "dlog")
    out = panel_lag(out, ["entity"], "year", "log_index", "lag")
    off = chain_index(df.withColumn("factor", F.col("factor") + 0.001), ["entity"], "year", "factor", "oindex", None)
    got = {(r.entity, r.year): r for r in out.collect()}
    offs = {(r.entity, r.year): r.oindex for r in off.collect()}
    expect = {
        ("A", 2005): (1.1, 0.095310, None, None, 1.101),
        ("A", 2006): (0.99, -0.010050, -0.105361, 0.095310, 0.992001),
        ("A", 2008): (1.188, 0.172271, 0.182322, None, 1.191393),
        ("B", 2005): (1.0, 0.0, None, None, 1.001),
        ("B", 2006): (0.0, None, None, 0.0, 0.001001),
        ("B", 2007): (0.0, None, None, None, 0.001503),
    }
    for key, (idx, log, dlog, lag, oidx) in expect.items():
        r = got[key]
        assert r["index"] == pytest.approx(idx, abs=1e-9)
        for v, e in ((r.log_index, log), (r.dlog, dlog), (r.lag, lag)):
            assert (v is None and e is None) or v == pytest.approx(e, abs=1e-6)
        assert offs[key] == pytest.approx(oidx, abs=1e-6)


def test_latest_revision_keeps_null_of_latest(spark):
    rows = [("t", 2000, 1, "5"), ("t", 2000, 2, None), ("t", 2000, 2, None), ("u", 2000, 3, "7")]
    df = spark.createDataFrame(rows, "territory string, year int, id long, value string")
    got = {r.territory: (r.id, r.v) for r in latest_revision(df, ["territory", "year"], "id", {"v": F.col("value")}).collect()}
    assert got == {"t": (2, None), "u": (3, "7")}


def test_histogram_bins_and_single_bin(spark):
    df = spark.createDataFrame([(1, 0.0), (1, 1.0), (2, 2.9)], "g int, x double")
    h = histogram(df, "g", "x", bins=30).collect()
    width = 2.9 / 29
    assert {r.bin for r in h} == set(range(0, 30))
    assert sum(r["count"] for r in h) == 3
    for r in h:
        assert r.center == pytest.approx(r.bin * width)
        if r["count"]:
            size = 2 if r.g == 1 else 1
            assert r.density == pytest.approx(r["count"] / (size * width))
    one = histogram(spark.createDataFrame([(1, 5.0), (2, 5.0)], "g int, x double"), "g", "x").collect()
    assert [(r.bin, r.center, r["count"], r.density) for r in sorted(one)] == [(0, 5.0, 1, None), (0, 5.0, 1, None)]
    assert not any(math.isnan(r.center) for r in one)


def _parse_rule(raw):
    """The decimal-comma rule in plain Python: trim spaces, drop '.', sign, digits, optional ',digits'."""
    import re

    if raw is None:
        return None
    digits = raw.strip(" ").replace(".", "")
    if not re.fullmatch(r"[+-]?[0-9]+(,[0-9]+)?", digits):
        return None
    return float(digits.replace(",", "."))


def test_decimal_parse_matches_rule_on_random_text(spark):
    import random

    rng = random.Random(7)
    alphabet = "0123456789" * 3 + ".,,+- " + "e…"
    raws = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(500)]
    raws += ["NA", "-", "…", None, " 1.234.567,89 ", "0,0", "-0", "00012,500"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i int, raw string")
    parsed = df.select("i", parse_decimal("raw").alias("v"), decimal_status("raw").alias("s"))
    got = {r.i: (r.v, r.s) for r in parsed.collect()}
    for i, raw in enumerate(raws):
        want = _parse_rule(raw)
        value, status = got[i]
        assert value == want, raw
        blank = raw is None or raw.strip(" ") in ("NA", "")
        assert status == ("null" if blank else "ok" if want is not None else "bad"), raw


def test_spells_of_a_state(spark):
    from panelkit.operators.series import state_spells

    rows = [("a", y, s) for y, s in [(1, "x"), (2, "x"), (3, "y"), (4, "x"), (6, "x"), (7, "x")]] + [("b", 2, "x")]
    got = {tuple(r) for r in state_spells(spark.createDataFrame(rows, "e string, t int, s string"), "e", "t", "s").collect()}
    assert got == {("a", "x", 1, 2, "y"), ("a", "y", 3, 3, "x"), ("a", "x", 4, 4, None), ("a", "x", 6, 7, None), ("b", "x", 2, 2, None)}


def test_growth_of_merged_sections_is_weighted(spark):
    """Made-up sections: two that merge, one without a weight, one alone with a zero weight, a revision and an unknown name."""
    from panelkit.plans.okved import weighted_growth_from
    from panelkit.sources.tables import OKVED_CROSSWALK, OKVED_GROWTH_OBS

    def row(i, name, year, value, weight):
        return (i, "01", "L", "volume", "v2", "A", name, "percent", year, value, weight)

    obs = [row(1, "shops", 2017, 110.0, 30.0), row(2, "repair", 2017, 90.0, 10.0), row(3, "shops", 2018, 120.0, None),
           row(4, "repair", 2018, 50.0, 5.0), row(5, "farms", 2017, 80.0, 0.0), row(6, "farms", 2017, 200.0, 0.0),
           row(7, "unknown", 2017, 1.0, 1.0), row(8, "shops", 2019, 120.0, 0.0), row(9, "repair", 2019, 50.0, float("nan")),
           row(10, "repair", 2020, float("inf"), 5.0), row(11, "shops", 2020, 50.0, None)]
    crosswalk = [("v2", "shops", "trade"), ("v2", "repair", "trade"), ("v2", "farms", "farming")]
    got = weighted_growth_from(spark.createDataFrame(obs, OKVED_GROWTH_OBS), spark.createDataFrame(crosswalk, OKVED_CROSSWALK))
    rows = {(r.generic_name, r.year): (r.growth, r.n_sections, round(r.chain_index, 12)) for r in got.collect()}
    assert rows == {("trade", 2017): (105.0, 2, 1.05), ("trade", 2018): (50.0, 1, 0.525), ("trade", 2020): (50.0, 1, 0.2625),
                    ("farming", 2017): (200.0, 1, 2.0)}
