"""Key validation in strict mode, and published outputs that a rerun replaces instead of doubling."""

import os
import shutil

import pytest

from panelkit.operators.panel import PanelKeyError, validate_keys
from panelkit.plans import panel
from panelkit.plans.outputs import write_panel_outputs


def test_validate_keys_reports_and_strict_mode_fails(spark):
    rows = [("a", 2001, 1.0), ("a", 2001, 2.0), ("a", 2002, 3.0), (None, 2001, 4.0), ("b", None, 5.0), ("b", 2003, 6.0)]
    df = spark.createDataFrame(rows, "territory string, year int, v double")
    r = validate_keys(df, "territory", "year").first()
    assert (r.n_rows, r.n_null_keys, r.n_duplicate_keys, r.n_duplicate_rows, r.valid) == (6, 2, 1, 2, False)
    with pytest.raises(PanelKeyError):
        validate_keys(df, "territory", "year", strict=True)
    clean = df.dropna(subset=["territory", "year"]).dropDuplicates(["territory", "year"])
    assert validate_keys(clean, "territory", "year", strict=True).first().valid


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, 0 if x is None else x) for x in r))


def _published(spark, out_dir):
    return _sorted(spark.read.parquet(f"{out_dir}/panel").select(*panel.PANEL_COLUMNS).collect())


def test_publish_extraction_panel_rerun_and_resume(spark, small_dir, tmp_path):
    out = str(tmp_path / "published")
    report = panel.publish_extraction_panel(spark, small_dir, out).first()
    expected = _sorted(panel.extraction_panel(spark, small_dir).collect())
    assert report.n_rows == len(expected) and report.valid
    assert _published(spark, out) == expected
    years = sorted(d for d in os.listdir(f"{out}/panel") if d.startswith("year="))
    assert len(years) > 1
    # A rerun replaces the partitions it writes.
    panel.publish_extraction_panel(spark, small_dir, out)
    assert _published(spark, out) == expected
    # A stop that lost one year's partition: the rerun restores it without doubling the others.
    shutil.rmtree(f"{out}/panel/{years[0]}")
    panel.publish_extraction_panel(spark, small_dir, out)
    assert _published(spark, out) == expected


def test_write_panel_outputs_overwrites_on_rerun(spark, small_dir, tmp_path):
    out = str(tmp_path / "outputs")
    first = {r.name: r.n_rows for r in write_panel_outputs(spark, small_dir, out).collect()}
    second = {r.name: r.n_rows for r in write_panel_outputs(spark, small_dir, out).collect()}
    assert first == second
    assert first["extraction_panel"] == panel.extraction_panel(spark, small_dir).count()
    part = next(f for f in os.listdir(f"{out}/compare_models") if f.endswith(".csv"))
    with open(f"{out}/compare_models/{part}", encoding="utf-8") as fh:
        assert fh.readline().strip().split(",")[:3] == ["outcome", "term", "estimate"]
