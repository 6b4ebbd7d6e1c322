"""Batch upserts and streams: any batch order, replayed batches and restarts give the same table."""

import os
import shutil

from pyspark.sql import functions as F

from panelkit.plans.indicators import resource_chain_index_from
from panelkit.plans.labels import EXTRACTION
from panelkit.plans.municipal import model_shares_by_region_from
from panelkit.sources.tables import read_table
from panelkit.streaming.indicators import (
    latest, merge_deliveries, parsed, stream_indicator_ingest, stream_into_table, upsert_indicator_batch)
from panelkit.streaming.municipal import stream_municipal_shares, stream_shares
from panelkit.streaming.volumes import STREAM_VOLUME_INDICES_SQL, stream_indices, stream_volume_indices
from tests.oracle import assert_matches


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_deliveries_in_any_order_and_after_a_stop(spark, data_root, tmp_path):
    src = read_table(spark, os.path.join(data_root, "odd"), "indicator_obs")
    expected = _rows(latest(parsed(src)))
    parts = {f"p{i}": src.where(F.pmod(F.hash("id"), 3) == i) for i in range(3)} | {"again": src.where("id % 2 = 0")}
    half = merge_deliveries(spark, dict(list(parts.items())[:2]), str(tmp_path / "a"))
    assert half.count() < len(expected)
    assert _rows(merge_deliveries(spark, parts, str(tmp_path / "a"))) == expected
    # A delivery cut short has no mark of completion: it is written again, the others are not.
    os.remove(tmp_path / "a" / "delivery=p1" / "_SUCCESS")
    before = os.stat(tmp_path / "a" / "delivery=p0").st_mtime_ns
    assert _rows(merge_deliveries(spark, dict(reversed(parts.items())), str(tmp_path / "a"))) == expected
    assert os.stat(tmp_path / "a" / "delivery=p0").st_mtime_ns == before
    assert _rows(upsert_indicator_batch(spark, os.path.join(data_root, "odd"))) == expected


def test_streams_read_a_table_that_is_a_folder(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for name in ("indicator_obs", "municipal_models"):
        read_table(spark, base, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert _rows(stream_indicator_ingest(spark, str(tmp_path))) == _rows(latest(parsed(read_table(spark, base, "indicator_obs"))))
    assert stream_municipal_shares(spark, str(tmp_path)).count() == stream_municipal_shares(spark, base).count() > 0


def test_indicator_stream_restart(spark, data_root, tmp_path):
    src = read_table(spark, os.path.join(data_root, "odd"), "indicator_obs")
    feed = tmp_path / "feed"
    parts = src.withColumn("__p", F.pmod(F.col("id"), 3))
    for p in range(3):
        parts.filter(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(str(feed / f"p{p}"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for p in range(3):
        for f in (feed / f"p{p}").glob("*.parquet"):
            shutil.copy(f, flat / f"batch{p}.parquet")
    nulls = src.filter(F.col("id").isNull())
    if nulls.count():
        nulls.coalesce(1).write.parquet(str(tmp_path / "nulls"))
        for f in (tmp_path / "nulls").glob("*.parquet"):
            shutil.copy(f, flat / "batch9.parquet")
    expected = _rows(latest(parsed(src)))
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    stream_into_table(spark, str(flat), table, ck)
    # Restart on the same checkpoint: nothing new to read, nothing doubled.
    out = stream_into_table(spark, str(flat), table, ck)
    assert _rows(out) == expected


def test_share_stream_late_rows(spark, data_root, tmp_path):
    src = read_table(spark, os.path.join(data_root, "odd"), "municipal_models")
    feed = tmp_path / "feed"
    late = src.filter(F.col("year") < 2010)
    early = src.filter((F.col("year") >= 2010) | F.col("year").isNull())
    for name, part in (("a", early), ("b", late)):
        part.coalesce(1).write.parquet(str(tmp_path / name))
    feed.mkdir()
    for i, name in enumerate(("a", "b")):
        for f in (tmp_path / name).glob("*.parquet"):
            shutil.copy(f, feed / f"{i}.parquet")
    out = stream_shares(spark, str(feed), str(tmp_path / "work"))
    assert _rows(out) == _rows(model_shares_by_region_from(src))


def test_indicator_stream_resumes_with_older_revisions_arriving_later(spark, data_root, tmp_path):
    src = read_table(spark, os.path.join(data_root, "odd"), "indicator_obs").filter(F.col("id").isNotNull())
    ids = sorted(r[0] for r in src.select("id").distinct().collect())
    cut = ids[len(ids) // 2]
    newer, older = src.filter(F.col("id") > cut), src.filter(F.col("id") <= cut)
    for name, part in (("newer", newer), ("older", older)):
        part.coalesce(1).write.parquet(str(tmp_path / name))
    feed = tmp_path / "feed"
    feed.mkdir()
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")

    def land(name, target):
        for f in (tmp_path / name).glob("*.parquet"):
            shutil.copy(f, feed / target)

    land("newer", "0.parquet")
    first = stream_into_table(spark, str(feed), table, ck)
    assert _rows(first) == _rows(latest(parsed(newer)))
    # The stream stopped; older revisions land afterwards and the restart reads only them.
    land("older", "1.parquet")
    resumed = stream_into_table(spark, str(feed), table, ck)
    assert _rows(resumed) == _rows(latest(parsed(src)))


def test_share_stream_restart_updates_earlier_years(spark, data_root, tmp_path):
    src = read_table(spark, os.path.join(data_root, "odd"), "municipal_models")
    late = src.filter(F.col("year") < 2010)
    early = src.filter((F.col("year") >= 2010) | F.col("year").isNull())
    for name, part in (("a", early), ("b", late), ("c", late.limit(50))):
        part.coalesce(1).write.parquet(str(tmp_path / name))
    feed = tmp_path / "feed"
    feed.mkdir()

    def land(name, target):
        for f in (tmp_path / name).glob("*.parquet"):
            shutil.copy(f, feed / target)

    work = str(tmp_path / "work")
    land("a", "0.parquet")
    first = stream_shares(spark, str(feed), work)
    assert _rows(first) == _rows(model_shares_by_region_from(early))
    # After the stop, late rows for earlier years land; the restart adds them to the kept counts,
    # including rows repeated in a second late file, which count again as repeats do.
    land("b", "1.parquet")
    land("c", "2.parquet")
    resumed = stream_shares(spark, str(feed), work)
    everything = early.unionByName(late).unionByName(spark.read.parquet(str(tmp_path / "c")))
    assert _rows(resumed) == _rows(model_shares_by_region_from(everything))


def test_empty_delivery(spark, data_root, tmp_path):
    src = read_table(spark, os.path.join(data_root, "odd"), "indicator_obs").limit(0)
    out = merge_deliveries(spark, {"first": src}, str(tmp_path / "empty"))
    assert out.count() == 0
    assert out.columns == ["territory", "indicator", "kind_of_activity", "units", "year", "id", "okato", "value"]


def test_volume_indices_for_any_order_of_arrival(spark, data_root, tmp_path):
    """Years out of order, late revisions, repeated rows and a restart between files end in the same indices."""
    base = os.path.join(data_root, "odd")
    src = read_table(spark, base, "indicator_obs").where("units like '%постоянных%'").cache()
    late = (F.col("year") < 2008) | (F.pmod(F.hash("id"), 5) == 0)
    for name, part in (("a", src.where(~late)), ("b", src.where(late)), ("c", src.where("year = 2010"))):
        part.coalesce(1).write.parquet(str(tmp_path / name))
    feed = tmp_path / "feed"
    feed.mkdir()
    for i, names in enumerate((["a"], ["b", "c"])):
        for name in names:
            for f in (tmp_path / name).glob("*.parquet"):
                shutil.copy(f, feed / f"{name}.parquet")
        out = stream_indices(spark, str(feed), str(tmp_path / "work"), files_per_trigger=1)
    assert_matches(out, STREAM_VOLUME_INDICES_SQL, base)
    assert_matches(stream_volume_indices(spark, base), STREAM_VOLUME_INDICES_SQL, base)
    known = resource_chain_index_from(src)
    both = out.where(F.col("kind_of_activity") == EXTRACTION).join(known, ["territory", "year"])
    assert both.where("abs(chain_index - resource_index) <= 1e-9 * resource_index").count() == known.count() > 0
