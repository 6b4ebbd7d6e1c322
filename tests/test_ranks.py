"""Order statistics found by rank equal NumPy's on small groups with ties, odd values and null keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.describe import summarize
from panelkit.operators.ranks import values_at_ranks


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "many": list(rng.normal(size=2001)),
        "ties": [0.0] * 500 + [1.0] * 3 + list(rng.normal(size=40)),
        "two": [1.0, 4.0],
        "one": [7.5],
        "infinite": [1.0, 2.0, float("inf"), float("inf")],
        None: [3.0, -1.0, 2.0],
    }


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    rows += [("many", None), ("empty", None)]
    return spark.createDataFrame(rows, "range string, value double").repartition(5)


def test_quartiles_equal_numpy(frame, groups):
    got = {r["range"]: r for r in summarize(frame, ["range"], "value").collect()}
    assert got["empty"].n == 0 and got["empty"].median is None
    for g, values in groups.items():
        want = np.sort(values)
        place = [(len(want) - 1) * p for p in (0.25, 0.5, 0.75)]
        want = [want[int(x)] if want[int(x)] == want[int(np.ceil(x))] else
                (np.ceil(x) - x) * want[int(x)] + (x - int(x)) * want[int(np.ceil(x))] if x % 1 else want[int(x)] for x in place]
        assert [got[g].p25, got[g].median, got[g].p75] == pytest.approx(want, rel=1e-14)
        assert got[g].n == len(values)


def test_values_at_ranks_of_a_whole_table(frame, groups):
    values = np.sort(np.concatenate([np.array(v) for v in groups.values()]))
    ranks = F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(100).cast("bigint"))
    got = {r["rank"]: r["value"] for r in values_at_ranks(frame, [], "value", ranks).collect()}
    assert got == {k: values[k] for k in range(0, len(values), 100)}
