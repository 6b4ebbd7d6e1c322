"""Levels of a factor with many labels, spread over several ranges."""

from panelkit.operators.panel import encode_factor


def test_many_labels_are_numbered_in_order(spark):
    labels = [f"place {i * 7919 % 20011:05d}" for i in range(20_000)]
    got = encode_factor(spark.createDataFrame([(x,) for x in labels], "place string"), "place", partitions=7)
    assert {r.place: r.level for r in got.collect()} == {x: i + 1 for i, x in enumerate(sorted(labels))}
