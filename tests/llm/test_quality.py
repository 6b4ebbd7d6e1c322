"""The model of good texts is counted over all of them."""

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm import quality


def test_quality_counts_every_known_good_text(spark):
    """Made-up texts, all known to be good: the target's counts are then those of all texts."""
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.pmod("id", F.lit(7))).alias("text"))
    rows = docs.select(F.col("doc_id").alias("key"), "text")
    target = quality.target_keys(docs, "doc_id")
    assert target.count() == 60_000 and np.abs(quality.bucket_ratios(rows, target)).max() < 1e-12
