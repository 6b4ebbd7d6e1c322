"""Choose texts that read like a target by importance resampling over hashed n-grams.

Two bags of hashed one- and two-word runs are counted: one over texts known to
be good, one over all texts.  A text's weight is the ratio of its probabilities
under the two, and the sample is the k texts with the largest log weight plus
Gumbel noise, which draws them without replacement in proportion to their weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.wordhash import ngrams, stretches, utf8, word_hashes
from panelkit.operators.ranks import exact_quantiles
from panelkit.session import checked_broadcast
from panelkit.sources.tables import read_table

BUCKETS = 10_000
#: Keys of known good texts that are looked up by broadcast; more are joined by shuffle.
BROADCAST_KEYS = 5_000_000


def text_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of a batch, and the text it is in."""
    words, first = word_hashes(*utf8(column))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = ngrams(words, 2)[: max(len(words) - 1, 0)]
    inside = text[1:] == text[:-1]
    grams = np.concatenate([words, pairs[inside]])
    return (grams % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][inside]])


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(bucket, raw, target)`` counts of all texts of a partition, and of those marked ``good``."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for texts, marks in stretches((batch.column("text"), batch.column("good")) for batch in batches):
        buckets, text = text_buckets(texts)
        good = marks.to_numpy(zero_copy_only=False).astype(bool)
        counts[0] += np.bincount(buckets, minlength=BUCKETS)
        counts[1] += np.bincount(buckets[good[text]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts[0]), pa.array(counts[1])],
                                     ["bucket", "raw", "target"])


def target_keys(good: DataFrame, key: str) -> DataFrame:
    """The keys of all known good texts, as ``good_key``."""
    return checked_broadcast(good.select(F.col(key).alias("good_key")).dropna().distinct(), BROADCAST_KEYS)


def bucket_ratios(rows: DataFrame, target: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket, of ``(key, text)`` rows and the ``good_key`` of target texts."""
    marked = rows.join(target, F.col("key") == F.col("good_key"), "left")
    rows = marked.select("text", F.col("good_key").isNotNull().alias("good")).mapInArrow(
        count_buckets, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect()
    counts = np.zeros((2, BUCKETS))
    for bucket, raw, target in rows:
        counts[:, bucket] = raw, target
    share = (counts + 1) / (counts.sum(axis=1, keepdims=True) + BUCKETS)
    return np.log(share[1] / share[0])


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Log importance weight of each whole text: 0 for null and empty texts."""

    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in stretches(batches):
            buckets, at = text_buckets(batch)
            yield pa.array(np.bincount(at, ratios[buckets], minlength=len(batch)))

    return weigh(text)


def gumbel(*keys: Column) -> Column:
    """Standard Gumbel noise that depends on the keys alone, so a rerun draws the same sample."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *keys), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(-F.log(u))


def resample(docs: DataFrame, good: DataFrame, recall: float = 0.999, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``row`` (the whole input row), ``log_weight``, ``draw`` (log weight plus noise) and ``kept``.

    ``good`` holds keys of texts known to be good.  The k texts with the largest
    draws are kept, k being such that the share ``recall`` of the known good
    texts is among them.  Null and empty texts have log weight 0.  Repeated
    rows are drawn together.  Without known good texts everything is kept.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    target = target_keys(good, key)
    ratios = bucket_ratios(rows.drop("row"), target)
    scored = lambda rows: rows.withColumn("log_weight", log_weight(F.col("text"), ratios)).withColumn(
        "draw", F.col("log_weight") + gumbel(F.col("key")))
    known = scored(rows.drop("row").join(target, F.col("key") == F.col("good_key"), "leftsemi"))
    cut = exact_quantiles(known, [], "draw", [1 - recall], ["cut"]).first()["cut"]
    return scored(rows).select(
        "row", "log_weight", "draw", (F.col("draw") >= F.lit(float("-inf") if cut is None else cut)).alias("kept"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log weight and decision for every document; texts labelled good are the target."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return resample(docs, good_documents(spark, base_dir)).select("row.doc_id", "log_weight", "draw", "kept")


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the documents labelled as good."""
    return read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")
