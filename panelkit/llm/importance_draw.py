"""Draw the texts that most resemble a target collection, ranked by a parallel sort.

Every run of one to three words falls into one of BUCKETS by its CRC-32.  A
bucket's gain tells how much more common it is in the target than in all texts,
and a text's weight is the sum of the gains of its runs.  Gumbel noise on top
turns "the k highest scores" into a sample without replacement.

The ranks come from sorting by regular sampling: each partition is sorted by
itself, every n-th row of it is a sample, evenly spaced samples split the scores
into parts of about equal size, each part is sorted by one task, and the counts
of the parts before it turn places within a part into exact ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import materialize
from panelkit.sources.tables import read_table

BUCKETS = 10_000
#: Samples that each part of the sort gets on average; parts differ in size by about one over its root.
SAMPLES = 64

#: Lower case for A-Z; what is neither a digit, a letter nor beyond ASCII parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def text_buckets(text: bytes | None) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of one to three of them (joined by one space)."""
    words = (text or b"").translate(_LETTERS).split()
    after = [b" " + w for w in words]
    # the checksum of a run goes on from that of the run without its last word
    ones = list(map(crc32, words))
    twos = list(map(crc32, after[1:], ones))
    threes = list(map(crc32, after[2:], twos))
    return len(words), np.array(ones + twos + threes, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in batch.column(0):
                counts += np.bincount(text_buckets(t.as_py())[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to raw frequency, each count raised by one, rounded down."""
    t_all, s_all = int(target.sum()) + BUCKETS, int(raw.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for t, s in zip(target.tolist(), raw.tolist())], np.int64)


def score_texts(docs: DataFrame, gains: np.ndarray, seed: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_features, weight, score)`` of every text."""

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [(n, len(b), int(gains[b].sum())) for n, b in (text_buckets(t.as_py()) for t in batch)]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
            yield pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    u = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    rows = docs.select(F.col(key).alias("key"), weigh(F.col(text).cast("binary")).alias("found"))
    return rows.select("key", "found.*").withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(u))))


def part_of(score: np.ndarray, key: np.ndarray, place: np.ndarray, splitters: np.ndarray) -> np.ndarray:
    """For each row the number of splitters at or before it, by falling score, then key, then place."""
    rows = np.concatenate([splitters, np.stack([-score, key, place], axis=1)])
    order = np.lexsort((np.arange(len(rows)), rows[:, 2], rows[:, 1], rows[:, 0]))
    is_splitter = order < len(splitters)
    part = np.empty(len(rows), np.int64)
    part[order] = np.cumsum(is_splitter)
    return part[len(splitters):]


def rank_by_score(scored: DataFrame, parts: int | None = None) -> DataFrame:
    """``scored`` with ``rank`` (from 1) by falling ``score``, then smaller ``key``; null keys come last.

    ``scored`` needs the long columns ``key`` and ``score``; it is read several
    times, so it should be a written table.  Rows equal in both are told apart by
    their place in it: they get ranks next to each other, and no task all of them.
    The driver holds SAMPLES splitter candidates a part.
    """
    spark = scored.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_key = F.coalesce(F.col("key"), F.lit((1 << 63) - 1))
    rows = materialize(scored.select("*", sort_key.alias("sort_key"), F.monotonically_increasing_id().alias("place")), "scored")
    order = [F.desc("score"), F.asc("sort_key"), F.asc("place")]

    # regular samples of locally sorted runs: the low bits of the running number count a partition's rows
    step = max(rows.count() // (parts * SAMPLES), 1)
    run = rows.select("score", "sort_key", "place").sortWithinPartitions(*order)
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sampled = run.withColumn("at", within).where(F.col("at") % step == step // 2).orderBy(*order).select("score", "sort_key", "place").toPandas()
    evenly = np.unique(np.arange(1, parts) * len(sampled) // parts) if len(sampled) else []
    splitters = sampled.iloc[evenly].to_numpy(np.int64).reshape(-1, 3) * np.array([-1, 1, 1])

    @F.arrow_udf("int")
    def choose(score: pa.Array, key: pa.Array, place: pa.Array) -> pa.Array:
        return pa.array(part_of(*[np.asarray(c) for c in (score, key, place)], splitters), pa.int32())

    dealt = rows.withColumn("part", choose("score", "sort_key", "place"))
    sizes = dict(dealt.groupBy("part").count().collect())
    before = accumulate((sizes.get(p, 0) for p in range(parts)), initial=0)
    offsets = spark.createDataFrame(list(zip(range(parts), before)), "part int, before long")
    place_in_part = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = dealt.withColumn("in_part", place_in_part).join(F.broadcast(offsets), "part")
    return ranked.select(*scored.columns, (F.col("before") + F.col("in_part")).alias("rank"))


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``(key, n_features, weight, score, rank)`` of every text; ``rank`` counts those drawn, from the highest score.

    Of the texts with ``least_words`` words, ``percent`` hundredths are drawn
    (rounded down); ``rank`` is null for all others.  ``key`` is a whole number
    and ``target`` has a column named like ``text``.  Null and empty texts have
    no runs and weight 0.  A null key is drawn like any other and loses ties.
    Each repeated row counts, and is drawn, by itself.  Empty tables give no
    rows; with an empty target all counts of it are 0.
    """
    gains = bucket_gains(bucket_counts(target, text), bucket_counts(docs, text))
    scored = materialize(score_texts(docs, gains, seed, key, text), "importance")
    enough = F.col("n_words") >= least_words
    ranked = rank_by_score(scored.where(enough))
    drawn = scored.where(enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return ranked.withColumn("rank", rank).unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))).select(
        F.col("key").alias(key), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, those that read most like the benchmark texts."""
    return draw_like(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
