"""Group texts whose word shingles are nearly the same: an exact Jaccard join by prefix filtering.

Shingles are ordered by how common they are, rare ones first.  Two texts that
are alike enough share a shingle among the first few of that order (prefix
filter).  Texts that do are compared only if their sizes allow the similarity
(length filter), if enough shingles are left after the shared one (positional
filter), and if parity maps of their shingles, of one to two bits a shingle,
don't show too many differences (suffix filter).  What remains is counted
exactly, once a pair.

Equal sets are one class from the start.  Only groups are wanted, so texts that
share a shingle are first compared with the one among them whose shingles are
most common, often the original; after that, only texts of different groups are
compared.  Thousands of near copies thus never become all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.wordhash import mix, shingle_sets, stretches
from panelkit.session import checked_broadcast, materialize
from panelkit.sources.tables import read_table

#: Shingles known to be common, at most.  Any order finds every pair; a good one compares fewer.
COMMON_SHINGLES = 100_000
#: Shingles counted at a time, and how often one has to occur among them to be reported.
COUNTED, REPORTED = 4_000_000, 4
#: Texts to compare that are looked up by broadcast; more are joined by shuffle.
BROADCAST_TEXTS = 1_000_000

SET = "struct<n: int, id1: bigint, id2: bigint, prefix: array<bigint>, common: double, parity: array<bigint>>"


def count_shingles(width: int):
    """Partition function: shingles that occur in several texts of a stretch, and in how many."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= REPORTED
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "texts"])

        held, size = [], 0
        for texts in stretches(batch.column(0) for batch in batches):
            for s in shingle_sets(texts, width):
                held.append(s)
                size += len(s)
                if size >= COUNTED:
                    yield report()
                    held, size = [], 0
        yield report()

    return count


def describe_sets(text: Column, width: int, percent: int, common: np.ndarray) -> Column:
    """For each text: size and identity of its shingle set, its rarest shingles in order, and its parity map.

    ``common`` holds common shingles, most common last.
    """
    order = np.argsort(common)
    known = common[order]

    @F.arrow_udf(SET)
    def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n", pa.int32()), ("id1", pa.int64()), ("id2", pa.int64()), ("prefix", pa.list_(pa.int64())),
                          ("common", pa.float64()), ("parity", pa.list_(pa.int64()))])
        for batch in stretches(batches):
            out = []
            for s in shingle_sets(batch, width):
                n = len(s)
                place = np.zeros(n, np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    hit = known[at] == s
                    place[hit] = order[at[hit]] + 1
                first = s[np.argsort(place, kind="stable")[: n - -(-percent * n // 100) + 1 if n else 0]]
                size = max(256, 1 << max(n - 1, 0).bit_length())
                bits = np.bincount((s & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
                out.append((n, int(s.sum().view(np.int64)) if n else 0, int(mix(s).sum().view(np.int64)) if n else 0,
                            first.view(np.int64), float((place > 0).mean()) if n else 0.0,
                            np.packbits(bits.astype(np.uint8)).view(np.int64)))
            yield pa.StructArray.from_arrays([pa.array([o[i] for o in out], f.type) for i, f in enumerate(kind)], fields=list(kind))

    return describe(text)


def _differences(p: Column, q: Column) -> Column:
    """In how many places two parity maps differ, at least; a map twice as long is folded, a longer one not compared."""
    long, short = F.when(F.size(p) >= F.size(q), p).otherwise(q), F.when(F.size(p) >= F.size(q), q).otherwise(p)
    half = F.size(short)
    folded = F.when(F.size(long) == half, long).otherwise(
        F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda a, b: a.bitwiseXOR(b)))
    apart = F.aggregate(F.zip_with(folded, short, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, k: n + k)
    return F.when(F.size(long) <= 2 * half, apart).otherwise(0)


def _alike(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of ids in ``docs`` whose sets are alike, counted exactly."""

    @F.arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in stretches(batches):
            yield pa.array([s.view(np.int64) for s in shingle_sets(batch, width)], pa.list_(pa.int64()))

    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    sets = materialize(docs.join(checked_broadcast(ids, BROADCAST_TEXTS), "id", "leftsemi").select("id", shingles("text").alias("s")),
                       "sets")
    shared, total = F.size(F.array_intersect("s", "t")), F.size("s") + F.size("t")
    return (
        pairs.join(sets.withColumnRenamed("id", "a"), "a").join(sets.select(F.col("id").alias("b"), F.col("s").alias("t")), "b")
        .where(100 * shared >= percent * (total - shared)).select("a", "b")
    )


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)``: texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of characters other than white space, A-Z in lower case.  A
    text's set holds its distinct ``width``-word shingles; a text of fewer words
    is one shingle; a null text or one without words has none and is linked with nothing.
    ``component_id`` is the smallest key that links lead to.  Rows with a null
    key have a null component and link nothing; repeated rows stay, and rows that share a
    key count as linked.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    common = (
        docs.select("text").mapInArrow(count_shingles(width), "shingle bigint, texts bigint")
        .groupBy("shingle").agg(F.sum("texts").alias("texts")).orderBy(F.desc("texts"), "shingle").limit(COMMON_SHINGLES).toPandas()
    )
    order = common["shingle"].to_numpy(np.int64)[::-1].copy().view(np.uint64)
    rows = materialize(docs.select("id", describe_sets(F.col("text"), width, percent, order).alias("set")).select("id", "set.*"), "text-sets")
    same = ["n", "id1", "id2"]
    classes = rows.where("id is not null and n > 0").groupBy(*same).agg(
        F.min("id").alias("class"), F.first("common").alias("common"), F.first("parity").alias("parity"))
    classes = materialize(classes, "text-classes")

    first = rows.where("n > 0").join(checked_broadcast(classes.select("class"), BROADCAST_TEXTS), F.col("id") == F.col("class"), "leftsemi")
    starts = first.select(F.posexplode("prefix").alias("place", "shingle"), F.col("id").alias("class"), "n")
    several = starts.groupBy("shingle").count().where("count > 1").select("shingle")
    shared = materialize(starts.join(several, "shingle"), "shared-shingles")
    hubs = shared.join(classes.select("class", "common"), "class").groupBy("shingle").agg(F.max_by(F.struct("class", "n"), "common").alias("y"))

    info = classes.select("class", "n", "parity")
    need = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    sizes_allow = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    apart = _differences(F.col("x.parity"), F.col("y.parity"))

    def may_be_alike(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(info.alias("x"), F.col("a") == F.col("x.class")).join(info.alias("y"), F.col("b") == F.col("y.class"))
            .where(sizes_allow & (apart <= F.col("x.n") + F.col("y.n") - 2 * need)).select("a", "b")
        )

    to_hub = shared.alias("x").join(hubs, "shingle").where((F.col("x.class") != F.col("y.class")) & sizes_allow).select(
        F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b")).distinct()
    tried = materialize(may_be_alike(to_hub), "hub-pairs")
    links = materialize(_alike(docs, tried, width, percent), "links")

    groups = connected_components(links).withColumnRenamed("id", "class")
    placed = shared.join(groups, "class", "left").withColumn("group", F.coalesce("component", "class")).drop("component")
    rest = (
        placed.alias("x").join(placed.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.class") > F.col("y.class"))
                               & (F.col("x.group") != F.col("y.group")) & sizes_allow
                               & (F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= need))
        .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct().join(tried, ["a", "b"], "leftanti")
    )
    more = _alike(docs, materialize(may_be_alike(rest), "group-pairs"), width, percent)
    final = connected_components(links.unionByName(more)).withColumnRenamed("id", "class")
    member = classes.select(*same, "class").join(final, "class", "left").select(*same, F.coalesce("component", "class").alias("found"))
    return rows.select("id", *same).join(member, same, "left").select(
        F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to nine tenths."""
    return group_similar(read_table(spark, base_dir, "documents"), width=3, percent=90)
