"""Exact search for the vectors with the largest inner products, pruned by length and coordinates.

Vectors are grouped by length.  What a query still needs, divided by its own
length and the longest of a group, is the cosine that a vector of the group
must reach.  Above 1 the group is skipped.  A high cosine bounds the vector's
coordinate where the query is largest (coordinate pruning); a low one only bounds
its length (length pruning).  What is left is multiplied exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

#: Vectors, and queries, that one task holds at a time.
SHARD = 20_000
#: The longest vectors, tried first to learn what a query needs.
SEEDS = 512
#: Vectors of one length group within a task; cosine from which coordinates prune.
GROUP, HIGH_COSINE = 1_000, 0.6


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search(queries: pd.DataFrame, vectors: pd.DataFrame, seeds: tuple[np.ndarray, np.ndarray], k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` for each query that may be among its best overall."""
    if not len(queries) or not len(vectors):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    vectors = vectors.sort_values("length", ascending=False)
    ids, lengths = vectors["id"].to_numpy(), vectors["length"].to_numpy()
    exact = np.stack(vectors["v"].to_numpy())
    cosines = exact / np.maximum(lengths, 1e-300)[:, None]
    out = []
    for query_id, q, length in zip(queries["id"], queries["v"], queries["length"]):
        q = np.asarray(q)
        focus = int(np.argmax(np.abs(q)))
        at = q[focus] / max(length, 1e-300)
        known = np.sort(seeds[1][seeds[0] != query_id] @ q if seeds[1].shape[1:] == q.shape else np.zeros(0, np.int64))
        need = int(known[-k]) if len(known) >= k else None
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for a in range(0, len(ids), GROUP):
            b = min(a + GROUP, len(ids))
            keep = slice(a, b)
            if need is not None and need > 0:
                cosine = need / max(length * lengths[a], 1e-300) * (1 - 1e-9)
                if cosine > 1:  # later groups are shorter still
                    break
                if cosine >= HIGH_COSINE:
                    slack = np.sqrt(max(1 - cosine**2, 0) * max(1 - at**2, 0)) + 1e-9
                    c = cosines[a:b, focus]
                    low = at * cosine - slack if at > 0 else -1.0
                    high = at * cosine + slack if at < 0 else 1.0
                    keep = a + np.flatnonzero((c >= low) & (c <= high + 1e-9))
                else:
                    keep = slice(a, a + int(np.searchsorted(-lengths[a:b], -need / max(length, 1e-300) * (1 - 1e-9), "right")))
            found = ids[keep]
            scores = exact[keep] @ q
            other = found != query_id
            best_ids, best = np.concatenate([best_ids, found[other]]), np.concatenate([best, scores[other]])
            top = _best(best_ids, best, k)
            best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                need = int(best[-1]) if need is None else max(need, int(best[-1]))
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(out)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query with other vectors.

    ``vectors`` has ``id`` long and ``v`` array<long>; products must fit a long.
    Equal scores are ranked by smaller id.  A query meets no row of its own
    id, and only vectors with as many components; null ids and vectors with
    null take no part.  With fewer than ``k`` others, all are returned.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
    rows = usable.select("id", "v", F.size("v").alias("n"), length.alias("length"), is_query.alias("asks"))
    rows = rows.withColumn("octave", F.coalesce(F.floor(2 * F.log2("length")), F.lit(-1)).cast("int"))
    seeds = rows.orderBy(F.desc("length"), "id").select("id", "v").limit(SEEDS).toPandas()
    n = len(seeds["v"].iloc[0]) if len(seeds) else 0
    seeds = seeds[seeds["v"].map(len) == n]
    seeds = (seeds["id"].to_numpy(), np.stack(seeds["v"].to_numpy()) if len(seeds) else np.zeros((0, 0), np.int64))

    # shards of similar length against blocks of queries: each pair of them is one task
    sizes = rows.groupBy("n", "octave").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    sharded = rows.join(sizes, ["n", "octave"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    asked = rows.where("asks")
    blocks = max(-(-asked.count() // SHARD), 1)
    cells = ["n", "octave", "shard", "block"]
    left = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).select("id", "v", "length", "n", "block").join(
        sizes.select("n", "octave", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")), "n")
    right = sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    right = right.select(*[F.col(c).alias(c) for c in ("id", "v", "length", *cells)])  # not the columns of ``left``
    found = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInPandas(
        lambda queries, others: search(queries, others, seeds, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, on components scaled by 256 and rounded down."""
    raw = read_table(spark, base_dir, "embeddings")
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = raw.where(finite).select(F.col("vec_id").alias("id"), F.transform(wide, lambda x: F.floor(256 * x)).alias("v"))
    return top_products(vectors, F.col("id") % 50 == 0)
