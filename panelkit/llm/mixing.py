"""Mix text sources to target weights by proportionate-fair scheduling.

Each source's documents are dealt to blocks of about ``block_chars`` characters.
Block k of a source with weight w may not come before slot k/w and must come
before slot (k+1)/w; of the blocks that may come, the one whose time runs out
first does.  So at every slot each source has had its weight's share of the
slots, give or take less than one block.

The order of the blocks is planned on the driver, from the exact weights, for up
to FRAME slots; documents take their slots from it in Spark.  A longer mix repeats
a frame of that many slots, with weights rounded to one in FRAME.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import materialize
from panelkit.sources.tables import read_table

#: Slots planned at most: 12 MB where they are broadcast.
FRAME = 1 << 20


def frame_units(weights: Mapping[str, float], frame: int) -> dict[str, int]:
    """Slots of a frame for each source: in proportion, at least one, ``frame`` in all."""
    total = sum(weights.values())
    exact = {s: max(frame * w / total, 1.0) for s, w in weights.items()}
    units = {s: int(x) for s, x in exact.items()}
    while (spare := frame - sum(units.values())) != 0:
        step = 1 if spare > 0 else -1
        order = sorted((s for s in units if units[s] + step > 0), key=lambda s: (step * (units[s] - exact[s]), s))
        for s in order[: abs(spare)]:
            units[s] += step
    return units


def block_slots(weights: Mapping[str, float], length: int) -> dict[str, list[int]]:
    """The slots of each source among the first ``length``: earliest deadline first among the blocks released."""
    share = {s: w / sum(weights.values()) for s, w in weights.items()}
    slots: dict[str, list[int]] = {s: [] for s in share}
    waiting = [(0, s) for s in sorted(share)]
    ready: list[tuple[int, str]] = []
    for t in range(length):
        while waiting and (waiting[0][0] <= t or not ready):
            _, s = heapq.heappop(waiting)
            heapq.heappush(ready, (math.ceil((len(slots[s]) + 1) / share[s]), s))
        _, s = heapq.heappop(ready)
        slots[s].append(t)
        heapq.heappush(waiting, (math.floor(len(slots[s]) / share[s]), s))
    return slots


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    evenness: float = 0.3,
    block_chars: int = 100_000,
    source: str = "source",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Columns ``row`` (the whole input row), ``block``, ``epoch`` and ``slot``; slots in order are the mix.

    ``weights`` maps every source to its share of the text; without it a
    source's weight is its size to the power ``1 - evenness``.  Every document
    is used.  The mix ends when the last source has been read through once; until
    then the others start again (``epoch`` 1, 2, ...).  A null source counts
    as the source ``''``; sources missing from ``weights`` raise an error.
    Repeated rows are mixed in like others; an empty table gives an empty mix.
    """
    mark = F.xxhash64(F.col(key), F.col(text))
    rows = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col(source), F.lit("")).alias("source"),
        F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("size"), mark.alias("mark"),
        F.shiftrightunsigned(mark, 48).cast("int").alias("cell"),
    )
    # documents are shuffled within their source: by cell, and by hash within a cell
    cells = materialize(rows.groupBy("source", "cell").agg(F.sum("size").alias("chars")), "mix-cells")
    sizes = {r.source: r.chars for r in cells.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    wanted = weights if weights is not None else {s: max(n, 1) ** (1 - evenness) for s, n in sizes.items()}
    if missing := [s for s in sizes if wanted.get(s, 0) <= 0]:
        raise ValueError(f"sources without a positive weight: {missing[:10]}")
    blocks = {s: max(-(-n // block_chars), 1) for s, n in sizes.items()}
    share = {s: wanted[s] / sum(wanted[t] for t in sizes) for s in sizes}
    length = max((math.ceil(n / share[s]) + 1 for s, n in blocks.items()), default=0)
    if length > (frame := max(FRAME, 8 * len(sizes))):
        share, length = frame_units(share, frame), frame
    slots = block_slots(share, length)
    end = max(((n - 1) // len(slots[s]) * length + slots[s][(n - 1) % len(slots[s])] + 1 for s, n in blocks.items()), default=0)
    spark, order = docs.sparkSession, sorted(blocks)
    plan = spark.createDataFrame(
        [(s, i, blocks[s], len(slots[s]), end // length * len(slots[s]) + int(np.searchsorted(slots[s], end % length)))
         for i, s in enumerate(order)], "source string, at int, blocks long, per_frame long, turns long")
    places = spark.createDataFrame(pa.table({
        "at": pa.array(np.repeat(np.arange(len(order)), [len(slots[s]) for s in order]), pa.int32()),
        "number": pa.array(np.concatenate([np.arange(0), *(np.arange(len(slots[s])) for s in order)]), pa.int32()),
        "place": pa.array(np.concatenate([np.arange(0), *(slots[s] for s in order)]), pa.int32())}))
    by_source, within = Window.partitionBy("source").orderBy("cell"), Window.partitionBy("source", "cell").orderBy("mark")
    starts = cells.select("source", "cell", (F.sum("chars").over(by_source) - F.col("chars")).alias("start"))
    turn = F.col("turn")
    return (
        rows.withColumn("ahead", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .join(starts, ["source", "cell"]).join(F.broadcast(plan), "source")  # one row a source
        .withColumn("block", F.least(F.floor((F.col("start") + F.col("ahead")) / block_chars), F.col("blocks") - 1))
        .withColumn("turn", F.explode(F.sequence("block", F.col("turns") - 1, "blocks")))
        .withColumn("number", (turn % F.col("per_frame")).cast("int"))
        .join(F.broadcast(places), ["at", "number"])  # at most FRAME rows
        .select("row", "block", F.floor(turn / F.col("blocks")).alias("epoch"),
                (F.floor(turn / F.col("per_frame")) * length + F.col("place")).alias("slot"))
    )


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in the mix of its sources."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("row.doc_id", "row.source", "block", "epoch", "slot")
