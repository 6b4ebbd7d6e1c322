"""Records of delimited text whose quoted fields may hold line breaks, read in parallel.

A line break belongs to a field if the quote marks before it, counted from the
start of the file, are odd in number.  A task that reads the middle of a file
cannot know that count.  So the marks of each block of a file are counted first;
the sums of the blocks before it tell each task whether it starts inside quotes.
Records that run over the end of a block are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _lines(spark: SparkSession, path: str) -> DataFrame:
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        "value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    ).withColumn("block", F.xxhash64("file", "start"))


def _runs(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of equal ids."""
    cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1), len(ids)]
    return ((a, b) for a, b in zip(cuts[:-1], cuts[1:]) if a < b)


def text_blocks(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """``(block, file, start, first_line, broken, inside)``: the blocks files are read in, and whether each starts inside quotes.

    ``first_line`` is that of the file, on its first block only; ``broken`` says
    that some line of the block opens a quote without closing it.  A task reads
    its blocks one after the other and keeps the counts alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["block", "file", "start", "first_line", "marks", "broken"]
        found: dict[str, list] = {}
        for batch in batches:
            ids = batch.column("block").to_numpy()
            for a, b in _runs(ids):
                if not found or found["block"][0] != ids[a]:
                    if found:
                        yield pa.RecordBatch.from_pydict(found, schema)
                    file, start, line = (batch.column(c)[a].as_py() for c in ("file", "start", "value"))
                    found = dict(zip(names, ([int(ids[a])], [file], [start], [None if start else line], [0], [False])))
                marks = pc.count_substring(batch.column("value").slice(a, b - a), quote).to_numpy()
                found["marks"][0] += int(marks.sum())
                found["broken"][0] |= bool((marks % 2).any())
        if found:
            yield pa.RecordBatch.from_pydict(found, schema)

    schema = pa.schema([("block", pa.int64()), ("file", pa.int64()), ("start", pa.int64()), ("first_line", pa.string()),
                        ("marks", pa.int64()), ("broken", pa.bool_())])
    blocks = _lines(spark, path).mapInArrow(count, "block long, file long, start long, first_line string, marks long, broken boolean")
    before = F.sum("marks").over(Window.partitionBy("file").orderBy("start")) - F.col("marks")
    return blocks.select("block", "file", "start", "first_line", "broken", (before % 2 == 1).alias("inside"))


def quoted_records(spark: SparkSession, path: str, blocks: DataFrame, quote: str = '"') -> DataFrame:
    """``record``: every record of the files without the first of each (the header), line breaks in quotes included.

    ``blocks`` is what :func:`text_blocks` returned.  The driver holds 9 bytes a block.
    """
    blocks = blocks.select("block", "file", "start", "inside")
    opens = {r["block"]: r["inside"] for r in blocks.select("block", "inside").collect()}
    first = {r["block"] for r in blocks.where("start = 0").select("block").collect()}

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole records, and pieces of those cut by a block's end: ``side`` 0 ends a record, 1 is all inside one, 2 begins one."""
        names = ["block", "side", "record"]
        block, held, inside, begun, skip = None, [], False, False, False

        def rest() -> Iterator[pa.RecordBatch]:
            if held:
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([2 if begun else 1], pa.int32()), pa.array(["\n".join(held)])], names)

        for batch in batches:
            ids = batch.column("block").to_numpy()
            for a, b in _runs(ids):
                if ids[a] != block:
                    yield from rest()
                    block, held, skip = int(ids[a]), [], int(ids[a]) in first
                    inside, begun = opens[block], False
                lines = batch.column("value").slice(a, b - a)
                if skip:
                    lines, skip = lines.slice(1), False
                odd = np.asarray(pc.count_substring(lines, quote)) % 2 == 1
                if not odd.any() and not inside:
                    yield pa.RecordBatch.from_arrays([pa.array([block] * len(lines), pa.int64()), pa.nulls(len(lines), pa.int32()), lines], names)
                    continue
                whole = []
                for line, turns in zip(lines.to_pylist(), odd.tolist()):
                    if not inside and not turns:
                        whole.append(line)
                        continue
                    if not inside:
                        held, begun, inside = [line], True, True
                        continue
                    held.append(line)
                    if turns:
                        inside = False
                        if begun:
                            whole.append("\n".join(held))
                        else:
                            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([0], pa.int32()), pa.array(["\n".join(held)])], names)
                        held, begun = [], False
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(whole), pa.int64()), pa.nulls(len(whole), pa.int32()), pa.array(whole, pa.string())], names)
        yield from rest()

    found = _lines(spark, path).select("block", "value").mapInArrow(assemble, "block long, side int, record string")
    # at most two pieces a block: a record is the piece that begins it and those up to the next end
    order = Window.partitionBy("file").orderBy("start", "side")
    pieces = found.where("side is not null").join(blocks, "block").withColumn(
        "number", F.sum(F.when(F.col("side") == 2, 1).otherwise(0)).over(order))
    joined = pieces.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "side", "record"))).alias("p"))
    return found.where("side is null").select("record").unionByName(
        joined.select(F.array_join(F.transform("p", lambda x: x["record"]), "\n").alias("record")))
