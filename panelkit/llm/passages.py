"""Find passages that repeat across documents, exactly or nearly, wherever they stand.

A text has two kinds of paragraphs.  Its lines are compared as a whole: lines that
agree in one band of their MinHashes meet, their pairs with the band's central
line are counted exactly, bands that this leaves in parts are joined exactly, and
linked lines form one component.  Its windows of ``WORDS`` words find equal
passages inside other text.  They are cut where the words themselves say, at the
smallest shingle hash of every stretch of ``WORDS`` shingles, so a passage of
twice that length holds a whole window that its copies hold too.

The first occurrence of a component or window stays whole, the others can be removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.similar_texts import group_similar
from panelkit.llm.wordhash import mix, ngrams, stretches, utf8, word_hashes
from panelkit.session import checked_broadcast, materialize
from panelkit.sources.tables import read_table

#: Words of a window, and of a line at least; words of a shingle.
WORDS, SHINGLE = 25, 5
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tuned_bands(percent: int, recall: float = 0.97, rows: int = 4) -> int:
    """Bands of ``rows`` MinHashes each that find a pair of this similarity with the given probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - (percent / 100) ** rows)))


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbours, from those of 2, 4, 8..."""
    size = 1
    while 2 * size <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    return choose(values[: len(values) - width + size], values[width - size :])


def window_places(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """First word of each window; ``shingles`` run over all texts, of which each starts at a word ``first``."""
    left = np.repeat(first[1:], np.diff(first))[: len(shingles)] - np.arange(len(shingles))  # words to the end of the text
    starts = np.zeros(len(shingles), bool)
    if len(shingles) >= WORDS:
        # of equal shingles the first counts: low bits give way to the place
        order = shingles >> np.uint64(24) << np.uint64(24) | np.arange(len(shingles), dtype=np.uint64) & np.uint64(0xFFFFFF)
        lowest = _sliding(np.minimum, order, WORDS)
        lowest[left[: len(lowest)] < WORDS + SHINGLE - 1] = 0  # reaches into the next text
        # a shingle is the smallest of some stretch if it equals the largest minimum around it
        starts = _sliding(np.maximum, np.pad(lowest, WORDS - 1), WORDS) == order
    words = np.diff(first)
    starts[first[:-1][(words >= WORDS) & (words < WORDS + SHINGLE - 1)]] = True
    return np.flatnonzero(starts & (left >= WORDS))


def content_hashes(shingles: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes, of 64 and 32 bits, of the shingles from each ``start`` to before its ``end``."""
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)]) for h in (shingles, mix(shingles))]
    content, check = (mix(s[end] - s[start]) for s in sums)
    return content.view(np.int64), (check >> np.uint64(32)).astype(np.uint32).view(np.int32)


def band_hashes(shingles: np.ndarray, start: np.ndarray, end: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of MinHashes, for disjoint stretches of shingles; some at a time to stay in the CPU's cache."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(start), bands), np.uint64)
    for a in range(0, len(start), 2000):
        part = slice(a, a + 2000)
        low, high = start[part][0], end[part][-1]
        own = np.append(shingles[low:high], np.uint64(0))  # what stands between two stretches is worked out and left
        edges = np.stack([start[part], end[part]], axis=1).reshape(-1) - low
        for i, seed in enumerate(seeds):
            b = i // rows
            out[part, b] = mix(out[part, b] * np.uint64(3) + np.minimum.reduceat(own * seed, edges)[::2] + np.uint64(b))
    return out.view(np.int64)


def paragraph_marks(text: Column, bands: int, rows: int = 4) -> Column:
    """For each window and line: first word, number of words, hashes ``content`` and ``check``, and a line's hash for each band."""

    @F.arrow_udf("array<struct<place: int, words: int, content: bigint, check: int, bands: array<bigint>>>")
    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in stretches(batches):
            data, offsets = utf8(batch)
            edges = np.sort(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
            hashes, lines = word_hashes(data, edges)
            first = lines[np.searchsorted(edges, offsets)]
            shingles = ngrams(hashes, SHINGLE)
            windows = window_places(shingles, first)
            long = np.flatnonzero(np.diff(lines) >= WORDS)
            start = np.concatenate([windows, lines[long]])
            words = np.concatenate([np.full(len(windows), WORDS), np.diff(lines)[long]])
            end = start + words - SHINGLE + 1
            content, check = content_hashes(shingles, start, end)
            band = band_hashes(shingles, start[len(windows) :], end[len(windows) :], bands, rows)

            at = np.searchsorted(first, start, "right") - 1  # the text
            order = np.argsort(at, kind="stable")
            is_line = order >= len(windows)
            ends = np.append(0, np.cumsum(np.where(is_line, bands, 0))).astype(np.int32)
            values = pa.StructArray.from_arrays(
                [pa.array((start - first[at])[order].astype(np.int32)), pa.array(words[order].astype(np.int32)),
                 pa.array(content[order]), pa.array(check[order]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(band[order[is_line] - len(windows)].reshape(-1)))],
                ["place", "words", "content", "check", "bands"])
            count = np.append(0, np.cumsum(np.bincount(at, minlength=len(batch))))
            yield pa.ListArray.from_arrays(pa.array(count.astype(np.int32)), values)

    return mark(text)


def paragraph_sets(text: Column, places: Column, words: Column) -> Column:
    """The distinct shingles of the paragraphs of a text that start at the words ``places`` and have so many ``words``."""

    @F.arrow_udf("array<array<bigint>>")
    def sets(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, wanted, sizes in stretches(batches):
            hashes, first = word_hashes(*utf8(texts))
            shingles = ngrams(hashes, SHINGLE)
            count = wanted.value_lengths().to_numpy(zero_copy_only=False)
            start = wanted.flatten().to_numpy(zero_copy_only=False) + np.repeat(first[:-1], count)
            end = start + sizes.flatten().to_numpy(zero_copy_only=False) - SHINGLE + 1
            found = [np.unique(shingles[a:b]) for a, b in zip(start, end)]
            ends = np.append(0, np.cumsum([len(s) for s in found])).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))

    return sets(text, places, words)


def _alike(docs: DataFrame, lines: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of contents that are alike, counted exactly; ``lines`` has one id and place of each content."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    needed = materialize(lines.join(met, "content", "leftsemi").select("id", "place", "words", "content"), "needed")
    texts = docs.join(checked_broadcast(needed.select("id").distinct(), 1_000_000), "id", "leftsemi")
    wanted = needed.groupBy("id").agg(F.collect_list(F.struct("place", "words", "content")).alias("at"))
    sets = materialize(
        texts.join(wanted, "id").withColumn("sets", paragraph_sets(F.col("text"), F.col("at.place"), F.col("at.words")))
        .select(F.explode(F.arrays_zip("at.content", "sets")).alias("p")).select("p.content", F.col("p.sets").alias("s"))
        .dropDuplicates(["content"]), "sets")
    shared, total = F.size(F.array_intersect("s", "t")), F.size("s") + F.size("t")
    return (
        pairs.join(sets.withColumnRenamed("content", "a"), "a").join(sets.select(F.col("content").alias("b"), F.col("s").alias("t")), "b")
        .where(100 * shared >= percent * (total - shared)).select("a", "b")
    )


def line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``(content, text)``: the words of each line, joined by one space."""

    @F.arrow_udf("array<string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places, sizes in stretches(batches):
            out = []
            for text, start, size in zip(texts.to_pylist(), places.to_pylist(), sizes.to_pylist()):
                words = WORD.findall(text)
                out.append([" ".join(words[a : a + n]) for a, n in zip(start, size)])
            yield pa.array(out, pa.list_(pa.string()))

    # texts without such lines are left out before the join, so that it doesn't shuffle them
    texts = docs.join(checked_broadcast(lines.select("id").distinct(), 1_000_000), "id", "leftsemi")
    wanted = lines.groupBy("id").agg(F.collect_list(F.struct("place", "words", "content")).alias("at"))
    found = texts.join(wanted, "id").withColumn("line", cut(F.col("text"), F.col("at.place"), F.col("at.words")))
    return found.select(F.explode(F.arrays_zip("at.content", "line")).alias("p")).select("p.content", F.col("p.line").alias("text")).dropDuplicates(["content"])


def _linked(docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """``(content, component)`` of the lines that are alike, directly or through others; ``lines`` has each content once.

    Lines of a band are compared with its central one, that which meets most
    others over all bands.  Bands whose lines are still in different groups then
    give all their lines to an exact join, so none of their links is missed.
    """
    met = lines.select("content", F.explode("bands").alias("band"))
    shared = met.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    near = materialize(met.join(shared, "band"), "met")
    near = materialize(near.join(near.groupBy("content").agg(F.sum("n").alias("meets")), "content").select("band", "content", "n", "meets"), "central")
    hubs = near.groupBy("band").agg(F.max(F.struct("meets", "content"))["content"].alias("b"))
    tried = materialize(near.withColumnRenamed("content", "a").join(hubs, "band").where("a <> b").select("a", "b").distinct(), "hub-pairs")
    groups = connected_components(_alike(docs, lines, tried, percent))

    # two lines of a band have been compared with each other already
    placed = materialize(near.where("n > 2").join(groups.withColumnRenamed("id", "content"), "content", "left")
                         .select("band", "content", F.coalesce("component", "content").alias("group")), "placed")
    parted = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = materialize(lines.join(placed.join(parted, "band", "leftsemi").select("content").distinct(), "content", "leftsemi")
                       .select("id", "place", "words", "content"), "parted")
    if rest.isEmpty():
        return groups.withColumnRenamed("id", "content")
    exact = group_similar(materialize(line_texts(docs, rest), "line-texts"), SHINGLE, percent, key="content")
    links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(
        exact.select(F.col("content").alias("a"), F.col("component_id").alias("b")).where("a <> b"))
    return connected_components(links).withColumnRenamed("id", "content")


def passage_runs(places: Column, words: Column, own: Column, group: Column) -> Column:
    """Runs of words that the paragraphs of a text cover, as first word, number of words and the index of a paragraph ``at``.

    A run ends where ``group`` changes.  Words of a paragraph that is the text's
    ``own`` belong to no other run; where others overlap, the earlier one has the words.
    """

    @F.arrow_udf("array<struct<start_word: int, n_words: int, at: int>>")
    def join(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start_word", pa.int32()), ("n_words", pa.int32()), ("at", pa.int32())]))
        for batch in batches:
            flat = [column.flatten().to_numpy(zero_copy_only=False) for column in batch]
            ends, out = np.append(0, np.cumsum(batch[0].value_lengths().to_numpy(zero_copy_only=False))), []
            for a, b in zip(ends[:-1], ends[1:]):
                start, size, mine, kin = (column[a:b] for column in flat)
                holder = np.full(int((start + size).max()) + 1, -1)
                for k in np.lexsort((-start, mine)):  # the last to write has the words
                    holder[start[k] : start[k] + size[k]] = k
                edge = np.ones(len(holder), bool)
                edge[1:] = (kin[holder[1:]] != kin[holder[:-1]]) | ((holder[1:] < 0) != (holder[:-1] < 0))
                at = np.flatnonzero(edge)
                out.append([{"start_word": int(x), "n_words": int(y - x), "at": int(holder[x])}
                            for x, y in zip(at[:-1], at[1:]) if holder[x] >= 0])
            yield pa.array(out, kind)

    return join(places, words, own, group)


def repeated_passages(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, start_word, n_words, first_key, removable)`` for each run of words that another text has too.

    Lines of ``WORDS`` words or more repeat if they are alike in ``percent`` of
    their shingles, directly or through others; any passage of 49 words or more
    is found if equal, shorter ones from 25 words on if they are cut alike.
    ``first_key`` is the smallest key that has the run's paragraphs; in all other
    texts they are removable.  Runs of a text don't overlap, and no removable one
    has words of a paragraph that stands in this text first, so one copy of every
    paragraph stays whole.  Texts without repeats, null texts and texts of
    fewer than 25 words give no row.  Rows with a null key are left out; repeated
    rows count as one.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    marks = materialize(
        docs.select("id", paragraph_marks(F.col("text"), tuned_bands(percent)).alias("p")).select("id", F.inline("p")), "paragraphs")
    lines = materialize(
        marks.where("size(bands) > 0").groupBy("content", "check")
        .agg(F.min(F.struct("id", "place", "words")).alias("at"), F.max("id").alias("last"), F.first("bands").alias("bands"))
        .select("content", "check", "at.*", "last", "bands"), "lines")
    alike = lines.join(_linked(docs, lines, percent), "content").select("content", "check", "component", "id", "last")
    groups = alike.groupBy("component").agg(F.min("id").alias("first"), F.max("last").alias("last")).where("first <> last")
    equal = marks.groupBy("content", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    firsts = materialize(
        equal.select("content", "check", "first").unionByName(
            alike.drop("last").join(groups, "component").select("content", "check", "first"))
        .groupBy("content", "check").agg(F.min("first").alias("first")), "firsts")
    found = marks.join(firsts, ["content", "check"]).groupBy("id").agg(F.collect_set(F.struct("place", "words", "first")).alias("p"))
    runs = passage_runs(F.col("p.place"), F.col("p.words"), F.transform("p", lambda p: p["first"] == F.col("id")),
                        F.transform("p", lambda p: F.xxhash64(p["first"])))
    return (
        found.withColumn("run", F.explode(runs)).withColumn("first", F.get("p.first", F.col("run.at")))
        .select(F.col("id").alias(key), "run.start_word", "run.n_words", F.col("first").alias("first_key"),
                (F.col("id") != F.col("first")).alias("removable"))
    )


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of the documents that other documents repeat."""
    return repeated_passages(read_table(spark, base_dir, "documents"))
