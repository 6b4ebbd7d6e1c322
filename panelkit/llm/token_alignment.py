"""Align the tokens of two tokenizers over a corpus, by inverted pair bitmaps.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte
the two are linked, and the tokens between two such places form a group.

Documents are taken in blocks.  For every pair of token ids a block holds a
posting: a compressed bitmap of the documents in which the pair is linked.  The
bitmap has one plane for each binary digit of "how often in this document", and
only words that are not zero are kept.  ORing the planes and counting bits gives
the pair's documents, counting each plane for its worth gives its links.  Summed
over all blocks these counts score the pair; the postings then hand the scores
back to the documents they stand for, so no link is ever sent by itself.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelkit.llm.bpe import byte_letters
from panelkit.session import materialize
from panelkit.sources.tables import read_table

#: A block ends with the document that brings it to so many links.
BLOCK_LINKS = 1 << 20
#: Texts encoded at once, and the characters after which fewer are taken.
SLICE_TEXTS, SLICE_CHARS = 256, 1 << 20
#: One word of a bitmap: the plane, the word's number, and its 64 bits.
WORD = np.dtype([("plane", "u1"), ("at", "<u4"), ("bits", "<u8")])
#: A pair of ids is one number: the first tokenizer's id times this, plus the second's.
PAIR = 1 << 32
#: How byte-level vocabularies part a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_ranks(definition: str) -> dict[bytes, int]:
    """Bytes of each token of a byte-level tokenizer file, with its id; ids must follow the order of the merges."""
    model = json.loads(definition)["model"]
    byte = {c: b for b, c in enumerate(byte_letters())}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][t] for t in merged]
    if any(a >= b for a, b in zip(ids, ids[1:])):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    return {bytes(byte[c] for c in t): model["vocab"][t] for t in [*byte, *merged]}


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, definition: str, model: bytes):
        ranks = byte_level_ranks(definition)
        self.first = tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        piece = self.second.id_to_piece
        self.bytes_b = [bytes([int(piece(i)[3:5], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(len(self.second))]
        self.length_a, self.length_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # an id with the mark after it: within a group, and at its end
        self.text_a = np.array([[f"{i}," for i in range(len(self.bytes_a))], [f"{i}|" for i in range(len(self.bytes_a))]], object)
        self.text_b = np.array([[f"{i}," for i in range(len(self.bytes_b))], [f"{i};" for i in range(len(self.bytes_b))]], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none unless both give back the bytes of the text after a space."""
        if text:
            a, b = self.first.encode_ordinary(" " + text), self.second.encode(text)
            whole = b" " + text.encode()
            if b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b)):
                return a, b
        return [], []

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[list]]:
        """Pairs linked in the texts, the text of each, and ``[n_a, n_b, n_groups, groups_sha256]`` by text."""
        ids = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(x[k]) for x in ids]) for k in (0, 1))
        a, b = (np.array([i for x in ids for i in x[k]], np.int64) for k in (0, 1))
        _, last_a, last_b = np.intersect1d(self.length_a[a].cumsum(), self.length_b[b].cumsum(), assume_unique=True, return_indices=True)
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a], ends_b[last_b] = 1, 1
        # a group's tokens of the first kind, then those of the second, then the next group
        parts = np.empty(len(a) + len(b), object)
        parts[np.arange(len(a)) + np.append(0, last_b + 1)[ends_a.cumsum() - ends_a]] = self.text_a[ends_a, a]
        parts[np.arange(len(b)) + (last_a + 1)[ends_b.cumsum() - ends_b]] = self.text_b[ends_b, b]
        stop = np.cumsum(n_a + n_b)
        text = np.repeat(np.arange(len(texts)), n_a)[last_a]
        groups = np.bincount(text, minlength=len(texts))
        digest = ["" if start == end else hashlib.sha256("".join(parts[start:end])[:-1].encode()).hexdigest()
                  for start, end in zip(stop - n_a - n_b, stop)]
        return a[last_a] * PAIR + b[last_b], text, [list(r) for r in zip(n_a.tolist(), n_b.tolist(), groups.tolist(), digest)]


def pair_bitmaps(pair: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of a block's links, the bitmap words of all of them in order, and how many words each has."""
    pairs, which = np.unique(pair, return_inverse=True)
    cell, times = np.unique(which * (1 << 32) + doc, return_counts=True)
    words, owner = [np.zeros(0, WORD)], [np.zeros(0, np.int64)]
    for plane in range(int(times.max(initial=0)).bit_length()):
        set_in = cell[times >> plane & 1 == 1]
        place = set_in >> 6
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        if len(starts):
            found = np.zeros(len(starts), WORD)
            found["plane"], found["at"] = plane, place[starts] & ((1 << 26) - 1)
            found["bits"] = np.bitwise_or.reduceat(np.uint64(1) << (set_in & 63).astype(np.uint64), starts)
            words.append(found)
            owner.append(place[starts] >> 26)
    owner, words = np.concatenate(owner), np.concatenate(words)
    order = np.lexsort((words["at"], owner))
    return pairs, words[order], np.bincount(owner, minlength=len(pairs))


def count_bits(words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and links of each pair: bits of its planes ORed together, and bits of each plane for its worth."""
    owner = np.repeat(np.arange(len(size)), size)
    starts = np.flatnonzero(np.diff(owner * (1 << 32) + words["at"], prepend=-1))
    docs, links = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
    if len(starts):
        np.add.at(docs, owner[starts], np.bitwise_count(np.bitwise_or.reduceat(words["bits"], starts)).astype(np.int64))
        np.add.at(links, owner, np.bitwise_count(words["bits"]).astype(np.int64) << words["plane"])
    return docs, links


def linked_pairs(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents and postings by ``block``: rows have either ``doc`` (counts and digest) or ``pair`` with its bitmap."""
    tokenizers = docs.sparkSession.sparkContext.broadcast({"definition": definition, "model": model})
    key_type = docs.schema[key].dataType
    doc_type = pa.struct([("key", to_arrow_type(key_type)), ("place", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                          ("n_groups", pa.int64()), ("groups_sha256", pa.string())])
    schema = pa.schema([("block", pa.int64()), ("doc", doc_type), ("pair", pa.int64()), ("n_docs", pa.int64()),
                        ("n_links", pa.int64()), ("bitmap", pa.binary())])

    def block_rows(block: int, rows: list, pair: list, doc: list) -> Iterator[pa.RecordBatch]:
        nothing = lambda n, fields: [pa.nulls(n, f.type) for f in fields]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(rows)), pa.array([dict(zip(doc_type.names, r)) for r in rows], doc_type),
             *nothing(len(rows), list(schema)[2:])], schema=schema)
        pairs, words, size = pair_bitmaps(np.concatenate(pair), np.concatenate(doc))
        ends = np.append(0, np.cumsum(size * WORD.itemsize)).astype(np.int32)
        bitmaps = pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(ends), pa.py_buffer(words.tobytes())])
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(pairs), pa.int64()), *nothing(len(pairs), [schema.field("doc")]), pa.array(pairs),
             *map(pa.array, count_bits(words, size)), bitmaps], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = tokenizers.value
        aligner = kept.get("aligner") or kept.setdefault("aligner", Aligner(kept["definition"], kept["model"]))
        block = TaskContext.get().partitionId() << 32
        rows, pair, doc, links = [], [], [], 0
        for batch in batches:
            at = 0
            while at < len(batch):
                texts, chars = [], 0
                while at + len(texts) < len(batch) and len(texts) < SLICE_TEXTS and chars < SLICE_CHARS:
                    texts.append(batch.column(1)[at + len(texts)].as_py())
                    chars += len(texts[-1] or "")
                pairs, where, counts = aligner.align(texts)
                keys = batch.column(0).slice(at, len(texts)).to_pylist()
                pair.append(pairs)
                doc.append(where + len(rows))
                rows += [(k, len(rows) + i, *c) for i, (k, c) in enumerate(zip(keys, counts))]
                links += len(pairs)
                at += len(texts)
                if links >= BLOCK_LINKS:
                    yield from block_rows(block, rows, pair, doc)
                    block, rows, pair, doc, links = block + 1, [], [], [], 0
        if rows:
            yield from block_rows(block, rows, pair, doc)

    doc = f"struct<key: {key_type.simpleString()}, place: long, n_a: long, n_b: long, n_groups: long, groups_sha256: string>"
    found = docs.select(F.col(key), F.col(text)).mapInArrow(
        run, f"block long, doc {doc}, pair long, n_docs long, n_links long, bitmap binary")
    return materialize(found, "token-pairs")


def pair_counts(linked: DataFrame) -> DataFrame:
    """``(a_id, b_id, n_docs, n_links)``: in how many documents, and how often, each pair of ids is linked."""
    return linked.where("pair is not null").groupBy(
        F.shiftright("pair", 32).alias("a_id"), (F.col("pair") % PAIR).alias("b_id")
    ).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))


def return_scores(rows: pa.Table) -> pa.Table:
    """Of one block: give each document the scores of the pairs whose bitmaps hold it."""
    is_doc = rows.column("pair").is_null()
    docs, postings = rows.filter(is_doc), rows.filter(pc.invert(is_doc))
    doc = pa.table(docs.column("doc").combine_chunks().flatten(), names=["key", "place", "n_a", "n_b", "n_groups", "groups_sha256"])
    total = np.zeros((3, len(doc)), np.int64)
    for batch in postings.to_batches(max_chunksize=1 << 14):
        words = np.frombuffer(b"".join(batch.column("bitmap").to_pylist()), WORD)
        owner = np.repeat(np.arange(len(batch)), pc.binary_length(batch.column("bitmap")).to_numpy() // WORD.itemsize)
        count, best = batch.column("count").to_numpy()[owner], batch.column("best").to_numpy(zero_copy_only=False)[owner]
        for at in range(0, len(words), 1 << 18):
            part = words[at : at + (1 << 18)]
            word, bit = np.nonzero(np.unpackbits(part["bits"].copy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            place = part["at"][word].astype(np.int64) * 64 + bit
            times = np.int64(1) << part["plane"][word].astype(np.int64)
            for out, worth in zip(total, (1, best[at + word], count[at + word])):
                np.add.at(out, place, times * worth)
    links, best, count = (pa.array(t[doc.column("place").to_numpy()]) for t in total)
    return pa.table([*(doc.column(c) for c in ("key", "n_a", "n_b", "n_groups")), links, best, count, doc.column("groups_sha256")],
                    names=["key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token counts, groups and link scores of every document under two tokenizers.

    ``definition`` is the text of a byte-level tokenizer file (A), ``model`` the
    bytes of a piece model with byte fallback (B).  Returns ``key``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is linked
    most often among all pairs with that B id, ties included), ``count_sum``
    (over links, how often the pair is linked in all documents) and
    ``groups_sha256`` (of the groups written as ``a1,a2|b1;a3|b2,b3``).

    Texts that are null or empty, or that a tokenizer cannot give back byte for
    byte, have zeros and an empty digest.  Repeated rows count, and are returned,
    each by itself.  An empty table gives no rows.
    """
    linked = linked_pairs(docs, definition, model, key, text)
    counts = materialize(pair_counts(linked), "token-pair-counts")
    highest = counts.groupBy("b_id").agg(F.max("n_links").alias("highest"))  # at most one row for each id of B
    scores = counts.join(highest, "b_id").select(
        (F.col("a_id") * PAIR + F.col("b_id")).alias("pair"), F.col("n_links").alias("count"), (F.col("n_links") == F.col("highest")).alias("best"))
    columns = ["block", "doc", "pair", "bitmap", "count", "best"]
    postings = linked.where("pair is not null").join(scores, "pair").select(columns)
    rows = postings.unionByName(linked.where("pair is null"), allowMissingColumns=True).select(columns)
    out = rows.groupBy("block").applyInArrow(
        return_scores, f"key {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
        "n_best long, count_sum long, groups_sha256 string")
    return out.withColumnRenamed("key", key)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """A byte-level tokenizer file and a piece model from a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece tokenizer over all documents."""
    return align_tokens(read_table(spark, base_dir, "documents"), *read_tokenizers())
