"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The automaton reads tokens and accepts exactly the token sequences that the
merges produce.  It starts with one state in which every symbol may follow
every other.  Each merge ``(u, v)``, in order of rank, is one gadget: after
``u`` the arc ``v`` goes, and wherever ``u`` could be read there is a new arc
``uv`` into the state that ``v`` leads to.  So a token's state is that of its
right part as it was when the token arose.  Copying whole arc tables for each
gadget would take (number of tokens)² cells; gadgets are kept with their rank
instead, and an arc is resolved from them when it is first needed.

A word has one accepted path; the encoder finds it by the tables of arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.wordhash import stretches
from panelkit.sources.tables import read_table

#: Words whose encoding a worker remembers; beyond this it starts afresh.  Of chunks between spaces, states and
#: arcs, which are soon worked out again, it remembers fewer.
WORDS, OTHERS = 200_000, 60_000
#: Bytes of text that are encoded, decoded and passed on at once.
ENCODED_BYTES = 1 << 19
#: Stands for the mark of a word's last symbol while encoding.
END = "\ue000"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Remembered(dict):
    """Results of a function by argument, forgotten all at once when there are too many."""

    def __init__(self, of: Callable, most: int):
        self.of = of
        self.most = most

    def __missing__(self, key: str | tuple[str, str]):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.of(key)
        return value


class TokenAutomaton:
    """Automaton for a lower-casing tokenizer file whose words end in a marked symbol."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        inner = {t: t.removesuffix(suffix) + END if t.endswith(suffix) else t for t in model["vocab"]}
        self.ids = {inner[t]: i for t, i in model["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*model["vocab"].items(), *self.added.items()]}
        self.split_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pieces.replace(r"\s", r"\p{White_Space}"))
        self.letters = dict(enumerate(byte_letters()))
        self.gadgets: dict[tuple[str, str], int] = {}
        self.born: dict[str, tuple[int, str, str]] = {}
        self.arcs = Remembered(lambda arc: self._readable(*arc), 2 * OTHERS)
        for rank, (u, v) in enumerate(model["merges"]):
            u, v = inner[u], inner[v]
            if self._readable(u, v):  # else an earlier merge always takes u or v away
                self.born.setdefault(u + v, (rank, u, v))
            self.gadgets[u, v] = rank
        symbols = self.letters.values()
        tokens = {*self.born, *symbols, *(c + END for c in symbols)}
        self.longest = max(map(len, tokens))
        #: For each ending of a token, the longest token it ends with; for each token, the next shorter one.
        self.tails: dict[str, str] = {}
        for t in sorted(tokens, key=len):
            for k in range(1, len(t) + 1):
                if (tail := t[-k:]) not in self.tails:
                    self.tails[tail] = tail if tail in tokens else self.tails.get(tail[1:], "")
        self.shorter = {t: self.tails.get(t[1:], "") for t in tokens}
        self.states = Remembered(self._state, OTHERS)
        self.words = Remembered(self.word_ids, WORDS)
        self.chunks = Remembered(self.chunk_ids, OTHERS)

    def forget(self) -> None:
        """Free what was remembered of the texts so far."""
        for known in (self.arcs, self.states, self.words, self.chunks):
            known.clear()

    def _readable(self, u: str, v: str) -> bool:
        """Whether the arc ``v`` is left in the state after ``u``: undo merges, latest first, and look for a gadget between the parts."""
        bound = len(self.gadgets) + 1
        while True:
            if self.gadgets.get((u, v), bound) < bound:
                return False
            (at_u, _, right), (at_v, left, _) = self.born.get(u, (-1, "", "")), self.born.get(v, (-1, "", ""))
            if at_u < 0 and at_v < 0:
                return True
            if at_u > at_v:
                u, bound = right, min(bound, at_u)
            else:  # of two equal merges the left one comes first
                v, bound = left, min(bound, at_v + 1)

    def _last_token(self, text: str, before: Callable[[int], str | None]) -> str | None:
        """Last arc of the accepted path over ``text``, None if there is none; ``before(k)``: the same without the last k symbols."""
        tails, token, k = self.tails, "", 1
        while k <= len(text) and (longer := tails.get(text[-k:])) is not None:
            token, k = longer, k + 1
        while token:
            last = before(len(token))
            if last == "" or last is not None and self.arcs[last, token]:
                return token
            token = self.shorter[token]
        return None

    def _state(self, text: str) -> str | None:
        return self._last_token(text, lambda k: self.states[text[:-k]] if k < len(text) else "")

    def word_ids(self, word: str) -> bytes:
        """Ids along the one accepted path over ``word``."""
        text = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
        text += END
        if len(text) <= 100:  # words share beginnings, so the states after those are kept, but not that after the whole word
            last = lambda i: self.states[text[:i]] if i < len(text) else self._state(text)
        else:
            table: list[str | None] = [""]
            for i in range(1, len(text) + 1):
                table.append(self._last_token(text[max(0, i - self.longest) : i], lambda k: table[i - k]))
            last = table.__getitem__
        path, i = array("i"), len(text)
        while i:
            token = last(i)
            path.append(self.ids[token])
            i -= len(token)
        path.reverse()
        return path.tobytes()

    def chunk_ids(self, chunk: str) -> bytes:
        """Ids, four bytes each, of a text without spaces or added tokens."""
        # lower case letter by letter: no final sigma
        words = self.pieces.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; strings of added tokens in it become those tokens."""
        out, at = [], 0
        added = [m.span() for m in self.split_added.finditer(text)] if self.added else []
        for start, stop in [*added, (len(text), len(text))]:
            out += map(self.chunks.__getitem__, text[at:start].split(" "))  # a space always parts words
            if start < stop:
                out.append(np.int32(self.added[text[start:stop]]).tobytes())
            at = stop
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Arc labels of the ids, joined by spaces; unknown ids are left out."""
        labels = self.labels
        return " ".join([labels[i] for i in ids.tolist() if i in labels])


def encode_texts(texts: Column, tokenizer: Broadcast) -> Column:
    """Struct column ``(ids array<int>, decoded string)`` of the whole texts; null counts as empty.

    ``tokenizer`` is a broadcast ``{"definition": ...}``.  A Python worker keeps a broadcast
    value from task to task: it adds the automaton to it, but not the words it has met, which take more memory.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept = tokenizer.value
        automaton = kept.get("automaton") or kept.setdefault("automaton", TokenAutomaton(kept["definition"]))
        kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])
        for part in stretches(batches, ENCODED_BYTES):
            ids = [automaton.encode(t or "") for t in part.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))),
                 pa.array(map(automaton.decode, ids), pa.string())], fields=list(kind))
        automaton.forget()  # the next task may go to another worker, while this one waits
        pa.default_memory_pool().release_unused()

    return run(texts)


def encode_documents(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (the encoding of ``text``) and ``decoded`` (the labels those ids stand for).

    Null and empty texts get no ids and an empty string.  Input columns of
    these two names are replaced; every row, repeated ones too, gives one row.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    out = docs.withColumn("token_ids", encode_texts(F.col(text), tokenizer))
    return out.withColumns({"decoded": F.col("token_ids.decoded"), "token_ids": F.col("token_ids.ids")})


def read_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = encode_documents(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_definition())
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
