"""64-bit hashes of the words of a batch of texts, computed with NumPy over the UTF-8 bytes.

Words are maximal runs of bytes other than space and 0x09-0x0D; A-Z count as
a-z.  No Python string is made, so a pass over text costs a few ns a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at once; temporary arrays take about 30 times as much memory.
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_S30, _S27, _S31 = np.uint64(30), np.uint64(27), np.uint64(31)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value (a bijection)."""
    h = (h ^ (h >> _S30)) * _MIX1
    h = (h ^ (h >> _S27)) * _MIX2
    return h ^ (h >> _S31)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, one text after the other, and where each text starts; null counts as empty."""
    a = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(a.buffers()[1], np.int64)[a.offset : a.offset + len(a) + 1]
    data = np.frombuffer(a.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def stretches(batches: Iterator[pa.Array | tuple[pa.Array, ...]], size: int = CHUNK_BYTES) -> Iterator[pa.Array | tuple[pa.Array, ...]]:
    """The batches in order, cut between texts into parts of about ``size`` bytes; of several columns, the first has the texts.

    What is worked out from a part is passed on before the next one is begun, so a
    task's memory does not depend on how many texts Spark puts into a batch.
    """
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        ends = np.cumsum(pc.binary_length(columns[0]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(ends)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = tuple(column.slice(a, b - a) for column in columns)
            yield part if isinstance(batch, tuple) else part[0]


def _tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256, dtype=np.uint64)
    code[65:91] += np.uint64(32)
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    return code + np.uint64(1), space


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word (one more entry at the end)."""
    code, space = _tables()
    found, starts_at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        if end < len(data):  # cut after white space or between texts, else after the word that fills the chunk
            gaps = np.flatnonzero(space[data[at:end]])
            cut = offsets[np.searchsorted(offsets, end, "right") - 1]
            end = max(cut, at + gaps[-1] + 1 if len(gaps) else at)
            while end == at:
                ahead = np.flatnonzero(space[data[at : at + 8 * CHUNK_BYTES]])
                after = int(offsets[np.searchsorted(offsets, at, "right")])
                end = min(after, at + int(ahead[0]) + 1 if len(ahead) else after)
        part = data[at:end]
        gap = space[part]
        first = ~gap
        first[1:] &= gap[:-1]
        cuts = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[cuts] |= ~gap[cuts]
        starts = np.flatnonzero(first)
        if len(starts):
            # the k-th byte of a word weighs BASE**k; white space weighs nothing
            where = np.arange(len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part)))) if starts[0] == 0 else \
                np.concatenate([np.zeros(starts[0], np.int64),
                                np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))])
            power = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(int(where.max()), _BASE)]))
            weighed = code[part] * power[where]
            weighed[gap] = 0
            found.append(mix(np.add.reduceat(weighed, starts)))
            starts_at.append(starts + at)
        at = end
    return np.concatenate(found), np.searchsorted(np.concatenate(starts_at), offsets)


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; of the whole sequence if it is shorter; nothing for no words."""
    if not len(words):
        return words
    n = min(n, len(words))
    h = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        h = mix(h * _BASE + words[k : len(words) - n + 1 + k])
    return h


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``n``-word shingles."""
    data, offsets = utf8(column)
    words, first = word_hashes(data, offsets)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(ngrams(words[a:b], n))
