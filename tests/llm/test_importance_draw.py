"""The importance draw and its parallel sort against plain Python, on small rows that include odd ones."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from panelkit.llm.importance_draw import draw_like, rank_by_score

SCHEMA = "doc_id bigint, text string, score string, part string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, short, long, repeated and accented ones; two columns are named like internal ones."""
    rng = np.random.default_rng(5)
    letters = ["ab", "Cd", "é-f", "x1", "q_r", "Ω", "the", "o’f"]
    texts = [" ".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(120)]
    texts += [None, "", " \n", "word", "ab " * 3000, "ab " * 3000, "no break space " * 9, "\x7f{}" * 30]
    rows = [(i, t, "a", None) for i, t in enumerate(texts)]
    return rows + [(7, texts[7], "a", None), (None, texts[8] + " ab" * 30, "a", "b")]


def runs(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(rows, target, percent):
    def counts(texts):
        n = [0] * 10_000
        for t in texts:
            for b in runs(t)[1]:
                n[b] += 1
        return n, sum(n)

    (s, s_all), (t, t_all) = counts([r[1] for r in rows]), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (s_all + 10_000) / ((a + 1) * (t_all + 10_000)))) for a, b in zip(s, t)]
    out, pool = [], []
    for key, text, *_ in rows:
        n, buckets = runs(text)
        weight = sum(gain[b] for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if n >= 20:
            pool.append(out[-1])
    pool.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, r in enumerate(pool[: len(pool) * percent // 100], 1):
        r[4] = rank
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize("percent", [5, 100])
def test_draw_equals_plain_python(spark, rows, percent):
    target = ["the ab the", None, "Ω x1 Ω é"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, target, percent)


def test_empty_tables(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert draw_like(none, none).collect() == []
    got = draw_like(spark.createDataFrame(rows, SCHEMA), none, 50)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, [], 50)


def test_ranks_of_ties_and_copies(spark):
    """A score and key that most rows share are dealt over several parts, and still get one rank each."""
    values = [(3, 1)] * 3000 + [(i % 50, i) for i in range(1000)]
    scored = spark.createDataFrame([(k, s) for s, k in values], "key long, score long").repartition(6)
    got = rank_by_score(scored, parts=7).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 4001))
    assert [(-r.score, r.key) for r in got] == sorted((-s, k) for s, k in values)
