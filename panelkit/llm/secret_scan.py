"""Find secrets in texts: fixed patterns, and values that would take many guesses.

A value that stands where a credential is given (``password: ...``, ``pwd is ...``)
is cut into dictionary words, dates, repeats, keyboard walks and stretches found
by brute force, so that the number of guesses is smallest.  Values above a
threshold are reported; ``password: see the manual`` is not.  Beside the usual
parts of passwords, the dictionary has the words that most texts of the corpus use.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "guess")

#: A credential's name, what links it to its value, and the value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|credentials?)\b["']?"""
    r"""\s{0,4}(?:=>|:=|=|:|\bis\b)\s{0,4}["'`]?([^\s"'`<>]{6,})""", re.I | re.A)
CUES = ("pass", "pwd", "secret", "token", "key", "credential")

#: Common parts of passwords and placeholders, most common first.
WORDS = (
    "password admin welcome login master secret dragon monkey letmein qwerty football baseball sunshine princess "
    "shadow super user guest test demo example sample changeme default root server system public private local "
    "your token value string null none true false here this that with from have will what when the and for you "
    "are not please enter insert placeholder redacted hidden removed manual below above summer winter spring autumn "
    "monday tuesday wednesday thursday friday saturday sunday january february march april june july august "
    "september october november december love hello world house money computer internet company office secure "
    "pass word key my is of to in on it at be or as by we no an do if me"
).split()
#: Words of the corpus that join the dictionary, and their length: a longer list would hold rare words, which few would try.
COMMON_WORDS, WORD_LETTERS = 50_000, (3, 20)
KEY_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?[01]\d(?:[-/.]?[0-3]\d)?)?|[0-3]?\d[-/.][01]?\d[-/.](?:19|20)?\d\d")
LEET = str.maketrans("@4301!$57", "aaeoiisst")


class GuessCost:
    """Base-10 logarithm of the guesses that find a value, by the cheapest way to cut it into known patterns."""

    def __init__(self, words: tuple[str, ...] | list[str] = tuple(WORDS)):
        self.rank = {w: i + 1 for i, w in reversed(list(enumerate(words)))}
        self.longest = max(map(len, self.rank), default=0)
        self.steps = {(a, b) for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}

    def __call__(self, value: str) -> float:
        n, low = len(value), value.lower() if len(value.lower()) == len(value) else value
        plain = low.translate(LEET)
        kinds = sum(size for test, size in ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10)) if any(map(test, value)))
        letter = math.log10(max(kinds + 33 * any(not c.isalnum() for c in value), 10))
        dates: dict[int, list[int]] = {}
        for i in range(n):
            if value[i].isdigit() and (m := DATE.match(value, i)):
                dates.setdefault(m.end(), []).append(i)
        cost, run, walk = [0.0], 0, 0
        for i in range(1, n + 1):
            best = cost[i - 1] + letter
            for j in range(max(0, i - self.longest), i):
                rank = self.rank.get(low[j:i]) or 10 * self.rank.get(plain[j:i], 0)
                if rank:
                    upper = 0.3 * (value[j:i] != low[j:i])
                    best = min(best, cost[j] + math.log10(rank + 1) + upper)
            for j in dates.get(i, ()):
                best = min(best, cost[j] + 4.5)
            run = run + 1 if i > 1 and low[i - 1] == low[i - 2] else 1
            if run >= 3:
                best = min(best, cost[i - run] + letter + math.log10(run))
            walk = walk + 1 if i > 1 and (low[i - 2], low[i - 1]) in self.steps else 1
            if walk >= 3:
                best = min(best, cost[i - walk] + 1.7 + math.log10(walk))
            cost.append(best)
        return cost[n]


def secret_spans(text: str, cost: GuessCost, least: float) -> list[tuple[str, int, int, float | None]]:
    """``(kind, start, end, log10 of guesses)`` in order of start; the end is exclusive, both in code points."""
    found = []
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    low = text.lower()
    if any(cue in low for cue in CUES):
        # matches that are too short are dropped afterwards: what they cover is not searched again
        found += [("assign", *m.span(), cost(m[2])) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            if len(value) >= 6 and (guesses := cost(value)) >= least:
                found.append(("guess", m.start(1), m.start(1) + len(value), guesses))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = "array<struct<kind: string, start: int, end: int, log10_guesses: double>>"


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The COMMON_WORDS words that most texts have, most common first; only words of more than one text."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{%d,%d}+" % WORD_LETTERS), F.lit(0)))
    counted = docs.select(F.explode(found).alias("word")).groupBy("word").count().where("count > 1")
    return [r.word for r in counted.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).collect()]


def find_secrets(text: Column, least_log10_guesses: float = 8.0, words: list[str] | None = None) -> Column:
    """Array of the secrets in each whole text; empty for null and empty texts.

    ``words`` are words that texts use anyway, most common first.

    ``assign``, ``access`` and ``hex`` come from patterns, ``guess`` from the cost of a credential's value.
    """

    dictionary = list(dict.fromkeys([*WORDS, *(words or [])]))

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost = GuessCost(dictionary)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("log10_guesses", pa.float64())]))
        for batch in batches:
            yield pa.array([[dict(zip(("kind", "start", "end", "log10_guesses"), s))
                             for s in secret_spans(t.as_py() or "", cost, least_log10_guesses)] for t in batch], kind)

    return scan(text)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    table = read_table(spark, base_dir, "documents")
    docs = table.select("doc_id", find_secrets(F.col("text"), words=common_words(table)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return docs.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"), count("guess").alias("n_guess"),
    )
