"""Merkle fingerprints of texts, and how alike two fingerprints are.

The leaves are passages, cut at sentence ends, line breaks and, after 24
characters, at a word that ends in a vowel.  Consecutive passages form sections
that also end where the content says so: soon after an edit, boundaries are those
of the unedited text again.  The root covers all of it:
equal roots mean equal texts, and the sections and passages that two trees do
not share show where the texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

PASSAGE = r"[^.!?\n]{24,96}?[aeiou] |[^.!?\n]{1,96}[.!?\n\s]*|[.!?\n]+"
#: Up to 16 passages; a passage whose label ends in 0 closes its section.
SECTION = r"(?:.{7}[^0]){0,15}.{8}"
#: Rows that one window holds, and the most windows a table is dealt to.
WINDOW_ROWS, WINDOWS = 3_000, 100_000


def fingerprint(text: Column) -> Column:
    """``root:section.section...``, each section being the 8-digit labels of its passages.

    Null counts as an empty text, whose fingerprint has a root and no section.
    """
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0)),
                         lambda p: F.lower(F.lpad(F.hex(F.xxhash64(p)), 16, "0")))
    return F.aggregate(
        F.array(hashes), F.lit(""),
        lambda _, h: F.concat(
            F.substring(F.sha2(F.array_join(h, ""), 256), 1, 32), F.lit(":"),
            F.array_join(F.regexp_extract_all(
                F.array_join(F.transform(h, lambda x: F.substring(x, 1, 8)), ""), F.lit(SECTION), F.lit(0)), ".")),
    )


def sections(mark: Column) -> Column:
    """The sections of a fingerprint; those that another lacks hold the edits."""
    return F.filter(F.split(F.substring_index(mark, ":", -1), r"\."), lambda s: s != "")


def likeness(a: Column, b: Column) -> Column:
    """Share of passages that two fingerprints have in common, 0 to 1; 1 for equal roots."""
    passages = lambda m: F.array_distinct(F.regexp_extract_all(
        F.regexp_replace(F.substring_index(m, ":", -1), r"\.", ""), F.lit(".{8}"), F.lit(0)))
    own, other = passages(a), passages(b)
    shared = 2.0 * F.size(F.array_intersect(own, other)) / F.greatest(F.size(own) + F.size(other), F.lit(1))
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), F.lit(1.0)).otherwise(shared)


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row that follows by ``key``; the last row is followed by the first.

    Rows are dealt to windows by ranges of the key.  The first row of each range
    also goes to the range before it, so one shuffle brings all neighbours together.
    Null keys come first; rows with equal keys are ordered by the given columns.
    """
    place = F.coalesce(F.col(key), F.lit(-(2**63)))
    n = df.count()
    parts = min(max(n // WINDOW_ROWS, 1), WINDOWS)
    cuts = df.agg(F.min(place), F.percentile_approx(place, [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()
    starts = sorted({cuts[0], *cuts[1]}) if n else [0]
    at = F.expr(f"cast(split('{','.join(map(str, starts))}', ',') as array<bigint>)")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])
    # binary search: how many starts are at most the key
    found = F.aggregate(steps, F.lit(0), lambda i, s: F.when(F.get(at, i + s - 1) <= F.col("_place"), i + s).otherwise(i))
    rows = df.withColumn("_place", place).withColumn("_range", found - 1)
    before = (F.col("_range") + len(starts) - 1) % len(starts)
    dealt = rows.withColumn("_to", F.explode(F.when(
        F.get(at, F.col("_range")) == F.col("_place"),
        F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")),
                F.struct(before.alias("range"), F.lit(True).alias("guest"))),
    ).otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))))))
    order = Window.partitionBy("_to.range").orderBy("_to.guest", "_place", *columns)
    return (
        dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_to.guest")).drop("_place", "_range", "_to")
    )


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document, and its text after the last quarter gave way to the start of the next document.

    ``near_edited`` and ``near_next`` compare the fingerprint with those of the edited text and of the next document.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    moved = F.floor(n / 4).cast("int")
    return (
        with_next(docs.withColumn("fingerprint", fingerprint(F.col("text"))), "doc_id", ["text", "fingerprint"])
        .select("doc_id", n.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                F.concat(F.substring("text", F.lit(1), n - moved), F.substring("next_text", F.lit(1), moved)).alias("edited"))
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
    )
