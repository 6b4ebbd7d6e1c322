"""Drop lines that recur across documents, also where they differ in variable fields.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their leading words, numbers and dates counting as ``<*>``.  Within a leaf, a
word that many documents have at the same place is constant and any other is a
variable field.  Lines with equal constants share a template.  A template that
recurs in unrelated documents is boilerplate, and its lines are dropped.

Copies of one document are not unrelated.  Near copies are grouped by MinHashes
of their neighbouring long words, and each group counts as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.session import checked_broadcast, materialize
from panelkit.sources.tables import read_table

#: Leading words that a leaf's lines share.
DEPTH = 3
#: Unrelated documents that a template recurs in, at least.
DOCUMENTS = 10
#: Share of constant words among those that are no numbers or dates, at least.  The leading words of a leaf are
#: always constant; without this share, all sentences with a common opening would be one template.
CONSTANT = 0.75
#: Words from this length on tell documents apart.
LONG_WORD = 6
#: MinHashes of a document, and how many of them make a band.  Two near copies of a text, each with
#: its own edits, agree in a band and in a third of all.
BANDS, ROWS = 18, 2
#: Texts that are looked up by broadcast, at most.
HOLDERS = 1_000_000
#: Smallest hashes of a document that stand for all of them: those of near copies agree as much as the whole sets.
SKETCH = 32


def line_form(line: Column) -> Column:
    """A line with ``<*>`` in place of each word with a digit, and of a word between two of them; words stand between spaces."""
    fields = F.regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<*>")
    return F.when(line.rlike("[0-9]"), F.regexp_replace(fields, r"(?<=<\*>) [^ ]+ (?=<\*>)", " <*> ")).otherwise(line)


def line_leaf(form: Column) -> Column:
    """The leaf of the tree: a hash of the number of spaces and the leading words.  No line is split for it."""
    spaces = F.octet_length(form) - F.octet_length(F.replace(form, F.lit(" "), F.lit("")))
    return F.xxhash64(spaces, F.substring_index(form, " ", DEPTH))


def line_marks(text: Column) -> Column:
    """For each line: ``leaf`` of the tree, and ``body``, a hash of its form."""
    return F.transform(F.transform(F.split(text, "\n"), line_form), lambda form: F.struct(
        line_leaf(form).alias("leaf"), F.xxhash64(form).alias("body")))


def near_copies(texts: DataFrame) -> DataFrame:
    """``(doc, origin)`` of the texts that have near copies, which share an origin; ``texts`` has doc, text."""
    long_words = texts.select("doc", "text", F.filter(F.split("text", " "), lambda w: F.length(w) >= LONG_WORD).alias("w"))
    pairs = F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    hashed = long_words.select("doc", F.when(F.size("w") > 0, pairs).otherwise(F.array(F.xxhash64("text"))).alias("h"))
    hashed = hashed.select("doc", F.slice(F.sort_array("h"), 1, SKETCH).alias("h")).dropDuplicates(["doc"])
    # behind the aggregate, hashes are not worked out again for each seed;
    # the hash nearest to a seed is as good as the smallest one of a new hash function
    seeds = F.transform(F.sequence(F.lit(1), F.lit(BANDS * ROWS)), lambda i: F.xxhash64(i))
    least = F.transform(seeds, lambda seed: F.array_min(F.transform("h", lambda h: h.bitwiseXOR(seed))))
    marks = materialize(hashed.select("doc", least.alias("marks")), "text-marks")
    bands = marks.select("doc", F.explode(F.array(*(
        F.xxhash64(F.lit(b), *(F.get("marks", F.lit(b * ROWS + i)) for i in range(ROWS))) for b in range(BANDS)))).alias("band"))
    first = bands.groupBy("band").agg(F.min("doc").alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    met = bands.join(first, "band").where("doc <> b").select(F.col("doc").alias("a"), "b").distinct()
    equal = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
    links = (
        met.join(marks.select(F.col("doc").alias("a"), F.col("marks").alias("x")), "a")
        .join(marks.select(F.col("doc").alias("b"), F.col("marks").alias("y")), "b").where(3 * equal >= BANDS * ROWS).select("a", "b")
    )
    return connected_components(links).select(F.col("id").alias("doc"), F.col("component").alias("origin"))


def _recurring(seen: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` in enough unrelated texts; ``seen`` has by, origin."""
    return seen.select(by, "origin").distinct().groupBy(by).agg(F.count("*").alias("n")).where(F.col("n") >= DOCUMENTS).select(by)


def recurring_bodies(docs: DataFrame, lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``body`` of every line whose template recurs; ``lines`` has doc, leaf, body, origin of each line in the recurring ``leaves``."""
    # the words of each different line, from one of the texts that have it; if these are too many to broadcast, from all texts
    holders = materialize(lines.groupBy("leaf", "body").agg(F.min("doc").alias("doc")).select("doc").distinct(), "holders")
    if holders.count() <= HOLDERS:
        docs = docs.join(F.broadcast(holders), "doc", "leftsemi")
    different = materialize(
        docs.select(F.explode(F.transform(F.split("text", "\n"), line_form)).alias("form"))
        .select("form", line_leaf(F.col("form")).alias("leaf"), F.xxhash64("form").alias("body"))
        .join(leaves, "leaf")
        .groupBy("leaf", "body").agg(F.split(F.first("form"), " ").alias("w")), "lines")
    seen = lines.select("leaf", "body", "origin").distinct().join(different.select("leaf", "body", "w"), ["leaf", "body"])
    place = ["leaf", "place", "word"]
    constant = (
        seen.select("leaf", "origin", F.posexplode("w").alias("place", "word")).distinct()
        .groupBy(*place).agg(F.count("*").alias("origins")).where(F.col("origins") >= DOCUMENTS)
    )
    word = F.when(F.col("origins").isNotNull(), F.col("word")).otherwise("<*>")
    templates = (
        different.select("leaf", "body", F.posexplode("w").alias("place", "word")).join(constant, place, "left")
        .groupBy("leaf", "body").agg(F.bit_xor(F.xxhash64("leaf", "place", word)).alias("template"),
                                     F.count_if(word != "<*>").alias("constant"),
                                     F.count_if(F.col("word") != "<*>").alias("words"), F.max(word.rlike(r"\p{L}")).alias("letters"))
        .where(F.col("letters") & (F.col("constant") >= CONSTANT * F.col("words"))).select("leaf", "body", "template")
    )
    known = materialize(lines.join(templates, ["leaf", "body"]).select("template", "body", "origin"), "templates")
    return known.join(_recurring(known, "template"), "template").select("body").distinct()


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (the whole input row), ``text`` without recurring lines, and ``dropped`` (how many went).

    Lines without a recurring word that has a letter stay, such as empty ones,
    rules and bare numbers.  A text of which nothing is left becomes empty; null
    stays null, and other texts are unchanged.  Repeated rows count as one
    document and are treated alike.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.xxhash64(text).alias("doc"))
    texts = rows.where("text is not null").select("doc", "text")
    # beside an explode, expressions are worked out once for each line: those of the text come first
    marked = texts.select("doc", line_marks(F.col("text")).alias("lines")).select("doc", F.explode("lines").alias("line"))
    lines = materialize(
        marked.select("doc", "line.leaf", "line.body").distinct().join(checked_broadcast(materialize(near_copies(texts), "origins")), "doc", "left")
        .withColumn("origin", F.coalesce("origin", "doc")), "line-marks")
    # boilerplate stands in recurring leaves only, often a small part of all lines
    leaves = checked_broadcast(materialize(_recurring(lines, "leaf"), "leaves"))
    lines = materialize(lines.join(leaves, "leaf"), "leaf-lines")
    drops = (
        lines.select("doc", "body").join(recurring_bodies(texts, lines, leaves), "body")
        .groupBy("doc").agg(F.collect_set("body").alias("bodies"))
    )
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("bodies", F.xxhash64(line_form(line))))
    n = lambda t: F.size(F.split(t, "\n"))
    # copies of a text meet its one row of drops, which a skewed join can repeat
    return rows.join(drops, "doc", "left").select(
        "row", F.when(F.col("bodies").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col("bodies").isNull(), 0).otherwise(n("text") - F.size(left)).alias("dropped"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that recur across documents, and how many went."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("row.doc_id", "text", "dropped")
