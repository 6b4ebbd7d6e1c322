"""Prepare the documents for training: choose, clean, deduplicate, mix and encode them.

Each stage takes (spark, docs, base_dir), where ``docs`` has the columns of the
documents table, and returns a DataFrame; all but the last return those columns.
Stages with Python functions set the session to hand texts to them in small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, line_templates, mixing, quality, similar_texts
from panelkit.session import hand_over_texts_in_small_batches, materialize
from panelkit.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled as good."""
    hand_over_texts_in_small_batches(spark)
    return quality.resample(docs, quality.good_documents(spark, base_dir)).where("kept").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts."""
    cleaned = line_templates.drop_recurring_lines(docs).withColumn("row", F.col("row").withField("text", F.col("text")))
    return cleaned.withColumn("row", F.when(F.col("dropped") > 0, F.col("row").withField(
        "n_chars", F.char_length("text").cast("long"))).otherwise(F.col("row"))).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree to four fifths."""
    hand_over_texts_in_small_batches(spark)
    later = similar_texts.group_similar(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(later, "doc_id", "leftanti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring sources to their target weights, in the order of the mix; small sources come more than once."""
    parts = max(docs.rdd.getNumPartitions(), 1)
    return mixing.mix_sources(docs).repartitionByRange(parts, "slot").sortWithinPartitions("slot").select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    hand_over_texts_in_small_batches(spark)
    return bpe.encode_documents(docs, bpe.read_definition()).select("doc_id", "source", "token_ids", "decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing to target weights", mix_to_weights),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
