"""Stages of the pipeline on small made-up rows."""

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import bpe
from panelkit.session import BATCH_CONF, USUAL_BATCH


def test_last_stage_encodes_and_decodes(spark):
    docs = spark.createDataFrame([(1, "One two, THREE", "s"), (2, None, "s"), (3, "", "s")], "doc_id bigint, text string, source string")
    got = corpus_pipeline.encode_texts(spark, docs, "")
    known = bpe.TokenAutomaton(bpe.read_definition())
    assert got.count() == docs.count()
    assert any(r.decoded for r in got.collect())
    assert all(r.decoded == known.decode(np.array(r.token_ids, int)) for r in got.collect())


def test_workers_get_long_texts_a_few_at_a_time(spark):
    @F.arrow_udf("int")
    def rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([len(batch)] * len(batch), pa.int32())

    docs = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 1000).alias("text"), F.lit("s").alias("source"))
    spark.conf.set(BATCH_CONF, USUAL_BATCH)
    try:
        corpus_pipeline.encode_texts(spark, docs, "")
        assert docs.agg(F.max(rows("text"))).first()[0] < 2000
    finally:
        spark.conf.set(BATCH_CONF, USUAL_BATCH)


def test_the_encoder_forgets_arcs_too(monkeypatch):
    monkeypatch.setattr(bpe, "OTHERS", 50)
    known = bpe.TokenAutomaton(bpe.read_definition())
    text = " ".join(f"{a}{b}ing" for a in ("read", "walk", "sort", "count", "build") for b in ("er", "able", "less", "ful", "ish", "ment"))
    assert "".join(known.decode(known.encode(text)).replace("</w>", "").split()) == text.replace(" ", "")
    assert len(known.arcs) <= 100


def test_a_worker_keeps_no_words_after_a_task(monkeypatch):
    made = []
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda kind: lambda run: made.append(run) or (lambda *columns: None))
    kept = {"definition": bpe.read_definition()}
    bpe.encode_texts(None, SimpleNamespace(value=kept))
    assert [len(part) for part in made[0](iter([pa.array(["some words", None])]))] == [2]
    known = kept["automaton"]
    assert not (known.words or known.chunks or known.states or known.arcs)
