"""Functions over texts pass their results on in parts, however many texts Spark puts into a batch."""

import json
from types import SimpleNamespace

import pyarrow as pa
import pytest

from panelkit.llm import bpe, passages
from panelkit.llm.wordhash import stretches

DEFINITION = json.dumps({
    "model": {"end_of_word_suffix": "</w>", "merges": [], "vocab": {
        t: i for i, t in enumerate([*bpe.byte_letters(), *(c + "</w>" for c in bpe.byte_letters())])}},
    "added_tokens": [], "pre_tokenizer": {"pretokenizers": [{"pattern": {"Regex": r"[^\s]+"}}]}})
JOBS = {
    "encoding": lambda: bpe.encode_texts(None, SimpleNamespace(value={"definition": DEFINITION})),
    "passages": lambda: passages.paragraph_marks(None, 2),
}


@pytest.mark.parametrize("name", JOBS)
def test_a_large_batch_gives_several_results(monkeypatch, name):
    made = []
    monkeypatch.setattr("pyspark.sql.functions.arrow_udf", lambda kind: lambda run: made.append(run) or (lambda *columns: None))
    JOBS[name]()
    texts = [None, "", *(" ".join(f"w{(i * k) % 97}" for k in range(500)) for i in range(3000))]
    whole = list(made[0](iter([pa.array(texts)])))
    assert len(whole) > 1 and max(map(len, whole)) < 2000
    one_by_one = [made[0](iter([pa.array([t], pa.string())])) for t in texts[:50]]
    assert pa.concat_arrays(whole)[:50].to_pylist() == [row for part in one_by_one for a in part for row in a.to_pylist()]
    assert sum(map(len, whole)) == len(texts)


def test_stretches_keep_rows_together():
    texts, places = pa.array(["abc", None, "", "abcdefgh", "a"]), pa.array([1, 2, 3, 4, 5])
    parts = list(stretches([(texts, places)], size=4))
    assert len(parts) > 1
    assert [row for t, p in parts for row in zip(t.to_pylist(), p.to_pylist())] == list(zip(texts.to_pylist(), places.to_pylist()))
    assert [len(part) for part in stretches([pa.array([], pa.string())])] == [0]
