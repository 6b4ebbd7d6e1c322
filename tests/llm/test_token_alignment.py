"""The alignment of two tokenizers against a plain Python version, on made-up texts that include odd ones."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelkit.llm import token_alignment
from panelkit.llm.bpe import byte_letters

SCHEMA = "doc_id bigint, text string, block string, pair string"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    letters = ["the", "Einwohner", "été", "12,5", "don't", "\n", "  ", "мэр", "🙂", "x_y", "<s>", "quickly"]
    texts = [" ".join(rng.choice(letters, rng.integers(1, 80))) for _ in range(60)]
    texts += [None, "", " ", " leading", "a ▁ piece mark", "tab\there\r\n", "<|endoftext|> </s> <0x41> <unk>", "\x00\x85　  .", "é ﬁ ²",
              "w" * 20_000, "the end " * 9000, "the", "the"]
    return [(i, t, "x", None) for i, t in enumerate(texts)] + [(None, "the end", "x", "y"), (3, texts[3], "x", None)]


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: b for b, c in enumerate(byte_letters())}

    def tokens(text):
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])

    docs, links, held = [], Counter(), Counter()
    for key, text, *_ in rows:
        a, b = tokens(text) if text else ([], [])
        groups, pairs, i, j = [], [], 0, 0
        while i < len(a):
            one, two = [a[i]], [b[j]]
            i, j = i + 1, j + 1
            while (x := sum(len(t) for _, t in one)) != (y := sum(len(t) for _, t in two)):
                if x < y:
                    one.append(a[i])
                    i += 1
                else:
                    two.append(b[j])
                    j += 1
            groups.append(",".join(str(t) for t, _ in one) + "|" + ",".join(str(t) for t, _ in two))
            pairs.append((one[-1][0], two[-1][0]))
        links.update(pairs)
        held.update(set(pairs))
        docs.append((key, len(a), len(b), groups, pairs))
    top = Counter()
    for (_, b), n in links.items():
        top[b] = max(top[b], n)
    out = [(key, a, b, len(g), len(p), sum(links[x] == top[x[1]] for x in p), sum(links[x] for x in p),
            hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for key, a, b, g, p in docs]
    return sorted(out, key=str), {(a, b, held[a, b], n) for (a, b), n in links.items()}


@pytest.mark.parametrize("block", [1 << 20, 500])
def test_alignment_equals_plain_python(spark, rows, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", block)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want, pairs = expected(rows)
    got = token_alignment.align_tokens(docs, *token_alignment.read_tokenizers()).collect()
    assert sorted(map(tuple, got), key=str) == want
    linked = token_alignment.linked_pairs(docs, *token_alignment.read_tokenizers())
    assert set(map(tuple, token_alignment.pair_counts(linked).collect())) == pairs


def test_empty_table(spark):
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *token_alignment.read_tokenizers()).collect() == []


def test_bits_of_all_planes_count():
    pairs, words, size = token_alignment.pair_bitmaps(np.array([5, 5, 5, 9, 5, 9]), np.array([0, 0, 0, 70, 64, 0]))
    docs, links = token_alignment.count_bits(words, size)
    assert pairs.tolist() == [5, 9] and docs.tolist() == [2, 2] and links.tolist() == [4, 2]
