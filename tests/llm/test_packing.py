"""Packed sequences hold every token once, lie full and keep neighbours together."""

import os
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm.packing import WordIds, hilbert_keys, pack_documents

SCHEMA = "doc_id long, text string, length long, part string, ids int"


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_touching_cells(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_every_token_is_packed_once(spark):
    random = np.random.default_rng(7)
    texts = {i: " ".join(f"word{n} and" for n in random.integers(0, 300, random.integers(1, 400))) for i in range(150)}
    # Odd rows: empty, white space of all kinds, special tokens, composed letters, a very long text.
    texts |= {200: None, 201: "", 202: " \t\n", 203: "a\x1cb\x1d c d　e\u0085f", 204: "x <|endoftext|> Y", 205: "é ́a   ᾿", 206: "The cat's 12 hats. " * 90_000}
    texts |= {300 + i: texts[0] for i in range(100)}
    rows = [(i, t, 9, "x", None) for i, t in texts.items()] + [(0, texts[0], 9, "x", None), (0, "other", 9, "x", None)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    wanted = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    for i in set(texts) - {0}:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist() == wanted[i]
        assert [p.start for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert {p.doc_tokens for p in own} == {len(wanted[i])}
    sequences: dict[int, list] = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted(sequences) == list(range(len(sequences)))
    short = []
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        short += [n for n in [sum(n for _, n in own)] if n != 2048]
    assert all(n & (n - 1) == 0 for n in short) and len(short) == len(set(short)) <= 11


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_neighbours_are_alike(spark):
    topics = {n: [f"{c}{n}" for c in "abcdefgh"] for n in range(8)}
    random = np.random.default_rng(2)
    rows = [(i, " ".join(random.choice(topics[i % 8], 200)), 0, "", 0) for i in range(160)]
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), length=1 << 20).orderBy("sequence_id", "offset").collect()
    order = list(dict.fromkeys(p.doc_id % 8 for p in pieces))
    changes = sum(a.doc_id % 8 != b.doc_id % 8 for a, b in zip(pieces, pieces[1:]))
    assert len(order) == 8 and changes < 40  # about 140 in a random order


def test_tokenizers_that_keep_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    words = WordIds(definition)
    text = "Some  words\n and more."
    assert not words.by_word
    assert np.frombuffer(words.of(text), words.kind).tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
