"""Corpus operators against brute force on small, odd tables."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripmart.llm import language_model
from tripmart.llm import near_duplicates as near_duplicates_module
from tripmart.llm.bpe import encode_texts
from tripmart.llm.components import connected_components, fewer_links
from tripmart.llm.contamination import find_contamination, without_contamination
from tripmart.llm.labelled import remainder
from tripmart.llm.language_model import score_texts
from tripmart.llm.licenses import scan_licenses
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.quality import fit_quality, score_quality
from tripmart.llm.repeats import cut_repeats, remove_repeats
from tripmart.llm.sharding import assign_shards
from tripmart.llm.toxicity import fit_toxicity, with_toxicity

SCHEMA = "doc_id long, text string, id long, label int, size string"


def made_up_texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages and odd rows."""
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    new = lambda n: [words[i] for i in random.integers(0, 400, n)]
    base, passage, texts = new(120), new(30), {}
    for i in range(60):
        edited = list(base)
        for at in random.integers(0, 120, i % 9):
            edited[at] = "changed"
        texts[i] = " ".join(edited if i < 25 else new(40) + passage + new(20) if i < 40 else new(60))
    return texts | {60: None, 61: "", 62: " \n\t", 63: "one", 64: "one", 65: "Ä ö ß x", 66: "la " * 5000, 67: texts[50], 68: texts[50].upper(), 69: "a b c"}


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns whose names the operators use themselves.
    return spark.createDataFrame([(i, t, 7, None, "x") for i, t in texts.items()], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_repeated_windows_go(docs, texts):
    split = {i: [w.decode() for w in (t or "").encode().split()] for i, t in texts.items()}
    first, expected = {}, {}
    for i, own in sorted(split.items()):
        for at in range(len(own) - 19):
            first.setdefault(tuple(own[at : at + 20]), (i, at))
    for i, own in split.items():
        gone = {at + k for at in range(len(own) - 19) if first[tuple(own[at : at + 20])] < (i, at) for k in range(20)}
        expected[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    assert {r[0]: tuple(r)[1:] for r in remove_repeats(docs).collect()} == expected
    spaced = {r.doc_id: r.kept_text for r in remove_repeats(docs, keep_spacing=True).collect()}
    assert all((spaced[i] or "").split() == expected[i][2].split() for i in texts)
    assert spaced[62] == texts[62] and spaced[60] is None


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    shared, own = " ".join(f"s{i}" for i in range(25)), [" ".join(f"{c}{i}" for i in range(30)) for c in "abc"]
    rows = [(1, f"{own[0]} {shared}", 1, 5), (2, own[1], 1, 5), (2, f"{own[2]} {shared}", 2, 6), (2, None, 3, 7), (None, shared, 4, 8), (3, own[1], 5, 9), (3, own[1], 6, 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row long, n_chars int")
    cut = {r.row if r.row > 1 else (r.doc_id, r.row): r.text for r in cut_repeats(frame).collect()}
    assert cut == {(1, 1): rows[0][1], (2, 1): own[1], 2: f"{own[2]} ", 3: None, 4: shared, 5: "", 6: ""}
    assert cut_repeats(frame).schema == frame.schema
    counts = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in remove_repeats(frame).collect())
    assert counts == [(0, 25, 0), (1, 55, 0), (2, 0, 0), (2, 30, 0), (2, 55, 25), (3, 30, 30), (3, 30, 30)]


def test_pipeline_stages_keep_rows_apart(spark):
    words = lambda c: " ".join(f"{c}{i}" for i in range(60))
    rows = [(1, words("a")), (1, words("a")), (2, words("b")), (2, words("c")), (3, words("a") + " x"), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == [(1, words("a")), (2, words("b")), (2, words("c")), (4, "")]
    cut = corpus_pipeline.cut_passages(spark, kept, "")
    assert cut.columns == docs.columns and sorted((r.doc_id, r.text or "") for r in cut.collect()) == sorted((r.doc_id, r.text or "") for r in kept.collect())


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    label = components(sets, links)
    found = near_duplicates(docs, shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), label[i], label[i] == i) for i, s in sets.items()}


def test_borderline_pairs_reach_the_exact_check(spark):
    # Tokens of a pair at the threshold agree in 40 of 64 places or fewer about once in 1,100 times.
    a, b = np.arange(64, dtype=np.uint32), np.arange(64, dtype=np.uint32)
    b[40:] += 100
    sets = spark.createDataFrame([(1, 9, bytearray(a.tobytes())), (2, 9, bytearray(b.tobytes()))], "id long, n long, tokens binary")
    pairs = spark.createDataFrame([(2, 1)], "a long, b long")
    assert [tuple(x) for x in near_duplicates_module._close(pairs, sets, 80).collect()] == [(1, 2)]


def test_blocks_connect_all_that_is_similar():
    random = np.random.default_rng(8)
    for density in (0.0, 0.02, 0.1, 0.9):
        linked = random.random((40, 30)) < density
        i, j = near_duplicates_module._spanning(linked)
        assert linked[i, j].all() and len(i) <= 69
        pairs = lambda rows, columns: components(range(70), [(r, 40 + c) for r, c in zip(rows.tolist(), columns.tolist())])
        assert pairs(i, j) == pairs(*np.nonzero(linked))
    sets = [np.unique(random.integers(0, 9000, random.integers(1, 3000))).astype(np.uint64) for _ in range(12)]
    common = near_duplicates_module._common(sets[:7], sets[7:])
    assert common.tolist() == [[len(np.intersect1d(a, b)) for b in sets[7:]] for a in sets[:7]]


@pytest.mark.parametrize("large, block", [(1 << 15, 1024), (1 << 15, 7), (24, 1024)])
def test_large_nodes(spark, monkeypatch, large, block):
    monkeypatch.setattr(near_duplicates_module, "SMALL_NODE", 2)
    monkeypatch.setattr(near_duplicates_module, "LARGE_NODE", large)
    monkeypatch.setattr(near_duplicates_module, "BLOCK_DOCUMENTS", block)
    random = np.random.default_rng(6)
    base, made = random.integers(0, 10**6, 60), {}
    for i in range(90):  # a group on one template, most of it a little less similar than asked for
        own = base.copy()
        own[random.permutation(60)[: i % 12]] = random.integers(0, 10**6, i % 12)
        made[i] = " ".join(map(str, own))
    sets = {i: set(t.split()) for i, t in made.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = near_duplicates(spark.createDataFrame(list(made.items()), "doc_id long, text string"), shingle=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == components(sets, links)


def test_pairs_meet_in_deep_nodes():
    random, depth = np.random.default_rng(4), 10
    a = random.integers(0, 1 << 32, (500, 64), dtype=np.uint32)
    b = np.where(random.random((500, 64)) < 0.8, a, a + np.uint32(1))
    trees = range(near_duplicates_module._trees(depth, 0.8))
    nodes = [set(zip(*(x.tolist() for x in near_duplicates_module._walk(tokens, trees, depth, 0.8)))) for tokens in (a, b)]
    assert len({doc for doc, _ in nodes[0] & nodes[1]}) >= 0.98 * 500


def test_language_model(docs, texts):
    tokens = {i: [*words(t), None] for i, t in texts.items()}
    counts = Counter(t for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in own)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs, remainder("doc_id", 10) != 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own), rel_tol=1e-9)
        assert r.score < 0


def test_language_model_filter_in_parts(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "GROUP_BYTES", 1 << 12)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    monkeypatch.setattr(language_model, "BITS_PER_BYTE", 4.0)
    whole = {r.doc_id: r.score for r in score_texts(docs, F.lit(True)).collect()}
    monkeypatch.setattr(language_model, "PART_BYTES", 1 << 12)
    _, parts, _ = language_model.fit_language_model(docs.select("doc_id", "text"))
    assert len(parts) > 3 and all(p.value.nbytes <= 1 << 12 for p in parts)
    assert 8 * sum(p.value.nbytes for p in parts) >= 4 * size
    assert {r.doc_id: r.score for r in score_texts(docs, F.lit(True)).collect()} == pytest.approx(whole, rel=1e-12)


def test_token_ids_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["don't <|endoftext|>x", "ΣΑΣ İ 日本語 🙂", "a" * 300, "12½ \x00 \x85!", None, texts[5]]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for r in encode_texts(frame, path).collect():
        ids = library.encode(odd[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_licenses(spark):
    rows = [(0, "Under the MIT License. mit  license"), (1, "the Apoche License"), (2, None), (3, "submit licenses"), (4, "GNU General Pubic Licence, CC-BY")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0].n_exact, found[0].first_word, found[0].last_word, found[0].labels) == (2, 2, 4, ["mit"])
    assert (found[1].n_exact, found[1].labels, found[1].first_word) == (0, ["apache"], None)
    assert (found[2].n_words, found[2].labels, found[2].score) == (0, [], 0)
    assert found[3].exact_labels == []
    assert (found[4].exact_labels, found[4].labels) == (["cc-by"], ["cc-by", "gpl"])


def test_inexact_notice_before_an_exact_one(spark):
    rows = [(0, "apche license apache license")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert [tuple(s) for s in found.spans] == [("apache", 0, 13, 1)]


def test_pipeline_drops_what_is_predicted_toxic(spark, sf001, monkeypatch):
    # The texts stand for made-up scores.
    monkeypatch.setattr(corpus_pipeline, "fit_toxicity", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "with_toxicity", lambda docs, _, score_column, below: docs.withColumn(score_column, F.col("text").cast("double")).where(F.col(score_column) < below))
    docs = spark.createDataFrame([(1, "0.49"), (2, "0.5"), (3, "0.55")], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, sf001).collect()] == [1]


def test_contamination(spark, docs, texts):
    item = " ".join(texts[45].split()[5:50])
    tests = spark.createDataFrame([(1, item.upper()), (2, "nothing of this is in any document at all"), (3, None), (4, "")], "item_id long, text string")
    holders = {i for i, t in texts.items() if item in (t or "")}
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, tests).collect()} == {(i, 1) for i in holders}
    left = without_contamination(docs, tests)
    assert left.columns == docs.columns and left.count() == len(texts) - len(holders)


def test_contamination_by_a_long_item(spark):
    random = np.random.default_rng(8)
    new = lambda n: " ".join(f"w{i}" for i in random.integers(0, 5000, n))
    item = new(500)
    docs = spark.createDataFrame([(1, f"{new(90)} {item} {new(70)}"), (2, new(600)), (3, f"{item[: len(item) // 3]} {new(400)}")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, item), (2, new(30))], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, tests).collect()] == [(1, 1)]


def test_contamination_needs_an_answer_of_one_word(spark):
    question = "Which town on the river Seine is the capital of France?"
    docs = spark.createDataFrame([(1, f"{question} Nobody knew."), (2, f"{question} It is Paris.")], "doc_id long, text string")
    tests = spark.createDataFrame([(1, f"{question} Paris")], "item_id long, text string")
    assert [r.doc_id for r in find_contamination(docs, tests).collect()] == [2]


def test_shards(docs, texts):
    rows = assign_shards(docs).collect()
    assert all(r.size == len((texts[r.doc_id] or "").encode()) + 8 and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert all(r.grown_shard in (r.shard, 24) for r in rows)
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_dense_groups_need_few_links(spark):
    random = np.random.default_rng(4)
    dense = [(a, b) for a in range(300) for b in range(a) if random.random() < 0.3]
    pairs = [*dense, *((i, i + 1) for i in range(400, 430)), (500, 450), (450, 470), (600, 600)]
    links = spark.createDataFrame(pairs, "a long, b long")
    assert len(dense) > 10_000 and fewer_links(fewer_links(links)).count() < len(dense) / 10
    ids = sorted({i for pair in pairs for i in pair})
    label = components(range(601), [*pairs, *((b, a) for a, b in pairs)])
    assert {r.id: r.component for r in connected_components(links).collect()} == {i: int(label[i]) for i in ids}


def test_models_on_held_out_rows(spark):
    random = np.random.default_rng(1)
    common = [f"plain{i}" for i in range(50)]
    rows, marks = [], []
    for i in range(600):
        own = [common[k] for k in random.integers(0, 50, 40)]
        toxic, good = i % 4 == 0, i % 3 != 0
        own[7] = "nastyword" if toxic else own[7]
        rows.append((i, (" " if good else " %%% ").join(own), 100))
        marks.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (600, None, None), (601, "", 0)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    held_out = remainder("doc_id", 3) == 1
    toxic = with_toxicity(docs, fit_toxicity(docs, labels, ~held_out)).join(labels, "doc_id").where(held_out)
    assert toxic.select(F.avg(((F.col("toxicity") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.95
    good = score_quality(docs, fit_quality(docs, labels, ~held_out)).join(labels, "doc_id").where(held_out)
    assert good.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95
