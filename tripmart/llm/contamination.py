"""Benchmark items inside training documents, by BM25 with block-max WAND.

The test items form an inverted index whose terms are pairs of neighbouring words;
each posting holds the term's BM25 weight in the item as a share of the item's
score against itself. Items longer than a passage are indexed as several overlapping
parts. Every passage of every document is a query, and all items with a part above
the threshold are retrieved. Postings lie in blocks with their largest weight,
so a passage, a block or a part whose weights cannot add up to the threshold is
skipped. A retrieved item counts only if the document holds enough of both its
question and its answer near the passage.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import ALPHANUMERIC, sequence_hashes, words_of

PASSAGE, STRIDE = 64, 32
THRESHOLD = 0.3
OVERLAP = 0.6
BLOCK = 16
# Text of test items in one index; more items make more indexes.
INDEX_BYTES = 16 << 20
K1, B = 1.2, 0.75
_TABLE_BITS = 22


@dataclass
class Index:
    ids: list[int]
    parts: list[tuple[tuple[bool, np.ndarray], ...]]  # question and answer: whether one word, terms
    lengths: list[int]
    terms: np.ndarray  # sorted
    owners: list[int]  # item of each indexed part
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # indexed parts, weights, block maxima
    bounds: np.ndarray  # largest weight of each term
    present: np.ndarray  # by the terms' upper bits

    def search(self, found: np.ndarray) -> Iterator[int]:
        """All indexed parts whose weights over the distinct terms `found` (places in
        `terms`) add up to THRESHOLD."""
        lists = [[0, *self.postings[t], self.bounds[t]] for t in set(found.tolist())]
        while True:
            lists = [x for x in lists if x[0] < len(x[1])]
            lists.sort(key=lambda x: x[1][x[0]])
            total, pivot = 0.0, -1
            for x in lists:
                total += x[4]
                if total >= THRESHOLD:
                    pivot = x[1][x[0]]
                    break
            if pivot < 0:
                return
            here = [x for x in lists if x[1][x[0]] <= pivot]
            beyond = [x[1][x[0]] for x in lists[len(here) : len(here) + 1]]
            for x in here:
                x[0] += int(np.searchsorted(x[1][x[0]:], pivot))
            here = [x for x in here if x[0] < len(x[1])]
            if sum(x[3][x[0] // BLOCK] for x in here) < THRESHOLD:
                # No part up to the end of the nearest block can reach it.
                ends = [x[1][min((x[0] // BLOCK + 1) * BLOCK, len(x[1])) - 1] + 1 for x in here]
                target = max(pivot + 1, min(ends + beyond, default=0))
            else:
                if sum(x[2][x[0]] for x in here if x[1][x[0]] == pivot) >= THRESHOLD:
                    yield int(pivot)
                target = pivot + 1
            for x in here:
                x[0] += int(np.searchsorted(x[1][x[0]:], target))


def _terms(texts: list[str]) -> list[np.ndarray]:
    out = []
    for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC):
        pairs = sequence_hashes(words.hash, 2)
        out += [pairs[a : max(a, b - 1)] for a, b in zip(words.first, words.first[1:])]
    return out


def _evidence(texts: list[str]) -> list[tuple[bool, np.ndarray]]:
    """What a document must hold of each text: its word pairs or, if it is a single
    word (True), that word."""
    out = []
    for words in words_of(pa.array(texts, pa.string()), ALPHANUMERIC):
        pairs = sequence_hashes(words.hash, 2)
        out += [(b - a == 1, np.unique(words.hash[a:b] if b - a == 1 else pairs[a : max(a, b - 1)])) for a, b in zip(words.first, words.first[1:])]
    return out


def _question(text: str) -> int:
    """Where the answer begins: after the last question mark, or half way."""
    at = text.rfind("?") + 1
    return at if 0 < at < len(text.rstrip()) else text.find(" ", len(text) // 2) + 1 or len(text)


def _index(items: list[tuple[int, str]]) -> Index:
    whole = _terms([x for _, x in items])
    questions, answers = _evidence([x[: _question(x)] for _, x in items]), _evidence([x[_question(x) :] for _, x in items])
    pieces = [(i, terms[a : a + PASSAGE]) for i, terms in enumerate(whole) for a in range(0, max(len(terms) - PASSAGE + STRIDE, 1), STRIDE)]
    mean = max(sum(len(x) for _, x in pieces) / max(len(pieces), 1), 1)
    holders, postings = Counter(t for x in whole for t in set(x.tolist())), defaultdict(list)
    for i, (_, terms) in enumerate(pieces):
        counts = Counter(terms.tolist())
        weights = {t: math.log(1 + (len(items) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(terms) / mean)) for t, n in counts.items()}
        own = sum(weights.values())
        for t, weight in weights.items():
            postings[t].append((i, weight / own))
    terms = np.array(sorted(postings), np.uint64)
    lists = []
    for t in terms.tolist():
        places, weights = (np.array(x) for x in zip(*postings[t]))
        lists.append((places, weights, np.maximum.reduceat(weights, np.arange(0, len(weights), BLOCK))))
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[terms >> np.uint64(64 - _TABLE_BITS)] = True
    return Index([i for i, _ in items], list(zip(questions, answers)), [len(x) for x in whole], terms, [i for i, _ in pieces], lists, np.array([w.max() for _, w, _ in lists]), present)


def _leaks(texts: pa.Array, index: Index) -> Iterator[tuple[int, int, float, float]]:
    """(row, item, question overlap, answer overlap), best overlap only."""
    if not len(index.terms):
        return
    for words in words_of(texts, ALPHANUMERIC):
        pairs = sequence_hashes(words.hash, 2)
        at = np.flatnonzero(index.present[pairs >> np.uint64(64 - _TABLE_BITS)] & words.whole_windows(2))
        place = np.minimum(np.searchsorted(index.terms, pairs[at]), len(index.terms) - 1)
        real = index.terms[place] == pairs[at]
        at, place = at[real], place[real]
        doc = np.searchsorted(words.first, at, "right") - 1
        sums = np.append(0, np.cumsum(index.bounds[place]))
        # Passages start at every STRIDE-th word of a document; only those that
        # hold a term can reach the threshold.
        inside = (at - words.first[doc]) // STRIDE
        begins = np.unique(np.concatenate([words.first[doc] + np.maximum(inside - k, 0) * STRIDE for k in range(PASSAGE // STRIDE)]))
        ends = np.minimum(begins + PASSAGE, words.first[np.searchsorted(words.first, begins, "right")])
        low, high = np.searchsorted(at, begins), np.searchsorted(at, ends)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for i in np.flatnonzero(sums[high] - sums[low] >= THRESHOLD):
            row = int(np.searchsorted(words.first, begins[i], "right") - 1)
            for item in {index.owners[part] for part in index.search(place[low[i] : high[i]])}:
                reach = index.lengths[item] + 1
                near = slice(max(begins[i] - reach, words.first[row]), min(ends[i] + reach, words.first[row + 1]))
                shares = tuple(float(np.isin(part, (words.hash if single else pairs)[near]).mean()) if len(part) else 1.0 for single, part in index.parts[item])
                key = (words.row + row, item)
                if min(shares) >= OVERLAP and min(shares) > min(best.get(key, (0.0, 0.0))):
                    best[key] = shares
        yield from ((row, item, *shares) for (row, item), shares in best.items())


def _indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over all test items, each of bounded text size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    for part in range(parts):
        yield _index([tuple(x) for x in items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id", "text").collect()])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for each test item
    that a document holds, in any capitals and punctuation.

    Empty and NULL texts hold and are nothing, nor are items of one word. Repeated
    rows give repeated results; other columns are not read.
    """
    out = None
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(_leaks(batch.column("text"), shared.value))
                rows, items, questions, answers = zip(*found) if found else ((), (), (), ())
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "item_id": pa.array([shared.value.ids[i] for i in items], pa.int64()),
                    "question_overlap": pa.array(questions, pa.float64()), "answer_overlap": pa.array(answers, pa.float64()),
                })

        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
        found = texts.mapInArrow(search, "doc_id long, item_id long, question_overlap double, answer_overlap double")
        out = found if out is None else out.union(found)
    return out


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no test item. Rows never move."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _leaks(batch.column(batch.num_columns - 1), shared.value)]] = False
                yield batch.select(range(batch.num_columns - 1)).filter(pa.array(keep))

        docs = docs.select("*", F.lower("text").alias("_lower")).mapInArrow(clean, docs.schema)
    return docs
