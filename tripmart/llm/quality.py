"""Text quality by a factorisation machine.

Features are hashed words, structure statistics of the text and the length its
row declares; statistics fall into bins, so that they interact with words and
with each other. Every feature has a weight and a short vector; the interaction
of two features is the product of their vectors. With the identity that the sum
over pairs is half of (square of the sum - sum of the squares), a text is scored
in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.labelled import labelled_sample
from tripmart.llm.words import NOT_SPACE, Words, byte_slices, words_of

SAMPLE_ROWS = 12_000
WORD_BITS = 17
FACTORS = 6
BINS = 16
# Bytes counted for each text, as a share of its length.
_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": ~NOT_SPACE,
    "line": _BYTES == 10,
    "stop": np.isin(_BYTES, [33, 44, 46, 58, 59, 63]),
    "symbol": NOT_SPACE & ~_LETTER & (_BYTES < 128) & ~np.isin(_BYTES, [33, 44, 46, 58, 59, 63]) & ~((_BYTES >= 48) & (_BYTES <= 57)),
    "exclamation": _BYTES == 33,
    "other": _BYTES >= 128,
}
_STATISTICS = len(_CLASSES) + 4
SIZE = (1 << WORD_BITS) + _STATISTICS * BINS


def _features(words: Words, raw: np.ndarray, declared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, values, first feature of each text) of one slice."""
    rows, lengths = words.rows, np.maximum(np.diff(words.offsets), 1)
    sums = [np.append(0, np.cumsum(table[raw])) for table in _CLASSES.values()]
    shares = [(s[words.offsets[1:]] - s[words.offsets[:-1]]) / lengths for s in sums]
    key = np.unique((words.doc.astype(np.int64) << WORD_BITS) | (words.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64))
    doc, word = key >> WORD_BITS, key & ((1 << WORD_BITS) - 1)
    distinct, counts = np.bincount(doc, minlength=rows), np.maximum(words.counts, 1)
    fine = lambda x: np.ceil(np.sqrt(np.clip(x, 0, 1)) * (BINS - 1))
    coarse = lambda x: np.minimum(np.log2(np.maximum(x, 0) + 1), BINS - 1)
    statistics = [*map(fine, shares), fine(distinct / counts), coarse(words.counts), np.minimum(lengths / counts, BINS - 1), coarse(declared)]
    binned = np.stack([(1 << WORD_BITS) + i * BINS + x.astype(np.int64) for i, x in enumerate(statistics)], axis=1)
    owner = np.concatenate([doc, np.repeat(np.arange(rows), _STATISTICS)])
    features = np.concatenate([word, binned.ravel()])
    values = np.concatenate([1 / np.sqrt(np.maximum(distinct[doc], 1)), np.full(binned.size, 0.5)]).astype(np.float32)
    order = np.argsort(owner, kind="stable")
    return features[order], values[order], np.append(0, np.cumsum(distinct + _STATISTICS))


@dataclass
class QualityModel:
    bias: float
    weights: np.ndarray  # (feature)
    vectors: np.ndarray  # (factor, feature)

    def margin(self, features: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = lambda x: np.add.reduceat(x, first[:-1])
        out = self.bias + total(self.weights[features] * values)
        for vector in self.vectors:
            x = vector[features] * values
            out = out + 0.5 * (total(x) ** 2 - total(x * x))
        return out


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    declared = batch.column("declared").to_numpy(zero_copy_only=False).astype(np.int64)
    for words, (row, raw, _) in zip(words_of(batch.column("text")), byte_slices(batch.column("text"))):
        yield _features(words, raw, declared[row : row + words.rows])


def _inputs(docs: DataFrame) -> list[Column]:
    declared = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return [F.col("text"), F.coalesce(declared, F.lit(0).cast("long")).alias("declared")]


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = SAMPLE_ROWS, epochs: int = 8) -> QualityModel:
    """Fit on at most `rows` labelled documents (labels.quality), with steps of
    adaptive size over small batches. Without labels every score is one half."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(f[a:b].astype(np.int32).tobytes(), v[a:b].tobytes()) for f, v, first in _slices(batch) for a, b in zip(first, first[1:])]
            yield pa.record_batch({"label": batch.column("label"), "features": pa.array([x for x, _ in found], pa.binary()), "values": pa.array([x for _, x in found], pa.binary())})

    sample = labelled_sample(docs, labels, "quality", rows, learn_from).orderBy(F.xxhash64("doc_id"))
    sample = sample.select(F.col("label").cast("int").alias("label"), *_inputs(docs)).mapInArrow(features, "label int, features binary, values binary").toArrow()
    y = sample["label"].to_numpy().astype(np.float32)
    xs = [np.frombuffer(x.as_py(), np.int32) for x in sample["features"]]
    vs = [np.frombuffer(x.as_py(), np.float32) for x in sample["values"]]
    random = np.random.default_rng(1)
    share = np.clip(y.mean(), 0.01, 0.99) if len(y) else 0.5
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(SIZE, np.float32), random.normal(0, 0.05, (FACTORS, SIZE)).astype(np.float32))
    table = np.concatenate([model.weights[None], model.vectors])
    slope, size = np.zeros_like(table), np.zeros_like(table)
    step = 0
    for _ in range(epochs):
        for rows_in in np.array_split(random.permutation(len(y)), max(1, len(y) // 512)) if len(y) else []:
            step += 1
            f, v = np.concatenate([xs[i] for i in rows_in]), np.concatenate([vs[i] for i in rows_in])
            counts = np.array([len(xs[i]) for i in rows_in])
            first = np.append(0, np.cumsum(counts))
            model.weights, model.vectors = table[0], table[1:]
            error = 1 / (1 + np.exp(-model.margin(f, v, first))) - y[rows_in]
            each = np.repeat(error, counts) / len(rows_in)
            change = [np.bincount(f, each * v, SIZE)]
            for vector in model.vectors:
                x = vector[f] * v
                change.append(np.bincount(f, each * v * (np.repeat(np.add.reduceat(x, first[:-1]), counts) - x), SIZE))
            change = np.array(change, np.float32) + 1e-5 * table
            slope, size = 0.9 * slope + 0.1 * change, 0.99 * size + 0.01 * change**2
            table -= 0.02 * (slope / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
            model.bias -= 0.05 * float(error.mean())
    model.weights, model.vectors = table[0], table[1:]
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability of good text, from 0 to 1.
    Empty and NULL texts are scored by their statistics alone; columns other than
    doc_id, text and n_chars are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.concatenate([np.zeros(0), *(shared.value.margin(*x) for x in _slices(batch))])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *_inputs(docs)).mapInArrow(score, "doc_id long, score double")
