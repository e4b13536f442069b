"""Toxicity by class-conditional Kneser-Ney language models.

Two bigram models, one of toxic and one of ordinary text, back off from word pairs
to words, from words to their first letters (a rare form of a known stem), and
share the lowest order: how many different words a word follows in either class.
What neither class has often seen is thus about as likely in both, and only
well-attested differences count. A text's features are the differences of the two length-
normalised log-likelihoods, over the whole text and over its most toxic windows,
so that a few insults stand out in a long text too; a logistic curve turns them
into a probability.

Spark counts the word pairs of a bounded labelled sample. Counts live in hashed
tables of fixed size, which bounds what reaches the driver and is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.labelled import labelled_sample
from tripmart.llm.words import ALPHANUMERIC, Words, mix, unpacked, words_of
from tripmart.sources.warehouse import cut_lineage

SAMPLE_ROWS = 12_000
WORD_BITS, PAIR_BITS = 20, 22
# Taken off every count and given to the lower order: what was seen no more often
# than this says nothing about a class.
DISCOUNT = 3.0
# Occurrences that every context is given of the lower order.
PRIOR = 200
STEM_BYTES = 5
WINDOWS = (1, 8, 32)


def _before(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word before each, or a start mark at a text's first."""
    out = np.roll(words, 1)
    out[first[:-1][first[:-1] < len(words)]] = 0
    return out


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (mix((before.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)) >> np.uint64(64 - PAIR_BITS)).astype(np.int32)


@dataclass
class ClassModels:
    word: np.ndarray  # (class, word): probability from the word's own counts
    shared: np.ndarray  # (word): probability left to lower orders, by shared counts
    context: np.ndarray  # (class, word): how often it precedes a word
    backoff: np.ndarray  # (class, word): probability left to lower orders after it
    stem: np.ndarray  # (class, stem): how much likelier the stem is than in both
    pair: np.ndarray  # (class, pair): counts
    left: list[float]  # (class): probability that word counts leave to stems

    def differences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each word under the toxic less the ordinary model,
        given the word before it, and on its own."""
        words, stems = words
        before = _before(words, first)
        pairs, logs, alone = _pairs(before, words), [], []
        for c in (0, 1):
            word = self.word[c][words] + self.left[c] * self.shared[words] * self.stem[c][stems]
            logs.append(np.log(np.maximum(self.pair[c][pairs] - DISCOUNT, 0) / self.context[c][before] + self.backoff[c][before] * word))
            alone.append(np.log(word))
        return logs[1] - logs[0], alone[1] - alone[0]

    def features(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """For each text: the mean difference, and the largest mean over any
        window of each length, there of words on their own (zero without words)."""
        counts = np.diff(first)
        out = np.zeros((len(counts), 2 + len(WINDOWS)))
        out[:, 0] = 1
        full = np.flatnonzero(counts)
        if len(full):
            given, alone = self.differences(words, first)
            starts, stop = first[:-1][full], np.repeat(first[1:], counts)
            out[full, 1] = np.add.reduceat(given, starts) / counts[full]
            sums = np.append(0, np.cumsum(alone))
            at = np.arange(len(alone))
            for i, n in enumerate(WINDOWS):
                out[full, 2 + i] = np.maximum.reduceat((sums[np.minimum(at + n, stop)] - sums[at]) / n, starts)
        return out


@dataclass
class ToxicityModel:
    classes: Broadcast  # of ClassModels
    weights: np.ndarray  # of the logistic curve

    def probability(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.classes.value.features(words, first) @ self.weights, -30, 30)))


def _word_ids(words: Words) -> np.ndarray:
    """(word, stem) of each word, as places in the hashed tables."""
    stems = words.hashed_to(np.minimum(words.start + STEM_BYTES, words.end))
    return (np.stack([words.hash, stems]) >> np.uint64(64 - WORD_BITS)).astype(np.uint32)


def _pair_counts(sample: DataFrame) -> DataFrame:
    """(before, word, stem, ordinary, toxic): how often texts of each class hold
    a word after another."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, stems, first = _sample_words(batch)
            before = _before(words, first)
            toxic = np.repeat(batch.column("label").to_numpy(), np.diff(first))
            _, at, pair = np.unique((before.astype(np.int64) << WORD_BITS) | words, return_index=True, return_inverse=True)
            by_class = np.bincount(2 * pair + toxic, minlength=2 * len(at)).reshape(-1, 2).astype(np.int64)
            columns = {"before": before[at], "word": words[at], "stem": stems[at]}
            yield pa.record_batch({k: v.astype(np.int32) for k, v in columns.items()} | {"ordinary": by_class[:, 0].copy(), "toxic": by_class[:, 1].copy()})

    parts = sample.mapInArrow(count, "before int, word int, stem int, ordinary long, toxic long")
    return parts.groupBy("before", "word", "stem").agg(*(F.sum(x).cast("int").alias(x) for x in ("ordinary", "toxic")))


def _sample_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and stems of all texts, and where each text's words begin."""
    words, stems = (unpacked(batch.column(x), np.uint32) for x in ("words", "stems"))
    counts = [len(x.as_buffer()) // 4 for x in batch.column("words")]
    return words, stems, np.append(0, np.cumsum(counts, dtype=np.int64))


def _class_models(pairs: DataFrame) -> ClassModels:
    """Tables from the counts of all word pairs. Spark adds these up by word, by stem
    and by the word before; only pairs that outweigh the discount are sent singly."""
    names = ("ordinary", "toxic")

    def added_up(column: str) -> np.ndarray:
        """(different pairs, occurrences in each class, those beyond the discount)
        at the place of each value of `column`."""
        beyond = [F.sum(F.greatest(F.col(x) - DISCOUNT, F.lit(0.0))) for x in names]
        sums = [F.count("*"), *(F.sum(x) for x in names), *beyond]
        rows = pairs.groupBy(column).agg(*(x.cast("float").alias(f"sum{i}") for i, x in enumerate(sums))).toArrow()
        out = np.zeros((len(sums), 1 << WORD_BITS), np.float32)
        for i, own in enumerate(out):
            own[rows[column].to_numpy()] = rows[f"sum{i}"].to_numpy()
        return out

    words, stems, before = (added_up(x) for x in ("word", "stem", "before"))
    follows, stem_follows = words[0] + np.float32(0.5), stems[0] + np.float32(0.5)
    stem_share = stem_follows / stem_follows.sum()
    word, left, stem, context, backoff = [], [], [], [], []
    for c in (1, 2):
        total = max(words[c].sum(dtype=np.float64), 1)
        n, by_stem = (np.maximum(x[c] - np.float32(DISCOUNT), 0) / np.float32(total) for x in (words, stems))
        word.append(n)
        left.append(float(1 - n.sum(dtype=np.float64)))
        stem.append(by_stem / stem_share + np.float32(1 - by_stem.sum(dtype=np.float64)))
        context.append(before[c] + np.float32(PRIOR))
        backoff.append(np.clip(1 - before[2 + c] / context[-1], 0.02, 1))
    often = pairs.where((F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT)).select("before", "word", *names).toArrow()
    places, pair = _pairs(often["before"].to_numpy(), often["word"].to_numpy()), np.zeros((2, 1 << PAIR_BITS), np.uint16)
    for own, name in zip(pair, names):  # of pairs that share a place, the most frequent counts
        np.maximum.at(own, places, np.minimum(often[name].to_numpy(), 65535).astype(np.uint16))
    return ClassModels(np.array(word), follows / follows.sum(), np.array(context), np.array(backoff), np.array(stem), pair, left)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most `rows` labelled documents (labels.toxic). Counts come from
    two thirds of them and the logistic curve from the rest. Without any
    labelled toxic and ordinary text, every score is near one half."""

    def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [(x[0].tobytes(), x[1].tobytes()) for w in words_of(batch.column("text"), ALPHANUMERIC) for x in np.split(_word_ids(w), w.first[1:-1], axis=1)]
            yield pa.record_batch({
                "label": batch.column("label"), "counted": batch.column("counted"),
                "words": pa.array([x for x, _ in ids], pa.binary()), "stems": pa.array([x for _, x in ids], pa.binary()),
            })

    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows, learn_from)
    sample = sample.select(F.col("label").cast("int").alias("label"), (F.pmod(F.hash("doc_id"), F.lit(3)) != 0).alias("counted"), "text")
    sample = cut_lineage(sample.mapInArrow(word_ids, "label int, counted boolean, words binary, stems binary"))
    classes = docs.sparkSession.sparkContext.broadcast(_class_models(cut_lineage(_pair_counts(sample.where("counted")))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                words, stems, first = _sample_words(part)
                found = classes.value.features(np.stack([words, stems]), first)
                yield pa.record_batch({"label": part.column("label"), "features": pa.array(list(found), pa.list_(pa.float64()))})

    known = sample.where("NOT counted").mapInArrow(features, "label int, features array<double>").orderBy("features", "label").toArrow()
    y, width = known["label"].to_numpy(), 2 + len(WINDOWS)
    weights = np.zeros(width)
    if len(set(y.tolist())) == 2:
        x = np.array(known["features"].to_pylist())
        scale = np.maximum(x.std(axis=0), 1e-9)
        scale[0] = 1
        x = x / scale
        for _ in range(30):  # Newton steps, lightly regularised
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(width), x.T @ (y - p) - 0.1 * weights)
        weights /= scale
    pa.default_memory_pool().release_unused()
    return ToxicityModel(classes, weights)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score_column: str = "toxicity", below: float | None = None) -> DataFrame:
    """`docs` with a score from 0 to 1, higher for texts more likely toxic. Texts
    without words, empty or NULL, get the curve's value for no evidence. A column
    that is already named `score_column` is replaced. With `below`, only rows
    that score less are returned. Rows never move."""
    docs = docs.drop(score_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.probability(_word_ids(w), w.first) for w in words_of(batch.column(text_column), ALPHANUMERIC)]
            scores = np.concatenate([np.zeros(0), *found])
            out = pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_column])
            yield out if below is None else out.filter(pa.array(scores < below))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_column, T.DoubleType())]))
