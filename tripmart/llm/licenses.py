"""License notices in documents, exact and with typing errors.

A short notice with at most k errors, cut into k + 1 pieces, holds one piece
unchanged. Exact search for the pieces finds the few places worth a look; there the
regular expression library matches the whole notice with bounded errors and reports
its span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import ALPHANUMERIC, words_of

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Letters for each error allowed; shorter notices must be exact.
LETTERS_PER_ERROR = 10


def _pieces(phrase: str, errors: int) -> list[bytes]:
    cuts = np.linspace(0, len(phrase), errors + 2).astype(int)
    return [phrase[a:b].encode() for a, b in zip(cuts, cuts[1:])]


class _Fuzzy:
    """Bounded-error search for one phrase in text reduced to words and single
    spaces."""

    def __init__(self, phrase: str):
        self.errors = len(phrase) // LETTERS_PER_ERROR
        self.reach = len(phrase) + self.errors
        self.seeds = regex.compile(b"|".join(map(regex.escape, _pieces(phrase, self.errors))))
        self.whole = regex.compile(rb"(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(phrase.encode()), self.errors), regex.BESTMATCH)

    def spans(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, errors) of matches that are not exact."""
        done = 0
        for seed in self.seeds.finditer(text):
            low, high = max(done, seed.start() - self.reach), seed.end() + self.reach
            if seed.end() <= done:
                continue
            for match in self._matches(text, low, min(high, len(text))):
                done = match.end()
                if sum(match.fuzzy_counts):
                    yield match.start(), match.end(), sum(match.fuzzy_counts)

    def _matches(self, text: bytes, low: int, high: int) -> Iterator[regex.Match]:
        """The best match between `low` and `high`, after those that lie before it."""
        match = self.whole.search(text, low, high)
        if match:
            if match.start() - 1 > low:
                yield from self._matches(text, low, match.start() - 1)
            yield match


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_exact, first_word, last_word, exact_labels, labels, score,
    spans) for every row.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    n_exact counts the places where a phrase's words stand one after the other;
    first_word and last_word are the smallest and largest word they start at. spans
    are the inexact matches (label, start, end, errors) in the words joined by single
    spaces, in bytes. score is 1 with an exact notice, less with every error, and 0
    with none. NULL counts as empty text; other columns are not read.
    """
    known = words_of(pa.array(list(phrases)), ALPHANUMERIC)
    exact = [(label, w.hash[a:b]) for w in known for label, a, b in zip(phrases.values(), w.first, w.first[1:])]
    label_type = pa.list_(pa.string())
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy = [(label, _Fuzzy(phrase)) for phrase, label in phrases.items()]
        for batch in batches:
            for w in words_of(batch.column("text"), ALPHANUMERIC):
                labels, places = [set() for _ in range(w.rows)], [[] for _ in range(w.rows)]
                for label, sequence in exact:
                    hits = np.flatnonzero((w.hash == sequence[0]) & w.whole_windows(len(sequence)))
                    for i, value in enumerate(sequence):
                        hits = hits[w.hash[hits + i] == value]
                    for at in hits:
                        row = int(np.searchsorted(w.first, at, "right") - 1)
                        labels[row].add(label)
                        places[row].append(int(at - w.first[row]))
                # Every run of other bytes becomes one space, for the whole slice.
                inside = ALPHANUMERIC[w.data]
                gap = ~inside & np.append(True, inside[:-1])
                text, kept = np.where(inside, w.data, 32), inside | gap
                ends = np.append(0, np.cumsum(kept))[w.offsets]
                text = text[kept].astype(np.uint8).tobytes()
                spans = []
                for low, high in zip(ends, ends[1:]):
                    own = text[low:high]
                    spans.append([{"label": label, "start": a, "end": b, "errors": e} for label, f in fuzzy if f.errors for a, b, e in f.spans(own)])
                score = [1.0 if x else max((1 - s["errors"] / 10 for s in found), default=0.0) for x, found in zip(labels, spans)]
                every = [sorted(x | {s["label"] for s in found}) for x, found in zip(labels, spans)]
                yield pa.record_batch({
                    "id": batch.column("id").slice(w.row, w.rows), "n_words": pa.array(w.counts, pa.int64()), "n_exact": pa.array(map(len, places), pa.int64()),
                    "first_word": pa.array([min(x, default=None) for x in places], pa.int64()), "last_word": pa.array([max(x, default=None) for x in places], pa.int64()),
                    "exact_labels": pa.array(map(sorted, labels), label_type), "labels": pa.array(every, label_type), "score": pa.array(score, pa.float64()), "spans": pa.array(spans, span_type),
                })

    columns = [F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")]
    schema = (
        "id long, n_words long, n_exact long, first_word long, last_word long, exact_labels array<string>, labels array<string>, score double, "
        "spans array<struct<label: string, start: long, end: long, errors: long>>"
    )
    return docs.select(*columns).mapInArrow(scan, schema).withColumnRenamed("id", id_column)
