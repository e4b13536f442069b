"""Packs documents into token sequences of one length, along a space-filling curve.

A document is the vector of its token counts, hashed to a few hundred places and
projected to a few dimensions. A Hilbert curve through these dimensions gives it a
key, such that documents with near keys are alike. Documents are sorted by key over
the whole cluster and laid end to end; each sequence takes the next stretch, so it
holds neighbours on the curve and has no padding. Long documents and hot keys need no
care, as ids break ties of the sort and documents may be cut anywhere.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.sources.warehouse import cut_lineage

HASHED = 256
DIMENSIONS, BITS = 4, 15
# Characters of a text read at a time, and of words that a task remembers.
STRETCH, REMEMBERED = 1 << 20, 1 << 23

# White space as Unicode has it; Python also counts four separators.
_SPACE, _SEPARATOR = re.compile(r"[^\S\x1c-\x1f]+"), re.compile(r"[\x1c-\x1f]")
_DIRECTIONS = np.random.default_rng(11).standard_normal((HASHED, DIMENSIONS))


class WordIds:
    """Token ids of texts by the `tokenizers` library.

    If its tokenizer drops white space, parts letters from punctuation and marks the
    ends of words, the library is asked once for each word: for plain words in one
    text, without the signs after them, and told apart by their end marks."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        vocabulary, mark = self.library.get_vocab(), json.loads(definition)["model"].get("end_of_word_suffix")
        self.kind = np.dtype("<u2") if max(vocabulary.values()) < 1 << 16 else np.dtype("<u4")
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        whole, *parts = self._ids(["Ab \n c.,", "ab", "c", ".,"])
        self.by_word = bool(mark) and whole == b"".join(parts)
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, self.kind).tobytes() for x in self._encoded(texts)]

    def _encoded(self, texts: list[str]) -> list:
        return self.library.encode_batch_fast(texts, add_special_tokens=False)

    def _learn(self, words: set[str]) -> None:
        # Plain words without the signs after them. Other letters than these may be
        # classed differently by the library.
        stems = {word: stem for word in words if (stem := word.rstrip(".,;:!?")).isalpha() and max(stem) < "\u0180"}
        plain = list(set(stems.values()).difference(self.known))
        if plain:
            ids = np.array(self._encoded([" ".join(plain)])[0].ids, self.kind)
            stops, packed = ((np.flatnonzero(self.ends[ids]) + 1) * self.kind.itemsize).tolist(), ids.tobytes()
            self.known.update((word, packed[begin:end]) for word, begin, end in zip(plain, [0, *stops], stops))
        signed = [(word, stem, word[len(stem):]) for word, stem in stems.items() if len(stem) < len(word)]
        others = list({*words.difference(stems), *(signs for _, _, signs in signed)}.difference(self.known))
        if others:
            self.known.update(zip(others, self._ids(others)))
        self.known.update((word, self.known[stem] + self.known[signs]) for word, stem, signs in signed)
        self.size += sum(map(len, words))

    def of(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids([text])[0]
        parts, begin = [], 0
        while begin < len(text):
            space = _SPACE.search(text, begin + STRETCH)
            end = space.end() if space else len(text)
            stretch, begin = text[begin:end], end
            if stretch.isascii():
                stretch = stretch.lower()
            words = list(filter(None, _SPACE.split(stretch))) if _SEPARATOR.search(stretch) else stretch.split()
            if self.size > REMEMBERED:
                self.known.clear()
                self.size = 0
            found = list(map(self.known.get, words))
            if None in found:
                places = [i for i, x in enumerate(found) if x is None]
                self._learn({words[i] for i in places})
                for i in places:
                    found[i] = self.known[words[i]]
            parts += found
        return b"".join(parts)


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of cells (rows of non-negative integers below
    2**bits): cells that follow each other on the curve touch."""
    x = [np.array(column, np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):
        # Undo the turns of the curve at this level for all finer ones.
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for column in x:
            keys = keys << 1 | ((column ^ turn) >> bit & 1)
    return keys


def curve_keys(ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents, given as arrays of token ids."""
    doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    hashed = (np.concatenate(ids).astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(24)
    counts = np.log1p(np.bincount(doc * HASHED + hashed, minlength=len(ids) * HASHED).reshape(-1, HASHED))
    places = counts @ _DIRECTIONS / np.maximum(np.linalg.norm(counts, axis=1), 1e-9)[:, None]
    # Nearly all places lie between -4 and 4.
    return hilbert_keys(np.clip((places + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _sequence_edges(tokens: int, length: int) -> np.ndarray:
    """Where the sequences after the last full one begin and end: what is left is
    dealt to sequences of a power of two each, which need no padding."""
    rest = tokens % length
    parts = [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]
    return tokens - rest + np.cumsum([0, *parts])


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048, end_id: int = 1,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(id, start, length, ids, doc_tokens, sequence_id, offset) for every piece of a
    document: `length` of its `doc_tokens` tokens from `start` on lie at `offset` of a
    sequence. ids are packed as little-endian unsigned 32-bit integers.

    A document's tokens are those of the tokenizer file (default: word_bpe_49k.json in
    the folder that TOKENIZER_DIR names), without special ones, and `end_id`. NULL
    text counts as empty and has the end only. Repeated rows are packed as often as
    they occur. All sequences are full but for the last few, which hold a power of two
    each. An empty table has no pieces; other columns are not read.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    definition, kind = docs.sparkSession.sparkContext.broadcast(text), WordIds(text).kind

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(definition.value), np.array([end_id], kind).tobytes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                ids = [words.of(x.as_py() or "") + end for x in part.column("text")]
                yield pa.record_batch({"id": part.column("id"), "key": curve_keys([np.frombuffer(x, kind) for x in ids]), "ids": pa.array(ids, pa.binary())})

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = np.array([len(x.as_buffer()) // kind.itemsize for x in batch.column("ids")], np.int64)
            yield batch.append_column("before", pa.array(before + np.cumsum(sizes) - sizes)).append_column("size", pa.array(sizes))
            before += int(sizes.sum())

    named = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # Written first, as a sort by range reads its input twice.
    encoded = cut_lineage(named.mapInArrow(encode, "id long, key long, ids binary"))
    ordered = encoded.repartitionByRange("key", "id").sortWithinPartitions("key", "id", "ids").select("id", "ids", F.spark_partition_id().alias("part"))
    laid = cut_lineage(ordered.mapInArrow(lay_out, "id long, ids binary, part int, before long, size long"))
    # One number for each partition.
    totals = sorted(tuple(x) for x in laid.groupBy("part").agg(F.sum("size")).collect())
    begins = np.cumsum([0, *(n for _, n in totals)])
    parts = docs.sparkSession.createDataFrame([(part, int(at)) for (part, _), at in zip(totals, begins)], "part int, at long")
    edges = _sequence_edges(int(begins[-1]), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, ids, at, size in zip(*(batch.column(x) for x in ("id", "ids", "at", "size"))):
                doc, at, size = doc.as_py(), at.as_py(), size.as_py()
                ids = np.frombuffer(ids.as_buffer(), kind).astype("<u4")
                full = np.arange(at // length + 1, min(at + size, edges[0]) // length + 1) * length
                inner = np.unique(np.concatenate([full, edges]))
                cuts = [at, *inner[(inner > at) & (inner < at + size)].tolist(), at + size]
                for begin, end in zip(cuts, cuts[1:]):
                    if begin < edges[0]:
                        sequence, first = begin // length, begin // length * length
                    else:
                        tail = int(np.searchsorted(edges, begin, "right")) - 1
                        sequence, first = int(edges[0]) // length + tail, int(edges[tail])
                    rows.append((doc, begin - at, end - begin, ids[begin - at : end - at].tobytes(), size, sequence, begin - first))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.record_batch([pa.array(x, t) for x, t in zip(columns, types)], names)

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [pa.binary() if x == "ids" else pa.int64() for x in names]
    placed = laid.join(F.broadcast(parts), "part").select("id", "ids", (F.col("at") + F.col("before")).alias("at"), "size")
    return placed.mapInArrow(cut, ", ".join(f"{x} {'binary' if x == 'ids' else 'long'}" for x in names)).withColumnRenamed("id", id_column)
