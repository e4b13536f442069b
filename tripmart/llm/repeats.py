"""Removal of long word sequences that occur earlier in the corpus.

A sparse suffix tree over the words of all documents, held as sorted arrays
of hashed prefixes and built prefix group by prefix group:

1. Every window of `window` words has an anchor: the leftmost of its phrases
   of `PREFIX` words with the smallest hash. Equal windows have equal anchors,
   so a suffix needs a branch of its own only at anchors, about one word in
   seven. A prefix that occurs once in the corpus is a shallow leaf and goes.
2. Suffixes under the prefixes that are left are extended to the full window.
   They are dealt by prefix into groups of bounded size and sorted there. Equal
   neighbours hang from one node at least `window` words deep; all but the
   earliest of them repeat it.
3. Neighbouring windows of a document form the maximal repeats, whose words go.

Within each slice of text only the first of equal windows is sent on: the others
already have an earlier one. A passage that a third of all documents hold
therefore reaches its group once per slice, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.repeated_ids import split_by_id
from tripmart.llm.words import Words, column, mix, packed, sequence_hashes, unpacked, words_of

PREFIX = 8
# Text bytes whose suffixes share a group, on average.
GROUP_BYTES = 8 << 20
_POSITION_BITS = 24


def _anchor_positions(phrases: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost smallest phrase among `width` from each on."""
    if len(phrases) >= 1 << _POSITION_BITS:  # one very long document: compare whole hashes in parts
        step = (1 << _POSITION_BITS) - width
        return np.concatenate([_anchor_positions(phrases[i : i + step + width - 1], width)[: len(phrases[i : i + step])] + i for i in range(0, len(phrases), step)])
    low = np.uint64((1 << _POSITION_BITS) - 1)
    best = (phrases & ~low) | np.arange(len(phrases), dtype=np.uint64)
    out, covered, size = None, 0, 1
    while covered < width:
        if width & size:
            out = best if out is None else np.minimum(out, np.append(best[covered:], np.full(min(covered, len(best)), ~np.uint64(0))))
            covered += size
        best, size = np.minimum(best, np.append(best[size:], np.full(min(size, len(best)), ~np.uint64(0)))), size * 2
    return (out & low).astype(np.int64)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start words of all whole windows, and the anchor position and prefix
    hash of each."""
    at = np.flatnonzero(words.whole_windows(window))
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    prefix = min(PREFIX, window)
    phrases = sequence_hashes(words.hash, prefix)
    anchor = _anchor_positions(phrases, window - prefix + 1)[at]
    return at, anchor, phrases[anchor]


def _runs(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive positions of one id: id, start and length."""
    order = np.lexsort((at, ids))
    ids, at = ids[order], at[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + 1)]) if len(ids) else np.zeros(0, bool)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(ids)) - 1
    return ids[begin], at[begin], (at[last] - at[begin] + 1) if len(ids) else at


def _later(ids: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether an equal window starts earlier: at a smaller id, or in the same
    document before it."""
    order = np.lexsort((at, ids, hashes))
    h, i, p = hashes[order], ids[order], at[order]
    new = np.concatenate([[True], h[1:] != h[:-1]]) if len(h) else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0)) if len(h) else np.zeros(0, np.int64)
    out = np.zeros(len(h), bool)
    out[order] = (i != i[first]) | (p != p[first])
    return out


def _texts(docs: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """(id, text, base, row) of every row, `row` with its other columns. Rows that share
    an id are one document, in order of their texts: their words are counted from
    `base` on, with a gap between them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.struct(*rest).alias("row"))
    alone, sharing = split_by_id(rows, "id")
    alone = alone.withColumn("base", F.lit(0))
    if sharing is None:
        return alone
    before = Window.partitionBy("id").orderBy("text").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + window).over(before), F.lit(0)).cast("int")
    return alone.unionByName(sharing.withColumn("base", base))


def _repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows whose words also start earlier, as rows (id, start, n):
    the windows that start at words start .. start + n - 1 of the document.

    Earlier means in a document with a smaller id, or before it in the same
    one. Rows without an id or text have no windows. An empty table gives no rows.
    """
    texts = texts.select("id", "text", "base").where("id IS NOT NULL")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // GROUP_BYTES

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words in words_of(batch.column("text"), lower=False):
                _, anchor, value = _anchors(words, window)
                anchor, first = np.unique(anchor, return_index=True)
                found.append((column(batch, "id")[words.row + np.searchsorted(words.first, anchor, "right") - 1], value[first]))
            if found:
                ids, values = (np.concatenate(x) for x in zip(*found))
                yield packed((values % np.uint64(groups)).astype(np.int32), {"ids": ids, "prefixes": values})

    def branching(group: pa.Table) -> pa.Table:
        ids, values = unpacked(group["ids"], np.int64), unpacked(group["prefixes"], np.uint64)
        _, index, counts = np.unique(values, return_inverse=True, return_counts=True)
        kept = counts[index] > 1
        return pa.Table.from_batches([packed(ids[kept], {"prefixes": values[kept]}, "id", pa.int64())])

    shared = (
        texts.mapInArrow(prefixes, "bucket int, ids binary, prefixes binary")
        .groupBy("bucket").applyInArrow(branching, "id long, prefixes binary")
        .groupBy("id").agg(F.collect_list("prefixes").alias("prefixes"))
    )

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefixes")
            for words in words_of(batch.column("text"), lower=False):
                at, _, value = _anchors(words, window)
                known = np.unique(unpacked(lists.slice(words.row, words.rows).flatten(), np.uint64))
                kept = np.isin(value, known)
                at, value = at[kept], value[kept]
                doc = np.searchsorted(words.first, at, "right") - 1
                ids, hashes = column(batch, "id")[words.row + doc], sequence_hashes(words.hash, window)[at]
                at = (at - words.first[doc] + column(batch, "base")[words.row + doc]).astype(np.int32)
                repeat = _later(ids, at, hashes)
                bucket = (value % np.uint64(groups)).astype(np.int32)
                yield packed(bucket[~repeat], {"ids": ids[~repeat], "at": at[~repeat], "hashes": hashes[~repeat]})
                # Decided here; dealt by document, below zero.
                decided = (mix(ids[repeat].astype(np.uint64)) % np.uint64(groups)).astype(np.int32)
                yield packed(-1 - decided, {"ids": ids[repeat], "at": at[repeat], "hashes": hashes[repeat]})

    def deep_nodes(group: pa.Table) -> pa.Table:
        ids, at, hashes = unpacked(group["ids"], np.int64), unpacked(group["at"], np.int32), unpacked(group["hashes"], np.uint64)
        if group["bucket"][0].as_py() >= 0:
            repeat = _later(ids, at, hashes)
            ids, at = ids[repeat], at[repeat]
        ids, start, n = _runs(ids, at)
        return pa.table({"id": ids, "start": start.astype(np.int32), "n": n.astype(np.int32)})

    return (
        texts.join(shared, "id").select("id", "text", "base", "prefixes")
        .mapInArrow(suffixes, "bucket int, ids binary, at binary, hashes binary")
        .groupBy("bucket").applyInArrow(deep_nodes, "id long, start int, n int")
    )


def _stripped(docs: DataFrame, id_column: str, text_column: str, window: int, keep_spacing: bool) -> DataFrame:
    """(id, row, n_words, n_removed, kept_text) for every row. Each text is cut where it
    meets the runs of its document, so no text is looked up by id."""
    texts = _texts(docs, id_column, text_column, window)
    runs = _repeated_windows(texts, window).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, base, starts, lengths in zip(*(batch.column(c) for c in ("text", "base", "starts", "lengths"))):
                text = text.as_py()
                raw = (text or "").encode()
                words = raw.split()  # at ASCII white space only
                totals.append(len(words))
                if not starts.is_valid:
                    removed.append(0)
                    kept.append(text if keep_spacing else b" ".join(words).decode())
                    continue
                edge = np.zeros(len(words) + 1, np.int32)
                begin, length = starts.values.to_numpy() - base.as_py(), lengths.values.to_numpy()
                own = (begin >= 0) & (begin < len(words))  # others are in rows with the same id
                np.add.at(edge, begin[own], 1)
                np.add.at(edge, (begin + length)[own] + window - 1, -1)
                stay = np.cumsum(edge[:-1]) == 0
                removed.append(int(len(words) - stay.sum()))
                if not removed[-1] and keep_spacing:
                    kept.append(text)
                else:
                    kept.append((_with_spacing(raw, stay) if keep_spacing else b" ".join(compress(words, stay.tolist()))).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["id", "row", "n_words", "n_removed", "kept_text"],
            )

    schema = T.StructType([T.StructField("id", T.LongType()), texts.schema["row"], *T._parse_datatype_string("n_words long, n_removed long, kept_text string").fields])
    return texts.join(runs, "id", "left").select("id", "row", "text", "base", "starts", "lengths").mapInArrow(strip, schema)


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, keep_spacing: bool = False
) -> DataFrame:
    """Each document without the words of windows that also start earlier.

    Returns (id, n_words, n_removed, kept_text). Kept words are joined by one
    space, or, with `keep_spacing`, the text keeps its own white space and is
    unchanged where nothing goes. Windows are judged on the input. NULL text
    has no words and gives NULL kept_text with `keep_spacing`, else an empty
    one; rows without an id lose nothing. Rows that share an id count as one
    document, in order of their texts, and each gives a row of its own. Other
    columns are not read.
    """
    found = _stripped(docs.select(id_column, text_column), id_column, text_column, window, keep_spacing)
    return found.select(F.col("id").alias(id_column), "n_words", "n_removed", "kept_text")


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20) -> DataFrame:
    """The rows of `docs` with all their columns, and with their texts cut as
    `remove_repeats` does with `keep_spacing`. A document of nothing else stays, with an
    empty text."""
    found = _stripped(docs, id_column, text_column, window, True)
    return found.select([F.col("kept_text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns])


def _with_spacing(raw: bytes, stay: np.ndarray) -> bytes:
    """The text without the words that go and the white space after them."""
    (words,) = words_of(pa.array([raw.decode()]), lower=False)
    begins = np.append(words.start, len(raw))
    begins[0] = 0
    edge = np.zeros(len(raw) + 1, np.int8)
    change = np.diff(np.concatenate([[False], stay, [False]]).astype(np.int8))
    edge[begins[np.flatnonzero(change == 1)]] += 1
    edge[begins[np.flatnonzero(change == -1)]] -= 1
    return words.data[np.cumsum(edge[:-1]) > 0].tobytes()
