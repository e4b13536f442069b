"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs over all training documents are quantised on a
logarithmic scale. An n-gram of level j is in the filter j times, as (n-gram, 1) to
(n-gram, j); probing for one level after the other until one is missing gives its
count back. The filter is made in segments, one for each group of n-grams, where the
group is counted; only these segments pass the driver on their way to the workers.
It grows with the text and is broadcast in parts of bounded size. A worker looks up
the n-grams of a run of documents in one part after the other, and holds one at a time.

Besides, every text gets an exact additive unigram score. Words with at least one in
`1 / COMMON` of all occurrences, of which there can be no more than `1 / COMMON`, are
looked up in a broadcast table; the others meet their counts in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.words import Words, column, mix, packed, unpacked, words_of
from tripmart.sources.warehouse import cut_lineage

BASE = 1.25
PROBES = 3
BITS_PER_BYTE = 0.75
GROUP_BYTES = 8 << 20
# Bytes of the filter in one broadcast, and of text looked up for each time that a
# worker reads all of several parts.
PART_BYTES, RUN_BYTES = 64 << 20, 32 << 20
# N-grams probed at a time.
PROBED = 1 << 18
COMMON = 2.0**-21
# Weight of the word's own probability beside the counts after its predecessor.
PRIOR = 500.0
# Taken off every pair's count: a pair that was seen once, or only seems so because
# its bits are set by others, says little.
DISCOUNT = 0.75
END = np.uint64(0x5851F42D4C957F2D)


def _level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(BASE) + 1e-9).astype(np.int64)


# Mean of the counts that share a level; 0 for an n-gram never seen.
_ESTIMATES = np.array([0.0] + [np.mean([c for c in range(int(np.ceil(BASE**j - 1e-9)), max(int(np.ceil(BASE ** (j + 1) - 1e-9)), int(np.ceil(BASE**j - 1e-9)) + 1))]) if j < 40 else BASE ** (j + 0.5) for j in range(160)])


def _bits(grams: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places of (n-gram, level) in a segment, one row for each probe."""
    first = mix(grams + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    second = (first >> np.uint64(32)) | np.uint64(1)
    return np.stack([(first + np.uint64(i) * second) % np.uint64(size) for i in range(PROBES)]).astype(np.int64)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, pairs with the token before, first token of each text): the words
    of each text and one end; the token before the first is an end too."""
    first = words.first + np.arange(words.rows + 1)
    tokens = np.insert(words.hash, words.first[1:], END)
    before = np.roll(tokens, 1)
    before[first[:-1]] = END
    return tokens, mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + tokens), first


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The batches, put together until they hold `size` bytes."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


@dataclass
class Model:
    segments: np.ndarray  # place of each bucket's segment in the filter; -1: none
    part: int  # segments in each part of the filter
    common: np.ndarray  # hashes of common words, sorted
    common_counts: np.ndarray
    total: int
    distinct: int
    estimated: float  # total, as the levels give it

    @property
    def groups(self) -> int:
        return len(self.segments) // 2

    def estimate(self, grams: list[np.ndarray], kinds: list[int], parts: list[Broadcast]) -> list[np.ndarray]:
        """Levels of the n-grams in each array (kind 0: words, 1: pairs), by probing."""
        segments = self.segments.astype(np.int32)
        places = np.concatenate([segments[2 * (x % np.uint64(self.groups)).astype(np.int32) + kind] for x, kind in zip(grams, kinds)])
        every, out = np.concatenate(grams), np.zeros(len(places), np.uint8)
        for i, part in enumerate(parts):
            table, own = part.value, np.flatnonzero(places // self.part == i)
            for begin in range(0, len(own), PROBED):
                left, level = own[begin : begin + PROBED], 1
                while len(left) and level < len(_ESTIMATES):
                    bits = _bits(every[left], level, table.shape[1] * 8)
                    found = np.all(table[places[left] % self.part, bits >> 3] >> (bits & 7).astype(np.uint8) & 1, axis=0)
                    left = left[found]
                    out[left] = level
                    level += 1
            if len(parts) > 1 and getattr(part, "_path", None):
                # A broadcast keeps its value once read; without it, it reads anew.
                del table, part._value
        return np.split(out, np.cumsum([len(x) for x in grams])[:-1])

    def log_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))


def fit_language_model(docs: DataFrame) -> tuple[Model, list[Broadcast], DataFrame]:
    """The model of all `docs` (id, text), the parts of its filter, and the exact
    word counts as packed arrays (bucket, hashes, counts)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(1 + size // GROUP_BYTES)
    segment = int(max(size * BITS_PER_BYTE, 1 << 16) // (2 * groups) // 8 + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_tokens(w)[:2] for w in words_of(batch.column("text"))]
            for kind in range(2 * bool(found)):
                grams, counts = np.unique(np.concatenate([x[kind] for x in found]), return_counts=True)
                yield packed((2 * (grams % np.uint64(groups)) + np.uint64(kind)).astype(np.int32), {"hashes": grams, "counts": counts.astype(np.int32)})

    def merge(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        grams, index = np.unique(unpacked(group["hashes"], np.uint64), return_inverse=True)
        counts = np.bincount(index, unpacked(group["counts"], np.int32)).astype(np.int64)
        levels, bits = _level(counts), np.zeros(segment * 8, bool)
        for level in range(1, int(levels.max()) + 1):
            bits[_bits(grams[levels >= level], level, segment * 8).ravel()] = True
        words = bucket % 2 == 0
        return pa.table({
            "bucket": pa.array([bucket], pa.int32()), "segment": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
            "hashes": pa.array([grams.tobytes() if words else b""], pa.binary()), "counts": pa.array([counts.tobytes() if words else b""], pa.binary()),
            "total": pa.array([int(counts.sum()) * words]), "distinct": pa.array([len(grams) * words]), "estimated": pa.array([float(_ESTIMATES[levels].sum()) * words]),
        })

    counted = cut_lineage(
        docs.select("text").mapInArrow(count, "bucket int, hashes binary, counts binary")
        .groupBy("bucket").applyInArrow(merge, "bucket int, segment binary, hashes binary, counts binary, total long, distinct long, estimated double")
    )
    total, distinct, estimated = (x or 0 for x in counted.agg(F.sum("total"), F.sum("distinct"), F.sum("estimated")).first())

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = unpacked(batch.column("counts"), np.int64)
            kept = counts >= max(total * COMMON, 1)
            yield pa.record_batch({"hash": unpacked(batch.column("hashes"), np.uint64)[kept].view(np.int64), "n": counts[kept]})

    places, part = np.full(2 * groups, -1), max(PART_BYTES // segment, 1)
    rows = enumerate(counted.select("bucket", "segment").toLocalIterator())
    parts = []
    for some in batched(rows, part):
        places[[row.bucket for _, row in some]] = [i for i, _ in some]
        table = np.frombuffer(b"".join(row.segment for _, row in some), np.uint8).reshape(-1, segment)
        parts.append(docs.sparkSession.sparkContext.broadcast(table))
    common = counted.select("hashes", "counts").mapInArrow(frequent, "hash long, n long").toArrow()
    hashes, counts = common["hash"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(hashes)
    words = counted.where("bucket % 2 = 0").select((F.col("bucket") / 2).cast("int").alias("bucket"), "hashes", "counts")
    return Model(places, part, hashes[order], counts[order], total, distinct, estimated), parts, words


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Tokens are words without white space, A-Z in lower case, and one end for each
    text, so an empty or NULL text has one token. The model learns from the rows that
    meet `learn_from`. base_score adds up log10((c + 0.1) / (N + 0.1 * (V + 1))) with
    exact counts; score is the log10 probability of the text by the filter's counts of
    word pairs, smoothed with those of words. Repeated rows of one id are scored
    together; rows without an id are left out; other columns are not read.
    """
    keep = docs.where(F.col(id_column).isNotNull())
    texts = lambda rows: rows.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    model, filter_parts, counted = fit_language_model(texts(keep.where(learn_from)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def looked_up(slices: Iterator[Words], together: int) -> Iterator[tuple]:
        """Distinct words of each slice, places of its tokens and pairs, and counts;
        `together` slices share one way through the filter."""
        def distinct(w: Words) -> tuple:
            tokens, pairs, first = _tokens(w)
            (words, at), (pairs, pair_at) = (np.unique(x, return_inverse=True) for x in (tokens, pairs))
            return w.row, first, words, at.astype(np.int32), pairs, pair_at.astype(np.int32)

        # Of a slice only its n-grams are kept, each once, and not its text.
        while found := list(map(distinct, islice(slices, max(together, 1)))):
            levels = shared.value.estimate([grams for x in found for grams in (x[2], x[4])], [0, 1] * len(found), filter_parts)
            for i, (row, first, words, at, _, pair_at) in enumerate(found):
                yield row, first, words, at, pair_at, _ESTIMATES[levels[2 * i]], _ESTIMATES[levels[2 * i + 1]]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        several = len(filter_parts) > 1
        for batch in _runs(batches, RUN_BYTES if several else 0):
            ids, parts, rare = column(batch, "id"), [], []
            for row, first, words, at, pair_at, counts, pair_counts in looked_up(words_of(batch.column("text")), batch.num_rows if several else 1):
                alone = (counts + 0.1) / (m.estimated + 0.1 * (m.distinct + 1))
                before = np.roll(at, 1)
                before[first[:-1]] = np.searchsorted(words, END)
                together = np.minimum(np.maximum(pair_counts[pair_at] - DISCOUNT, 0), counts[before])
                logs = np.log10((together + PRIOR * alone[at]) / (counts[before] + PRIOR))
                place = np.minimum(np.searchsorted(m.common, words), max(len(m.common) - 1, 0))
                common = m.common[place] == words if len(m.common) else np.zeros(len(words), bool)
                exact = np.where(common, m.log_probability(m.common_counts[place]) if len(m.common) else 0.0, 0.0)
                total = lambda x: np.add.reduceat(x, first[:-1])
                parts.append((np.diff(first), total(common[at].astype(np.int64)), total(exact[at]), total(logs)))
                other = np.flatnonzero(~common[at])
                rare.append((ids[row + np.searchsorted(first, other, "right") - 1], words[at[other]]))
            if parts:
                n, known, base, logs = (np.concatenate(x) for x in zip(*parts))
                none = lambda kind: pa.nulls(len(n), kind)
                yield pa.record_batch({"id": ids, "n_tokens": n, "n_known": known, "base": base, "score": logs, "bucket": none(pa.int32()), "ids": none(pa.binary()), "hashes": none(pa.binary())})
                owners, hashes = (np.concatenate(x) for x in zip(*rare))
                lists = packed((hashes % np.uint64(max(m.groups, 1))).astype(np.int32), {"ids": owners, "hashes": hashes})
                none = lambda kind: pa.nulls(lists.num_rows, kind)
                yield pa.record_batch({"id": none(pa.int64()), "n_tokens": none(pa.int64()), "n_known": none(pa.int64()), "base": none(pa.float64()), "score": none(pa.float64()), **{c: lists.column(c) for c in lists.schema.names}})

    scored = cut_lineage(texts(keep).mapInArrow(score, "id long, n_tokens long, n_known long, base double, score double, bucket int, ids binary, hashes binary"))

    def look_up(rare: pa.Table, counts: pa.Table) -> pa.Table:
        ids, tokens = unpacked(rare["ids"], np.int64), unpacked(rare["hashes"], np.uint64)
        hashes, n = unpacked(counts["hashes"], np.uint64), unpacked(counts["counts"], np.int64)
        found = np.zeros(len(tokens), np.int64)
        if len(hashes):
            place = np.minimum(np.searchsorted(hashes, tokens), len(hashes) - 1)
            found = np.where(hashes[place] == tokens, n[place], 0)
        owner, at = np.unique(ids, return_inverse=True)
        known = np.bincount(at, found > 0, len(owner)).astype(np.int64)
        return pa.table({"id": owner, "n_tokens": np.zeros(len(owner), np.int64), "n_known": known, "base": np.bincount(at, shared.value.log_probability(found), len(owner)).astype(float), "score": np.zeros(len(owner))})

    schema = "id long, n_tokens long, n_known long, base double, score double"
    rare = scored.where("bucket IS NOT NULL").select("bucket", "ids", "hashes").groupBy("bucket").cogroup(counted.groupBy("bucket")).applyInArrow(look_up, schema)
    return (
        scored.where("id IS NOT NULL").select("id", "n_tokens", "n_known", "base", "score").union(rare).groupBy("id")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(model.total).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))
        .withColumnRenamed("id", id_column)
    )
