"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Its `TOKENS` minwise hashes stand for
the set: two documents agree in each with a probability equal to their Jaccard
similarity. In each of several independent trees a document goes down every
branch whose token it holds and the node has chosen; nodes choose so few tokens
that documents at the threshold share one branch per level on average, and less
similar ones soon part. Nodes of few documents are compared exhaustively; large
ones branch further. The deeper they go, the more often a pair parts in a tree, so
their documents enter further trees: at every depth, a pair at the threshold shares
a node with a probability of at least `RECALL`.

Copies would share all branches for ever. Equal sets are therefore joined first,
and large nodes compare all their members with a few leaders. Documents that are then
still apart from most of their node are compared with all of it, block by block, on
their full shingle sets; a pair of blocks gives no more links than it takes to connect
its documents, as only components are asked for. Nodes too large for that branch
further. All other links are confirmed on the full shingle sets, too.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.words import column, mix, sequence_hashes, unpacked, words_of
from tripmart.sources.warehouse import cut_lineage

TOKENS = 64
# Trees at least, and the share of pairs at the threshold that must meet in some tree.
TREES = 16
RECALL = 0.99
FIRST_DEPTH = 3
# Largest node whose pairs are listed, and largest one that is compared in blocks.
SMALL_NODE = 32
LARGE_NODE = 1 << 15
# Documents and shingles of a block, and shingles counted at a time.
BLOCK_DOCUMENTS, BLOCK_SHINGLES, COUNTED = 1024, 1 << 19, 4096
LEADERS = 8
# Standard errors below the threshold at which minwise tokens rule out a pair.
ERRORS = 4

_random = np.random.default_rng(9)
_XOR = _random.integers(0, 1 << 63, TOKENS, dtype=np.uint64)
_FACTOR = _random.integers(0, 1 << 62, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _random.integers(0, 1 << 63, TOKENS, dtype=np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted. Text of fewer words
    than a shingle has its whole sequence as one; without words, none."""
    for words in words_of(texts):
        shingles, counts, first = sequence_hashes(words.hash, size), words.counts, words.first
        short = {n: sequence_hashes(words.hash, n) for n in set(counts[(counts > 0) & (counts < size)].tolist())}
        for n, begin in zip(counts.tolist(), first.tolist()):
            if n >= size:
                yield np.unique(shingles[begin : begin + n - size + 1])
            else:
                yield mix(short[n][begin : begin + 1] + np.uint64(n)) if n else shingles[:0]


def _trees(depth: int, share: float) -> int:
    """Trees in which a pair of similarity `share` has a common node at `depth` with
    a probability of `RECALL`, but at least `TREES`."""
    common = np.arange(TOKENS + 1)
    weights = np.array([math.comb(TOKENS, n) * share**n * (1 - share) ** (TOKENS - n) for n in common.tolist()])
    # Probability that a pair with so many common tokens has parted in one tree.
    parted = np.zeros(TOKENS + 1)
    for _ in range(depth):
        parted = (1 - (1 - parted) / max(share * TOKENS, 1)) ** common
    trees = TREES
    while weights @ parted**trees > 1 - RECALL and weights[1:] @ parted[1:] ** trees > 1e-9:
        trees += 1
    return trees


def _walk(tokens: np.ndarray, trees: range, depth: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """(document, node at `depth`) for the documents with these tokens in `trees`."""
    doc = np.repeat(np.arange(len(tokens)), len(trees))
    paths = np.tile(mix(np.arange(trees.start, trees.stop, dtype=np.uint64) + _XOR[0]), len(tokens))
    for _ in range(depth):
        docs, below = [doc[:0]], [paths[:0]]
        for begin in range(0, len(doc), 4096):
            own = doc[begin : begin + 4096]
            at, nodes = _branches(paths[begin : begin + 4096], tokens[own], share)
            docs.append(own[at])
            below.append(nodes)
        doc, paths = np.concatenate(docs), np.concatenate(below)
    return doc, paths


def _branches(paths: np.ndarray, tokens: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """For node i with document tokens[i], the branches that it takes: (i,
    node below). Of all tokens a node chooses one in share * TOKENS."""
    hashed = mix(paths[:, None] ^ mix(tokens.astype(np.uint64) ^ _PLACE))
    at, place = np.nonzero(hashed < np.uint64(2**64 / (share * TOKENS)))
    return at, mix(hashed[at, place] + np.uint64(1))


def _profiles(docs: DataFrame, shingle: int, share: float) -> DataFrame:
    """(id, n, low, high, tokens, sketch, nodes): size and fingerprint of the
    shingle set, its minwise tokens, the last bit of each of them, and its nodes at
    the first depth."""
    trees = _trees(FIRST_DEPTH, share)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                sets = list(shingle_sets(part.column("text"), shingle))
                sizes = np.array([len(x) for x in sets])
                full = np.flatnonzero(sizes)
                low, high = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                tokens, nodes = np.zeros((len(sets), TOKENS), np.uint32), [[] for _ in sets]
                if len(full):
                    values, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                    low[full], high[full] = np.add.reduceat(mix(values), starts), np.add.reduceat(mix(values ^ _XOR[0]), starts)
                    for i in range(TOKENS):
                        tokens[full, i] = np.minimum.reduceat((values ^ _XOR[i]) * _FACTOR[i], starts) >> np.uint64(32)
                    doc, paths = _walk(tokens[full], range(trees), FIRST_DEPTH, share)
                    doc = full[doc]
                    order = np.argsort(doc, kind="stable")
                    nodes = np.split(paths[order].view(np.int64), np.cumsum(np.bincount(doc, minlength=len(sets)))[:-1])
                yield pa.record_batch({
                    "id": part.column("id"), "n": pa.array(sizes, pa.int64()), "low": low.view(np.int64), "high": high.view(np.int64),
                    "tokens": pa.array([x.tobytes() for x in tokens], pa.binary()),
                    "sketch": np.packbits((tokens & 1).astype(bool), axis=1).view(np.int64).ravel(), "nodes": pa.array(nodes, pa.list_(pa.int64())),
                })

    return docs.mapInArrow(profile, "id long, n long, low long, high long, tokens binary, sketch long, nodes array<long>")


def _least(percent: float) -> float:
    """Tokens that agree, `ERRORS` standard errors below a similarity of `percent`."""
    share = percent / 100
    return (share - ERRORS * (share * (1 - share) / TOKENS) ** 0.5) * TOKENS


def _alike(a: str, b: str, percent: float) -> Column:
    """Whether two sketches allow for a similarity of `percent`: tokens that do not
    agree differ in their last bit half of the time. The share of differing bits may
    lie `ERRORS` standard errors above what is expected."""
    share = (1 - percent / 100) / 2
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= TOKENS * share + ERRORS * (TOKENS * share * (1 - share)) ** 0.5


def _close(pairs: DataFrame, sets: DataFrame, percent: float) -> DataFrame:
    """The distinct pairs (a, b), a < b, whose tokens allow for a similarity of
    `percent`."""
    least = _least(percent)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (unpacked(batch.column(x), np.uint32).reshape(-1, TOKENS) for x in ("tokens_a", "tokens_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))

    sized = sets.select("id", "n", "tokens")
    return (
        pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        .join(sized.toDF("a", "n_a", "tokens_a"), "a").join(sized.toDF("b", "n_b", "tokens_b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select("a", "b", "tokens_a", "tokens_b").mapInArrow(close, "a long, b long")
    )


def _confirmed(close: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(shingle_sets(batch.column("text_a"), shingle), shingle_sets(batch.column("text_b"), shingle)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return cut_lineage(
        close.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")
    )


def _pairs_within(nodes: DataFrame, percent: float) -> DataFrame:
    """All pairs a < b with similar sketches that share a node, each once however
    many they share."""
    own = nodes.groupBy("id").agg(F.collect_list("node").alias("own"))
    sides = nodes.select("node", "id", "sketch").join(own, "id")
    once = F.array_min(F.array_intersect("own_a", "own_b")) == F.col("node")
    return (
        sides.toDF("a", "node", "sketch_a", "own_a").join(sides.toDF("b", "node", "sketch_b", "own_b"), "node")
        .where((F.col("a") < F.col("b")) & _alike("sketch_a", "sketch_b", percent) & once).select("a", "b")
    )


def _pairs_with_leaders(members: DataFrame, leaders: DataFrame, percent: float) -> DataFrame:
    """Each member a with every leader b of any of its nodes, if their sketches are
    similar. Nodes of one group have mostly the same leaders, so these are
    gathered by member before there is a row for each pair."""
    by_node = leaders.groupBy("node").agg(F.collect_list(F.struct("b", "sketch_b")).alias("leaders"))
    met = (
        members.join(by_node, "node").groupBy(F.col("id").alias("a"), "sketch")
        .agg(F.array_distinct(F.flatten(F.collect_list("leaders"))).alias("leaders"))
    )
    return met.select("a", "sketch", F.inline("leaders")).where((F.col("a") != F.col("b")) & _alike("sketch", "sketch_b", percent)).select("a", "b")


def _shared_nodes(nodes: DataFrame) -> DataFrame:
    """(node, id, sketch, size) of nodes with two documents or more."""
    nodes = nodes.distinct()
    return cut_lineage(nodes.join(nodes.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node"))


def _unconnected(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members (node, id, apart) of the nodes that hold more than one component. `apart`
    are those outside the node's largest component."""
    placed = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = placed.groupBy("node", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), F.sum("n").alias("size")).where("parts > 1")
    return cut_lineage(placed.join(main, "node").select("node", "id", "size", (F.col("component") != F.col("main.component")).alias("apart")))


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set in `left` with each in `right`."""
    sides = [np.concatenate(x) for x in (left, right)]
    shared = np.intersect1d(*sides)
    common = np.zeros((len(left), len(right)), np.float32)
    places = []
    for sets, values in zip((left, right), sides):
        doc = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        at = np.minimum(np.searchsorted(shared, values), max(len(shared) - 1, 0))
        held = shared[at] == values if len(shared) else np.zeros(len(values), bool)
        order = np.argsort(at[held], kind="stable")
        places.append((doc[held][order], at[held][order]))
    for begin in range(0, len(shared), COUNTED):
        a, b = (np.zeros((len(x), COUNTED), np.float32) for x in (left, right))
        for matrix, (doc, at) in zip((a, b), places):
            first, last = np.searchsorted(at, [begin, begin + COUNTED])
            matrix[doc[first:last], at[first:last] - begin] = 1
        common += a @ b.T
    return common


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (row, column) of a matrix that connect all that its links connect."""
    open_rows, open_columns = linked.any(axis=1), linked.any(axis=0)
    rows, columns = [], []
    while open_rows.any():
        reached = np.array([open_rows.argmax()])
        open_rows[reached] = False
        while len(reached):
            new = np.flatnonzero(linked[reached].any(axis=0) & open_columns)
            open_columns[new] = False
            rows.append(reached[linked[np.ix_(reached, new)].argmax(axis=0)] if len(new) else new)
            columns.append(new)
            if not len(new):
                break
            reached = np.flatnonzero(linked[:, new].any(axis=1) & open_rows)
            open_rows[reached] = False
            if len(reached):
                rows.append(reached)
                columns.append(new[linked[np.ix_(reached, new)].argmax(axis=1)])
    return (np.concatenate(rows), np.concatenate(columns)) if rows else (np.zeros(0, int), np.zeros(0, int))


def _links_in_blocks(placed: DataFrame, sizes: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) of the nodes' documents that stand apart with all documents of
    their nodes, as far as they connect any."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array([x.tobytes() for x in shingle_sets(batch.column("text"), shingle)], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for both in batch.column("both"):
                blocks: dict[int, list] = {}
                for doc in both.values.to_pylist():
                    blocks.setdefault(doc["block"], []).append((doc["id"], np.frombuffer(doc["shingles"], np.uint64)))
                left, right = (list(blocks.values()) * 2)[:2] if len(blocks) == 1 else blocks.values()
                (ids_a, a), (ids_b, b) = zip(*left), zip(*right)
                common = _common(a, b)
                union = np.array([len(x) for x in a])[:, None] + np.array([len(x) for x in b]) - common
                linked = (100 * common >= percent * union) & (np.array(ids_a)[:, None] != np.array(ids_b))
                i, j = _spanning(linked)
                yield pa.record_batch({"a": np.array(ids_a, np.int64)[i], "b": np.array(ids_b, np.int64)[j]})

    rows = placed.join(sizes.select("id", "n"), "id")
    # Blocks of those apart come first; a pair of blocks needs one of them.
    count = F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES))
    blocks = rows.groupBy("node", "apart").agg(count.alias("blocks")).groupBy("node").agg(
        F.coalesce(F.sum(F.when(F.col("apart"), F.col("blocks"))), F.lit(0)).alias("first"), F.sum("blocks").alias("all")
    )
    place = F.xxhash64("id")
    own = F.when(F.col("apart"), F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, F.greatest(F.col("all") - F.col("first"), F.lit(1))))
    partners = F.when(F.col("apart"), F.sequence(F.lit(0), F.col("all") - 1)).otherwise(F.sequence(F.lit(0), F.col("first") - 1))
    dealt = rows.join(blocks, "node").select("node", "id", own.alias("block"), F.explode(partners).alias("partner"))
    sets = texts.join(placed.select("id").distinct(), "id", "left_semi").mapInArrow(read, "id long, shingles binary")
    met = dealt.join(sets, "id").groupBy("node", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    return met.agg(F.collect_list(F.struct("block", "id", "shingles")).alias("both")).select("both").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every document.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Documents are linked when 100 * intersection >= percent * union of their
    shingle sets; component_id is the smallest id reachable by links and `kept`
    marks that document. Documents without words or text link with nothing.
    Rows without an id are left out; repeated rows of one id give one row; other
    columns are not read.
    """
    share = percent / 100
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    profiles = cut_lineage(_profiles(texts, shingle, share))
    key = ["n", "low", "high"]
    sets = cut_lineage(
        profiles.where("n > 0").groupBy(*key)
        .agg(F.min(F.struct("id", "tokens", "sketch", "nodes")).alias("first")).select(*key, "first.*")
    )
    open_nodes = _shared_nodes(sets.select(F.explode("nodes").alias("node"), "id", "sketch"))
    texts = cut_lineage(texts.join(open_nodes.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                part = batch.slice(begin, 4096)
                tokens = unpacked(part.column("tokens"), np.uint32).reshape(-1, TOKENS)
                at, paths = _branches(column(part, "node").view(np.uint64), tokens, share)
                yield pa.record_batch({"node": paths.view(np.int64), "id": column(part, "id")[at], "sketch": column(part, "sketch")[at]})

    def in_new_trees(trees: range, depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin in range(0, batch.num_rows, 256):
                    part = batch.slice(begin, 256)
                    at, paths = _walk(unpacked(part.column("tokens"), np.uint32).reshape(-1, TOKENS), trees, depth, share)
                    yield pa.record_batch({"node": paths.view(np.int64), "id": column(part, "id")[at], "sketch": column(part, "sketch")[at]})

        return enter

    links, depth, trees = None, FIRST_DEPTH, _trees(FIRST_DEPTH, share)
    while True:
        large = open_nodes.where(F.col("size") > SMALL_NODE)
        leaders = large.groupBy("node", F.pmod(F.xxhash64("id"), F.lit(LEADERS))).agg(F.min(F.struct(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))).alias("leader")).select("node", "leader.*")
        pairs = _pairs_within(open_nodes.where(F.col("size") <= SMALL_NODE), percent).union(_pairs_with_leaders(large, leaders, percent))
        found = _confirmed(_close(pairs, sets, percent), texts, shingle, percent)
        links = found if links is None else links.union(found)
        components = connected_components(links)
        placed = _unconnected(large.select("node", "id"), components)
        if placed.isEmpty():
            break
        links = links.union(cut_lineage(_links_in_blocks(placed.where(F.col("size") <= LARGE_NODE), sets, texts, shingle, percent)))
        rest = placed.where(F.col("size") > LARGE_NODE)
        if rest.isEmpty():
            components = connected_components(links)
            break
        tokens = sets.select("id", "tokens", "sketch")
        nodes = rest.select("node", "id").join(tokens, "id").select("node", "id", "tokens", "sketch").mapInArrow(below, "node long, id long, sketch long")
        depth, entered = depth + 1, trees
        trees = _trees(depth, share)
        if trees > entered:
            rows = tokens.join(rest.select("id").distinct(), "id", "left_semi")
            nodes = nodes.union(rows.mapInArrow(in_new_trees(range(entered, trees), depth), "node long, id long, sketch long"))
        open_nodes = _shared_nodes(nodes)

    joined = (
        profiles.select("id", *key).dropDuplicates(["id"]).join(sets.select(*key, F.col("id").alias("first")), key, "left")
        .join(components.toDF("first", "component"), "first", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
    )
    return joined.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_column)
