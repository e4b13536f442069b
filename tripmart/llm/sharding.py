"""Shards from a hierarchical weighted hash tree.

A document descends regions, racks and shards. At each node every child draws
-ln(u) / weight with u hashed from the document's id and the child's name, and the
smallest draw wins. A child is chosen in proportion to its weight, and a changed
weight changes one draw only: documents move into or out of the subtree whose weight
changed, never between others. All of it is built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACK, REGION = 4, 8
# Parts of a shard that number their documents side by side.
SLOT_PARTS = 1024

Tree = dict[str, dict[str, dict[int, float]]]


def shard_tree(shards: int, added: int = 0) -> Tree:
    """Shards of equal weight in racks of 4 and regions of 8; `added` shards
    follow, each in a region of its own, so that they take documents without
    moving any between the others."""
    tree: Tree = {}
    for s in range(shards):
        tree.setdefault(f"region-{s // REGION}", {}).setdefault(f"rack-{s // RACK}", {})[s] = 1.0
    for s in range(shards, shards + added):
        tree[f"region-of-{s}"] = {f"rack-of-{s}": {s: 1.0}}
    return tree


def _winner(key: Column, weights: dict, kind: str) -> Column:
    """Place of the child with the smallest draw."""
    def draw(name: object) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{kind}/{name}")), 11)
        return -F.log((hashed + 0.5) / float(1 << 53))

    draws = [F.struct((draw(name) / F.lit(float(w))).alias("draw"), F.lit(i).alias("child")) for i, (name, w) in enumerate(weights.items()) if w > 0]
    return F.array_min(F.array(*draws))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key under `tree` (region, rack, shard and weight)."""
    def pick(place: Column, options: list[Column]) -> Column:
        return reduce(lambda rest, i: F.when(place == i, options[i]).otherwise(rest), range(len(options) - 1), options[-1])

    def within(racks: dict) -> Column:
        shards = [pick(_winner(key, rack, "shard"), [F.lit(s) for s in rack]) for rack in racks.values()]
        return pick(_winner(key, {name: sum(rack.values()) for name, rack in racks.items()}, "rack"), shards)

    regions = {name: sum(sum(rack.values()) for rack in racks.values()) for name, racks in tree.items()}
    return pick(_winner(key, regions, "region"), [within(racks) for racks in tree.values()])


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, law, shard, slot, grown_shard) for every row.

    size is the text's UTF-8 bytes plus 8 (NULL text has none and the checksum of
    an empty one). law is 'key': id and shard count decide. slot numbers a shard's
    documents from 0 without gaps; grown_shard is the shard with one more of them.
    Repeated rows share a shard and have slots of their own; a NULL id is hashed
    like any other value. Other columns are not read.
    """
    raw = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    key = F.col("id")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    rows = rows.select("*", shard_of(key, shard_tree(shards)).alias("shard"), shard_of(key, shard_tree(shards, 1)).alias("grown_shard"), F.pmod(F.xxhash64(key), F.lit(SLOT_PARTS)).alias("part"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    return (
        rows.withColumn("place", place).join(offsets, ["shard", "part"])
        .select(F.col("id").alias(id_column), "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard")
    )
