"""Lineage of build nodes: edges, layers and transitive walks.

Nodes carry `depends_on` lists. Edges run from a dependency to its
dependent. Walks go block by block: a round follows the edges inside blocks of
nodes to their end, then crosses to other blocks, and drops what was already
visited (so cycles end the walk). Each round's findings are written to the
shared folder, so deep graphs take few jobs and plans stay short.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tripmart.sources.warehouse import cut_lineage, run_dir

# Nodes of a block, whose inner edges one task follows in memory.
NODES_PER_BLOCK = 200_000


def edges(nodes: DataFrame) -> DataFrame:
    """Distinct (source, target): target is a node, source an entry of its
    depends_on. Entries naming no node are kept."""
    return (
        nodes.select(F.explode("depends_on").alias("source"), F.col("id").alias("target"))
        .filter(F.col("source").isNotNull())
        .distinct()
    )


def layer(resource_type: Column, name: Column, path: Column, fqn: Column) -> Column:
    """A node's layer: sources and seeds by type; else the first rule that
    holds over the lower-cased path or '/'-joined fqn, and the name prefix."""
    def text_has(word: str) -> Column:
        return F.lower(path).contains(word) | F.lower(F.array_join(fqn, "/")).contains(word)

    return (
        F.when(resource_type == "source", "source")
        .when(resource_type == "seed", "seed")
        .when(text_has("raw") | name.startswith("raw_"), "raw")
        .when(text_has("staging") | name.startswith("stg_"), "staging")
        .when(text_has("intermediate") | name.startswith("int_"), "intermediate")
        .when(text_has("marts") & name.startswith("dim_"), "marts_dim")
        .when(text_has("marts") & name.startswith("fct_"), "marts_fact")
        .when(text_has("marts"), "marts")
        .otherwise("unknown")
    )


def node_layers(nodes: DataFrame, edge_list: DataFrame | None = None) -> DataFrame:
    """Every node with its layer and the sorted ids of its dependents.
    `edge_list` is `edges(nodes)` when the caller already has it."""
    e = edges(nodes) if edge_list is None else edge_list
    dependents = e.groupBy(F.col("source").alias("id")).agg(
        F.array_sort(F.collect_set("target")).alias("dependents")
    )
    return (
        nodes.select("id", layer(F.col("resource_type"), F.col("name"), F.col("path"), F.col("fqn")).alias("layer"))
        .join(dependents, "id", "left")
        .select("id", "layer", F.coalesce("dependents", F.array().cast("array<string>")).alias("dependents"))
    )


def _placed(links: DataFrame, places: DataFrame, nodes_per_block: int) -> DataFrame:
    """Distinct links with the block of each end: (src, dst, block, next_block).

    Blocks are runs of `places(id)` in its row order; other ids are dealt by hash.
    """
    ids = (places.select("id", F.monotonically_increasing_id().alias("place")).where("id IS NOT NULL")
           .groupBy("id").agg(F.min("place").alias("place")))
    count = max(1, -(-ids.count() // nodes_per_block))
    blocks = ids.repartitionByRange(count, "place").select("id", F.spark_partition_id().alias("at"))
    out = links.where("src IS NOT NULL AND dst IS NOT NULL").select("src", "dst").distinct()
    for end, name in (("src", "block"), ("dst", "next_block")):
        out = out.join(blocks.select(F.col("id").alias(end), F.col("at").alias(name)), end, "left")
        out = out.withColumn(name, F.coalesce(name, F.pmod(F.hash(end), F.lit(count))))
    # Side by side, so that a round reads little but the blocks it needs.
    return out.select("src", "dst", "block", "next_block").hint("rebalance", "block").sortWithinPartitions("block")


def _block_walk():
    """A function that finds the ids of one block newly reached within it. A row without
    `src` names an id reached before, one without `dst` an id that the walk arrives at."""
    def walk(rows: pa.Table) -> pa.Table:
        links, seen, arrived = defaultdict(list), set(), set()
        for src, dst in zip(rows["src"].to_pylist(), rows["dst"].to_pylist()):
            if src is None:
                seen.add(dst)
            elif dst is None:
                arrived.add(src)
            else:
                links[src].append(dst)
        found = list(arrived - seen)
        seen |= arrived
        for node in found:  # grows as it is read
            new = [x for x in links.get(node, ()) if x not in seen]
            seen.update(new)
            found += new
        return pa.table({"id": pa.array(found, pa.string()), "block": pa.array([rows["block"][0].as_py()] * len(found), pa.int32())})

    return walk


def reachable(links: DataFrame, start: Column | str, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
              places: DataFrame | None = None, nodes_per_block: int = NODES_PER_BLOCK) -> DataFrame:
    """Ids reachable from `start` in one or more steps over `links(src, dst)`,
    each once, the start excluded even on a cycle: (id).

    Ids are dealt into blocks of bounded size, in the row order of `places(id)`, or of
    the links. A round follows the links inside each block that the walk has arrived at
    to their end, however long the path, then takes one step over the links that leave
    these blocks. So the number of rounds is that of the changes of block on a path,
    not of its links: few where related nodes stand near each other, and never more
    than the path is long. Any order gives the same ids.

    Only blocks with arrivals are read and shuffled. Links between blocks meet the ids
    just found, which are broadcast if they are small.
    """
    spark = links.sparkSession
    start_id = (F.lit(start) if isinstance(start, str) else start).cast("string")
    links = cut_lineage(_placed(links, links.select(F.col("src").alias("id")) if places is None else places, nodes_per_block))
    folder = run_dir(spark, "visited")
    columns = "id string, block int"
    spark.createDataFrame([], columns).write.parquet(f"{folder}/round=0")
    arrived = cut_lineage(links.where(F.col("src") == start_id).select(F.col("dst").alias("id"), F.col("next_block").alias("block")))
    number = 0
    while active := [r.block for r in arrived.select("block").distinct().collect()]:
        number += 1
        own = links.where(F.col("block").isin(active))
        inside = F.col("block") == F.col("next_block")
        before = spark.read.schema(columns).parquet(folder).where(F.col("block").isin(active))
        rows = (own.where(inside).select("block", "src", "dst")
                .unionByName(before.selectExpr("block", "CAST(NULL AS string) AS src", "id AS dst"))
                .unionByName(arrived.selectExpr("block", "id AS src", "CAST(NULL AS string) AS dst")))
        rows.groupBy("block").applyInArrow(_block_walk(), columns).write.parquet(f"{folder}/round={number}")
        found = broadcast_if_small(spark.read.schema(columns).parquet(f"{folder}/round={number}").select(F.col("id").alias("src")), max_broadcast_rows)
        arrived = cut_lineage(own.where(~inside).join(found, "src", "left_semi")
                              .select(F.col("dst").alias("id"), F.col("next_block").alias("block")).distinct())
    return spark.read.schema(columns).parquet(folder).select("id").where(F.col("id") != start_id)


def upstream(nodes: DataFrame, start, edge_list: DataFrame | None = None) -> DataFrame:
    """All ancestors of a node: ids reached by following depends_on.
    `edge_list` is `edges(nodes)` when the caller already has it."""
    e = edges(nodes) if edge_list is None else edge_list
    return reachable(e.select(F.col("target").alias("src"), F.col("source").alias("dst")), start, places=nodes)


def downstream(nodes: DataFrame, start, edge_list: DataFrame | None = None) -> DataFrame:
    """All descendants of a node: nodes reached by following dependents.
    `edge_list` is `edges(nodes)` when the caller already has it."""
    e = edges(nodes) if edge_list is None else edge_list
    found = reachable(e.select(F.col("source").alias("src"), F.col("target").alias("dst")), start, places=nodes)
    return found.join(nodes.select("id"), "id", "left_semi")


def select_nodes(nodes: DataFrame, node: str, direction: str = "both") -> DataFrame:
    """A node with its ancestors ('upstream'), descendants ('downstream'),
    both or neither: (id, relation). An id on both sides is 'upstream';
    an unknown node gives no rows."""
    if direction not in ("both", "up", "down", "none"):
        raise ValueError(f"unknown direction {direction!r}")
    present = nodes.filter(F.col("id") == node).select("id")
    parts = [present.select("id", F.lit("self").alias("relation"))]
    # Both walks read the same edge list: derive and write it once.
    shared = cut_lineage(edges(nodes)) if direction == "both" else None
    if direction in ("both", "up"):
        parts.append(upstream(nodes, node, shared).select("id", F.lit("upstream").alias("relation")))
    if direction in ("both", "down"):
        parts.append(downstream(nodes, node, shared).select("id", F.lit("downstream").alias("relation")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.when(F.col("relation") == "self", 0).when(F.col("relation") == "upstream", 1).otherwise(2)
    best = out.groupBy("id").agg(F.min(F.struct(rank.alias("r"), F.col("relation"))).alias("b")).select(
        "id", F.col("b.relation").alias("relation")
    )
    # Nothing at all for a node that is not in the table.
    known = nodes.filter(F.col("id") == node).agg(F.count(F.lit(1))).scalar()
    return best.filter(known > 0)


__all__ = ["downstream", "edges", "layer", "node_layers", "reachable", "select_nodes", "upstream"]
