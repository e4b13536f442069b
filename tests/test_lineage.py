"""Lineage edges, layers, walks on cyclic graphs, selections and impact."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.operators import lineage
from tripmart.plans.impact import impact_of_change
from tripmart.sources.warehouse import cut_lineage

NODE_SCHEMA = "id string, name string, resource_type string, path string, fqn array<string>, depends_on array<string>"


def graph(spark):
    nodes = [
        ("source.trips", "trips", "source", "models/sources.yml", ["p", "landing", "trips"], []),
        ("model.raw_trips", "raw_trips", "model", "models/raw/raw_trips.sql", ["p", "raw", "raw_trips"], ["source.trips"]),
        ("model.stg_trips", "stg_trips", "model", "models/Staging/stg_trips.sql", ["p", "staging", "stg_trips"],
         ["model.raw_trips", "model.raw_trips"]),
        ("model.int_trips_enriched", "int_trips_enriched", "model", "models/intermediate/x.sql", ["p", "x"],
         ["model.stg_trips"]),
        ("model.fct_trips", "fct_trips", "model", "models/marts/core/fct_trips.sql", ["p", "marts"],
         ["model.int_trips_enriched", "missing.node"]),
        ("model.dim_location", "dim_location", "model", "models/marts/core/dim_location.sql", ["p", "marts"],
         ["model.stg_trips"]),
        ("seed.vendors", "seed_vendors", "seed", "seeds/v.csv", ["p", "seeds"], []),
        ("model.dim_vendor", "dim_vendor", "model", "models/marts/core/dim_vendor.sql", ["p", "marts"], ["seed.vendors"]),
        ("model.odd", "odd", "model", "Legacy/odd.sql", ["p", "legacy"], []),
    ]
    return spark.createDataFrame(nodes, NODE_SCHEMA)


def test_edges_and_layers(spark):
    g = graph(spark)
    assert lineage.edges(g).count() == 7
    layers = {r.id: (r.layer, r.dependents) for r in lineage.node_layers(g).collect()}
    assert layers["model.stg_trips"] == ("staging", ["model.dim_location", "model.int_trips_enriched"])
    assert layers["model.fct_trips"][0] == "marts_fact" and layers["model.dim_vendor"][0] == "marts_dim"
    assert layers["model.odd"] == ("unknown", [])
    assert layers["source.trips"][0] == "source" and layers["seed.vendors"][0] == "seed"


def test_walks(spark):
    g = graph(spark)
    down = {r.id for r in lineage.downstream(g, "model.stg_trips").collect()}
    assert down == {"model.int_trips_enriched", "model.fct_trips", "model.dim_location"}
    up = {r.id for r in lineage.upstream(g, "model.fct_trips").collect()}
    assert up == {"model.int_trips_enriched", "model.stg_trips", "model.raw_trips", "source.trips", "missing.node"}


def test_cycles_end_and_exclude_start(spark):
    nodes = [(f"n{i}", f"n{i}", "model", "models/x.sql", ["p"], [f"n{(i - 1) % 5}"]) for i in range(5)]
    g = spark.createDataFrame(nodes, NODE_SCHEMA)
    assert {r.id for r in lineage.downstream(g, "n0").collect()} == {"n1", "n2", "n3", "n4"}
    assert {r.id for r in lineage.upstream(g, "n0").collect()} == {"n1", "n2", "n3", "n4"}


def test_long_chain_needs_many_rounds(spark):
    n = 40
    nodes = [(f"c{i:03d}", f"c{i}", "model", "models/x.sql", ["p"], [f"c{i - 1:03d}"] if i else []) for i in range(n)]
    g = spark.createDataFrame(nodes, NODE_SCHEMA)
    assert lineage.downstream(g, "c000").count() == n - 1


def test_select_directions(spark):
    g = graph(spark)
    both = {r.id: r.relation for r in lineage.select_nodes(g, "model.stg_trips", "both").collect()}
    assert both["model.stg_trips"] == "self" and both["model.raw_trips"] == "upstream"
    assert both["model.fct_trips"] == "downstream"
    assert {r.id for r in lineage.select_nodes(g, "model.stg_trips", "none").collect()} == {"model.stg_trips"}
    assert lineage.select_nodes(g, "missing.node", "both").count() == 0


def test_impact_severity(spark):
    g = graph(spark)
    high = impact_of_change(g, "source.trips", {"added": [], "removed": ["x"], "type_changed": []})
    assert {r.severity for r in high.models.collect()} == {"high"}
    assert high.models.count() == 5
    low = impact_of_change(g, "source.trips", {"added": [], "removed": [], "type_changed": []})
    assert {r.severity for r in low.models.collect()} == {"low"} and not low.has_changes


def test_large_graph_path_gives_the_same_walk(spark):
    nodes = [(f"n{i:03d}", f"n{i}", "model", "models/x.sql", ["p"], [f"n{i // 2:03d}"] + ([f"n{i // 3:03d}"] if i % 5 == 0 else []))
             for i in range(1, 120)] + [("n000", "n0", "model", "models/x.sql", ["p"], ["n077"])]
    g = spark.createDataFrame(nodes, NODE_SCHEMA)
    e = lineage.edges(g)
    links = e.select(F.col("source").alias("src"), F.col("target").alias("dst"))
    small = {r.id for r in lineage.reachable(links, "n005").collect()}
    large = {r.id for r in lineage.reachable(links, "n005", max_broadcast_rows=10).collect()}
    assert small == large and len(small) > 10


def test_large_graphs_are_walked_without_a_shuffle_of_their_edges(spark, monkeypatch):
    plans = []

    def written(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(lineage, "cut_lineage", written)
    links = spark.range(300).selectExpr("concat('n', id) AS src", "concat('n', id + 1) AS dst")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert lineage.reachable(links, "n280", max_broadcast_rows=50).count() == 20
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The first plan removes repeated edges, the others are the walk's.
    assert len(plans) > 2 and not any("hashpartitioning(src" in plan for plan in plans[1:])


def test_long_paths_take_a_round_for_each_block(spark, monkeypatch):
    written = []
    monkeypatch.setattr(lineage, "cut_lineage", lambda df: written.append(1) or cut_lineage(df))
    # A chain of 300 with a way back to its start and one to an id of its own.
    links = spark.range(300).selectExpr("concat('n', id) AS src", "concat('n', (id + 1) % 300) AS dst")
    links = links.unionByName(spark.sql("SELECT 'n7' AS src, 'leaf' AS dst")).coalesce(1)
    found = [r.id for r in lineage.reachable(links, "n5", nodes_per_block=100).collect()]
    assert sorted(found) == sorted([f"n{i}" for i in range(300) if i != 5] + ["leaf"])
    assert len(written) <= 8
