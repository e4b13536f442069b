"""Lineage jobs over the build-graph nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.changes import merged_landing
from tripmart.jobs.warehouse import landing
from tripmart.operators import changes, lineage
from tripmart.plans.impact import impact_of_change
from tripmart.sources.tables import read_table
from tripmart.sources.warehouse import Warehouse

# The landing source as a build node.
LANDING_SOURCE_ID = "source.fleet_dw.landing.trips"


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lineage_nodes")


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges from each dependency to its dependent."""
    return lineage.edges(nodes(spark, data_dir))


def lineage_node_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node's layer and its sorted dependents."""
    return lineage.node_layers(nodes(spark, data_dir))


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ancestors of the last fact node."""
    n = nodes(spark, data_dir)
    start = n.filter(F.col("name").startswith("fct_")).agg(F.max("id")).first()[0]
    return lineage.upstream(n, start).select(F.col("id").alias("ancestor_id"))


def lineage_downstream(spark: SparkSession, data_dir: str, start: str = LANDING_SOURCE_ID) -> DataFrame:
    """Descendants of the landing source."""
    return lineage.downstream(nodes(spark, data_dir), start).select(F.col("id").alias("descendant_id"))


def lineage_select(spark: SparkSession, data_dir: str, direction: str = "both") -> DataFrame:
    """The last fact node with its ancestors and descendants."""
    n = nodes(spark, data_dir)
    start = n.filter(F.col("name").startswith("fct_")).agg(F.max("id")).first()[0]
    return lineage.select_nodes(n, start, direction)


def impact_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models downstream of the landing source, with the severity of the
    change a merge of the update batch makes to it."""
    before = landing(spark, data_dir)
    after = merged_landing(spark, data_dir, "impact_analysis")
    report = impact_of_change(nodes(spark, data_dir), LANDING_SOURCE_ID,
                              changes.schema_changes(before.schema, after.schema),
                              count_changed=before.count() != after.count())
    # Counts by severity, and whether anything changed, go beside the list.
    wh = Warehouse.for_run(spark, "impact_summary")
    wh.write(report.summary.withColumn("has_changes", F.lit(report.has_changes)), "impact_summary")
    return report.models
