"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.warehouse import cut_lineage


def fewer_links(links: DataFrame) -> DataFrame:
    """Links (a, b) that connect the same ids as `links`, but few in dense groups.

    Every id ties its larger neighbours to its smallest one. The neighbours of a
    dense group have few smallest ones between them, so most links become equal.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    smallest = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.withColumn("smallest", smallest).where("b >= a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b): the smallest id that
    can be reached.

    Links within dense groups are thinned out first. Every round then takes the
    smallest label among the neighbours, then the label of that label, so paths
    shorten by half or more each time. Labels are written to the shared folder
    between rounds; nothing but the number of changed labels reaches the driver.
    """
    links = fewer_links(fewer_links(links))
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct().toDF("id", "other"))
    labels = cut_lineage(both.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("component")))
    while True:
        nearest = (
            both.join(labels.toDF("other", "label"), "other")
            .groupBy("id").agg(F.min("label").alias("label"))
        )
        hooked = labels.join(nearest, "id").select("id", F.col("component").alias("old"), F.least("component", "label").alias("via"))
        jumped = hooked.join(labels.toDF("via", "component"), "via").select("id", "component", (F.col("component") != F.col("old")).alias("changed"))
        jumped = cut_lineage(jumped)
        labels = jumped.select("id", "component")
        if jumped.where("changed").isEmpty():
            return labels
