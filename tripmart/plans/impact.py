"""Impact of a source change on the models built from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import lineage
from tripmart.sources.warehouse import cut_lineage

SEVERITY_REASONS = {
    "high": "Uses columns that may have been removed from source",
    "medium": "Schema changes in upstream source",
    "low": "Data changes in upstream source",
}


@dataclass
class ImpactReport:
    """Affected models, their counts by severity, and whether the source
    changed at all."""

    models: DataFrame
    summary: DataFrame
    has_changes: bool


def severity_of(schema_change: dict[str, list[str]]) -> str:
    """'high' if a column was removed, 'medium' for other schema changes,
    else 'low' (data changes, or none at all)."""
    if schema_change.get("removed"):
        return "high"
    if schema_change.get("added") or schema_change.get("type_changed"):
        return "medium"
    return "low"


def impact_of_change(nodes: DataFrame, source_id: str, schema_change: dict[str, list[str]],
                     count_changed: bool = False) -> ImpactReport:
    """Every model downstream of `source_id`, all with the severity of the
    change; downstream models are listed even when nothing changed."""
    severity = severity_of(schema_change)
    # The walk and the layer lookup read the same edge list: write it once.
    edge_list = cut_lineage(lineage.edges(nodes))
    affected = lineage.downstream(nodes, source_id, edge_list)
    layers = lineage.node_layers(nodes, edge_list).select("id", "layer")
    models = (
        nodes.filter(F.col("resource_type") == "model")
        .join(affected, "id", "left_semi")
        .join(layers, "id", "left")
        .select(
            F.col("id").alias("model_id"), "name", "layer",
            F.lit(severity).alias("severity"), F.lit(SEVERITY_REASONS[severity]).alias("reason"),
        )
    )
    summary = models.groupBy("severity").agg(F.count(F.lit(1)).alias("models"))
    has_changes = any(schema_change.values()) or count_changed
    return ImpactReport(models, summary, has_changes)
