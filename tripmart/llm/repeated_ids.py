"""Rows that share an id with others, found without moving any text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_id(docs: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows whose id no other row has (or is NULL), and those that share theirs;
    the latter is None if there are none, as in a sound table."""
    ids = docs.select(F.col(id_column).alias("_shared")).where("_shared IS NOT NULL")
    shared = ids.groupBy("_shared").count().where("count > 1").select("_shared")
    if shared.isEmpty():
        return docs, None
    same = docs[id_column] == shared["_shared"]
    return docs.join(shared, same, "left_anti"), docs.join(shared, same, "left_semi")
