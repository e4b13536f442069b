"""A bounded sample of labelled documents, for models fitted on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn_from: Column | None = None) -> DataFrame:
    """At most `rows` documents (columns of `docs` and `label` 0 or 1) whose
    label is known and whose labels row meets `learn_from`, chosen by a hash of
    the id. The ids are few and known to be, so they are broadcast and texts are
    filtered where they are read."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    chosen = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.drop("label").join(F.broadcast(chosen), "doc_id")


def remainder(column: str, by: int) -> Column:
    """crc32 of an id, written as text, modulo `by`: a stable way to fold."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % by
