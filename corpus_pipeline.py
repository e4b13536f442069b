"""From raw documents to token ids: a pipeline of five stages.

Toxic documents go, one document of each group of near-duplicates stays, passages
that occur earlier are cut, documents that hold benchmark items go, and the rest is
encoded. Every stage but the last returns the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.bpe import encode_texts
from tripmart.llm.contamination import without_contamination
from tripmart.llm.labelled import remainder
from tripmart.llm.near_duplicates import near_duplicates
from tripmart.llm.repeated_ids import split_by_id
from tripmart.llm.repeats import cut_repeats
from tripmart.llm.toxicity import fit_toxicity, with_toxicity
from tripmart.sources.warehouse import cut_lineage

# Documents at least this likely to be toxic go: those that are predicted to be.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels, remainder("doc_id", 5) != 0)
    return with_toxicity(docs, model, score_column="_toxicity", below=TOXIC).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group stays, and one of equal rows."""
    copies = near_duplicates(docs).where("NOT kept").select("doc_id")
    alone, sharing = split_by_id(docs.join(copies, "doc_id", "left_anti").select(docs.columns), "doc_id")
    return alone if sharing is None else alone.unionByName(sharing.dropDuplicates(["doc_id", "text"]))


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts repeated passages; a document of nothing else stays, with an empty text."""
    cut = cut_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded), ids packed as 32-bit integers."""
    return encode_texts(docs).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_passages),
    ("decontamination", drop_contaminated),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the
    shared folder and read again by the next stage."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
