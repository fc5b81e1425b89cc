"""A corpus cleaned and tokenised in five stages.

Each stage takes a session, the documents that its predecessor kept, and the folder of the other tables.
All but the last return documents with their columns unchanged. Between stages the documents are written
to the cluster's shared folder, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm import copies, leaks, near_copies, pieces, queries, toxicity
from leaguehouse.session import stored


def _only(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents whose id is among ``wanted``, null included."""
    ids = wanted.select(F.col("doc_id").alias("_wanted")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_wanted"]), "left_semi")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity grammar rejects."""
    grammar = queries.toxicity_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), grammar) < queries.TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    groups = near_copies.near_copy_groups(docs, shingle=3, max_bits=3)
    return _only(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a whole shorter item."""
    found = leaks.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), size=10)
    leaking = found.where("n_hit > 0").select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, docs["doc_id"].eqNullSafe(leaking["_leaking"]), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, with the text decoded from them."""
    return docs.select("doc_id", pieces.encoder(docs, queries.default_model(), F.col("text")).alias("p")).select("doc_id", "p.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
