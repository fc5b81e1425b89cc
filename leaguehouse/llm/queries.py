"""Ready-to-run text jobs over a folder of tables.

Each function takes a session and ``tables``, a folder with ``documents``, ``labels``, ``pages`` and
``benchmark`` as ``<name>.parquet``, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.llm import copies, language, leaks, licenses, lm, near_copies, pieces, toxicity, urls, warc
from leaguehouse.llm.common import in_fold
from leaguehouse.session import fresh_subdir

# Sites decided by hand; everything else is left to the vocabulary.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL: site rules first, then the vocabulary."""
    judged = urls.judged(F.col("url"), urls.UrlFilter(SITE_RULES))
    return _table(spark, tables, "pages").select("page_id", judged.alias("j")).select("page_id", "j.*")


def toxicity_grammar(documents: DataFrame, labels: DataFrame) -> toxicity.Grammar:
    """The grammar learned from all labelled documents but the held-out third."""
    held_out = in_fold(F.col("doc_id"), 3)
    return toxicity.learn(documents.where(~held_out), labels.where(~held_out))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, and whether it was held out from learning."""
    documents = _table(spark, tables, "documents")
    grammar = toxicity_grammar(documents, _table(spark, tables, "labels"))
    return (documents.select("doc_id", in_fold(F.col("doc_id"), 3).alias("held_out"), toxicity.toxicity(F.col("text"), grammar).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def group_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal texts, and the document that each keeps."""
    return copies.copy_groups(_table(spark, tables, "documents"))


def group_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprints and groups of near-duplicates."""
    return near_copies.near_copy_groups(_table(spark, tables, "documents"), shingle=3, max_bits=3)


def find_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, which items, and how many it nearly repeats."""
    found = leaks.contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), size=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.encode(F.concat_ws(",", "items"), "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.size("near_items").cast("bigint").alias("n_near_items"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a network that the held-out third did not train."""
    documents, held_out = _table(spark, tables, "documents"), in_fold(F.col("doc_id"), 3)
    network = language.learn(documents.where(~held_out).select("doc_id", "text", "lang"))
    return (documents.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), network).alias("l"))
            .select("doc_id", "held_out", "l.*"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives, read the archives back and list their records."""
    files = warc.write_archives(warc.page_records(_table(spark, tables, "pages")), fresh_subdir(spark, "warc"))
    number = lambda name: F.expr(f"try_cast(nullif(substring({name}, 10), '') as bigint)")
    return warc.read_archives(files).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                            number("refers_to").alias("refers_to"))


def default_model() -> str:
    """The merge-type SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as subword pieces: their number, and digests of the ids and of the text decoded from them."""
    documents = _table(spark, tables, "documents")
    return documents.select("doc_id", pieces.encoding_digests(documents, default_model(), F.col("text")).alias("p")).select("doc_id", "p.*")


def score_language_model(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probabilities of every document under a model trained on all but the held-out fifth."""
    held_out = in_fold(F.col("doc_id"), 5)
    scores = lm.language_model_scores(_table(spark, tables, "documents"), held_out)
    return scores.withColumn("held_out", held_out)


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses named or quoted in every document, and every place of the three commonest names."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, sure = F.col("phrases.label"), F.array_max(F.concat(F.array(F.lit(0.0)), F.col("licenses.confidence")))
    return licenses.scan_licenses(_table(spark, tables, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.start").cast("bigint").alias("first_word"), F.array_max("phrases.start").cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("licenses.label"))).alias("labels"), sure.alias("score"))
