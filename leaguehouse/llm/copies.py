"""Exact deduplication through an extendible-hash index kept on shared files.

Every text has a 64-bit key. A directory assigns keys to buckets by their
leading bits; a bucket with more keys than it may hold is split by one more bit, and
the directory doubles when a split needs more bits than it has. Every text goes to the
bucket of its key. There the texts with one key form a chain in which whole texts are
compared, so two texts are equal only if all bytes are. Lookups take the same way.

Copies are combined before each shuffle: a text that fills a third of the table is
sent once per task. Null texts count as empty; rows whose id is null take part and
never win over a row with an id. Rows with the same id and text are all marked as kept,
``drop_copies`` leaves one of them. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.llm.common import lower_ascii
from leaguehouse.session import stored

# Different keys a bucket holds before it splits.
BUCKET_TEXTS = 100_000


def directory(keys: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """Buckets over ``keys.key``: ``prefix`` (leading bits), ``depth`` (their number) and ``texts``.

    Level by level, buckets above ``capacity`` split by one more bit. The levels are
    counted together, from counts per slot of the full directory.
    """
    bits = 8
    while True:
        slots = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot")).agg(F.count("*").alias("n"))
        levels = (slots.select("n", "slot", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
                  .groupBy("depth", F.expr(f"shiftright(slot, {bits} - depth)").alias("prefix"))
                  .agg(F.sum("n").alias("texts")))
        overfull = levels.where(F.col("texts") > capacity)
        if bits >= 56 or overfull.where(F.col("depth") == bits).isEmpty():
            break
        bits += 4
    parents = overfull.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    roots = levels.where("depth = 0").select("depth", "prefix")
    return (levels.where((F.col("texts") <= capacity) | (F.col("depth") == bits))
            .join(parents.unionByName(roots), ["depth", "prefix"], "left_semi"))


def _placed(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """``rows`` with the ``depth`` and ``prefix`` of the bucket that the directory assigns to their ``key``."""
    depths = [row.depth for row in buckets.select("depth").distinct().collect()]  # at most 57 numbers
    at = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths or [0]])
    return rows.select("*", F.explode(at).alias("at")).select("*", "at.depth", "at.prefix").drop("at").join(buckets, ["depth", "prefix"])


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("bigint")


def build_index(docs: DataFrame, capacity: int = BUCKET_TEXTS) -> tuple[DataFrame, DataFrame]:
    """The stored index, and the buckets of its directory.

    The index has one row per distinct text with its bucket, key, digest, size in bytes, kept id and number of copies.
    """
    rows = docs.select("doc_id", lower_ascii(F.col("text")).alias("body")).withColumn("key", F.xxhash64("body"))
    # One row per bucket of up to ``capacity`` keys: small enough that Spark sends it to the texts.
    buckets = stored(directory(rows.select("key").distinct(), capacity).select("depth", "prefix").coalesce(1), "directory")
    # A key's texts form a chain within their bucket, and only equal texts are grouped.
    chains = _placed(rows, buckets).groupBy("depth", "prefix", "key", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    digest = F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256")
    index = chains.select("depth", "prefix", "key", digest, F.octet_length("body").alias("n_bytes"), "keep_id", "group_size")
    return stored(index, "hash-index"), buckets


def _looked_up(rows: DataFrame, index: DataFrame, buckets: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` (with ``text``) joined with the entries of their texts, found in the bucket of their key."""
    body = lower_ascii(F.col("text"))
    keyed = rows.withColumns({"key": F.xxhash64(body), "text_sha256": F.sha2(F.encode(body, "UTF-8"), 256)}).drop("text")
    return _placed(keyed, buckets).join(index, ["depth", "prefix", "key", "text_sha256"], how)


def copy_groups(docs: DataFrame, capacity: int = BUCKET_TEXTS) -> DataFrame:
    """One row per document: the id that its group of equal texts keeps, the group's size and the text's digest.

    Texts are equal if they are the same after lower-casing A-Z; the largest id is kept.
    """
    return _looked_up(docs.select("doc_id", "text"), *build_index(docs, capacity)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns unchanged."""
    index, buckets = build_index(docs)
    rows = docs.select("doc_id", "text", F.struct("*").alias("document"))
    kept = _looked_up(rows, index, buckets).where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return kept.dropDuplicates(["key", "text_sha256"]).select("document.*")
