"""Benchmark decontamination with a positional inverted index of the training text.

Test items are cut into windows of consecutive words. The index stores, for the terms
that windows are looked up by, a posting (term, document, position) per occurrence. A
window is looked up by its two rarest terms: each posting list is shifted by the term's
offset in the window, so equal positions in both lists are places where the window may
start. There the whole phrase is compared. Where the positions differ by a few words, the
passage is a near match: somebody added, dropped or moved words in it.

Only DataFrame functions are used. Null texts have no words; items without words occur
nowhere; a null item id is listed as an empty string. Rows with the same id and text give
the same result each. Empty tables give an empty result or one without hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.llm.common import lower_ascii
from leaguehouse.session import stored

# What separates words: every ASCII character that is neither a letter nor a digit.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(text), _GAPS), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every window of ``size`` words with its item (``phrase``, ``n``, ``item``); a shorter item is one window."""
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1))))
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words(F.col("text")).alias("w"))
            .where(F.size("w") > 0).select("item", "w", start.alias("start"))
            .select("item", F.slice("w", F.col("start"), F.lit(size)).alias("w"))
            .select("item", F.concat_ws(" ", "w").alias("phrase"), F.size("w").alias("n")).distinct())


def _rows(docs: DataFrame) -> DataFrame:
    """Documents with ``row``, a key of id and text that the postings carry in place of the text."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("row"))


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """For each phrase whose terms all occur in ``docs``, its two rarest terms and their offsets."""
    terms = phrases.select("phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term"))
    # Counted before the join, so that a frequent word leaves each task as one row.
    counts = (docs.select(F.explode(words(F.col("text"))).alias("term")).groupBy("term").count()
              .join(terms.select("term").distinct(), "term"))
    ranked = (terms.join(counts, "term", "left").groupBy("phrase")
              .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term"))).alias("t")))
    second = F.coalesce(F.try_element_at("t", F.lit(2)), F.col("t")[0])
    return (ranked.where(F.col("t")[0]["count"] > 0)
            .select("phrase", F.col("t")[0].alias("first"), second.alias("second"))
            .select("phrase", F.col("first.term").alias("term1"), F.col("first.offset").alias("offset1"),
                    F.col("second.term").alias("term2"), F.col("second.offset").alias("offset2")))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored postings (``term``, ``row``, ``at``) of the given terms, close together by term."""
    postings = (_rows(docs).select("row", F.posexplode(words(F.col("text"))).alias("at", "term"))
                .join(terms.select("term").distinct(), "term", "left_semi"))
    return stored(postings.select("term", "row", "at").hint("rebalance", "term").sortWithinPartitions("term"), "postings")


def _starts(index: DataFrame, leads: DataFrame, which: int) -> DataFrame:
    """Where each phrase would start, judged by one of its rarest terms."""
    lead = leads.select("phrase", F.col(f"term{which}").alias("term"), F.col(f"offset{which}").alias("offset"))
    return index.join(lead, "term").select("phrase", "row", (F.col("at") - F.col("offset")).alias("start"))


def _places(index: DataFrame, leads: DataFrame, slack: int) -> DataFrame:
    """The stored places (``phrase``, ``row``, ``start``, ``other``) where both rarest terms agree on the start within ``slack`` words."""
    # Starts that differ by up to the slack lie in one cell or in adjacent ones.
    cell = F.floor(F.col("start") / (slack + 1))
    first = _starts(index, leads, 1).withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    second = _starts(index, leads, 2).withColumn("cell", cell).withColumnRenamed("start", "other")
    near = first.join(second, ["phrase", "row", "cell"]).where(F.abs(F.col("start") - F.col("other")) <= slack)
    return stored(near.select("phrase", "row", "start", "other"), "places")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 3) -> DataFrame:
    """One row per document: its words, how many lie inside an occurrence of a test window, and the items that occur.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``items`` (sorted ids of the occurring items), ``near_items`` (sorted ids
    of the items with a window whose two rarest terms stand within ``slack`` words of their places, exact matches included).
    """
    windows = stored(item_windows(items, size), "windows")
    leads = stored(rarest_terms(docs, windows.select("phrase").distinct()), "rarest-terms")
    index = positional_index(docs, leads.select(F.explode(F.array("term1", "term2")).alias("term")))
    near = _places(index, leads, slack)
    places = near.where("start = other and start >= 0").select("phrase", "row", "start").distinct()
    length = F.size(F.split("phrase", " "))
    places = places.groupBy("row").agg(F.collect_list(F.struct("start", length.alias("n"), "phrase")).alias("places"))

    def phrase_at(place: Column) -> Column:
        return F.concat_ws(" ", F.slice(F.col("w"), place["start"] + 1, place["n"]))

    checked = (_rows(docs).join(places, "row", "left").select("doc_id", "row", "places", words(F.col("text")).alias("w"))
               .select("doc_id", "row", F.size("w").cast("bigint").alias("n_words"),
                       F.array_sort(F.filter("places", lambda p: phrase_at(p) == p["phrase"])).alias("found")))
    # Occurrences may overlap: each adds only the words beyond the end of those before it.
    hit = F.aggregate("found", F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("hit")), lambda a, p: F.struct(
        F.greatest(a["end"], p["start"] + p["n"]).alias("end"),
        (a["hit"] + F.greatest(F.lit(0), p["start"] + p["n"] - F.greatest(a["end"], p["start"]))).alias("hit")))
    results = stored(checked.select("doc_id", "row", "n_words", F.coalesce(hit["hit"], F.lit(0)).alias("n_hit"),
                                    F.array_distinct("found.phrase").alias("phrases")), "checked")
    occurring = (results.where("n_hit > 0").select("row", F.explode("phrases").alias("phrase")).distinct()
                 .join(windows, "phrase").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    close = (near.select("phrase", "row").distinct().join(windows, "phrase")
             .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("near_items")))
    none = F.array().cast("array<string>")
    return results.join(occurring, "row", "left").join(close, "row", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))
