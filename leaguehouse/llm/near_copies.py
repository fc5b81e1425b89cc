"""Near-duplicate detection by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's
word shingles. Texts are linked if their fingerprints differ in at most ``max_bits``
bits, and groups are the connected components of the links.

Fingerprints that close agree on at least two of ``max_bits + 2`` bit ranges, so only
fingerprints with two equal ranges are compared. Each fingerprint has a table row of
Hamming distances to fixed pivot fingerprints. By the triangle inequality, a pair whose
distances to any pivot differ by more than ``max_bits`` cannot be linked; the pairs that
remain are verified on all 64 bits. Equal fingerprints are compared once, whatever their
number, and a large set of candidates is cut into tiles that separate tasks compare.
Tasks return only links that join two groups, never all pairs.

Null and empty texts, and texts of white space only, have fingerprint zero and are
linked like any other. A null id never names a group that has another id. Repeated rows
give repeated results; an empty table gives an empty result.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.llm.common import LOWER_BYTES
from leaguehouse.operators.components import connected_components
from leaguehouse.session import stored

# Distances to so many pivots are compared before a pair is verified.
PIVOTS = 12
# Fingerprints of one candidate set that a tile takes from each side.
TILE = 16_384


def fingerprint_of(text: str, shingle: int) -> int:
    """The 64-bit SimHash of one text, as an unsigned number."""
    import xxhash

    words = text.encode().translate(LOWER_BYTES).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    ends = ends[width - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), 50_000):
        spans = zip(starts[at: at + 50_000].tolist(), ends[at: at + 50_000].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The SimHash of a text column as a BIGINT with the same 64 bits."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t.as_py(), shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(F.coalesce(text, F.lit("")))


def _ranges(count: int) -> list[int]:
    """Masks of ``count`` bit ranges that together cover 64 bits."""
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in itertools.pairwise(edges)]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def pivot_table(prints: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Hamming distances of each fingerprint to the pivots, one row per fingerprint."""
    points = np.random.default_rng(7).integers(0, 1 << 64, pivots, np.uint64, endpoint=False)
    return np.stack([np.bitwise_count(prints ^ p) for p in points], axis=1).astype(np.int8)


def link_sets(sets: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each set, all fingerprints with at most ``max_bits`` differing bits."""
    table = pivot_table(prints)
    order = np.lexsort((table[:, 0], sets))
    sets, prints, table = sets[order], prints[order], table[order]
    parent = list(range(len(prints)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links: list[tuple[int, int]] = []
    near, step = np.arange(len(prints)), 1
    known = np.arange(len(prints))  # a group label per row, at times out of date
    while True:
        near = near[near + step < len(prints)]
        other = near + step
        # Sorted by the first pivot's distance: once a row is too far from a later one, it is from all that follow.
        near = near[(sets[near] == sets[other]) & (table[other, 0] - table[near, 0] <= max_bits)]
        if not len(near):
            break
        left = near[known[near] != known[near + step]]
        for p in range(1, table.shape[1]):
            left = left[np.abs(table[left, p] - table[left + step, p]) <= max_bits]
        left = left[np.bitwise_count(prints[left] ^ prints[left + step]) <= max_bits]
        joined = False
        for i in left.tolist():
            if (a := root(i)) != (b := root(i + step)):
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
                joined = True
        if joined and step & (step - 1) == 0:
            known = np.array([root(i) for i in range(len(parent))])
        step += 1
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of candidate sets that arrive sorted by set; a set may span batches."""
    sets, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def found(end: int) -> pa.RecordBatch:
        a, b = link_sets(sets[:end], prints[:end], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    for batch in batches:
        sets = np.concatenate((sets, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
        whole = int(np.searchsorted(sets, sets[-1])) if len(sets) else 0
        if whole:
            yield found(whole)
            sets, prints = sets[whole:], prints[whole:]
    yield found(len(sets))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, distinct) at most ``max_bits`` apart."""
    pairs = itertools.combinations(_ranges(max_bits + 2), 2)
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(_signed(a | b))).alias("bits"))
                               for i, (a, b) in enumerate(pairs)]))
    keyed = prints.select("print", keys.alias("key")).select("print", F.xxhash64("key.pair", "key.bits").alias("set"))
    sizes = keyed.groupBy("set").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("print"), slices).cast("int")
    tiles = (keyed.join(sizes, "set").select("print", "set", own.alias("own"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("other"))
             .select(F.xxhash64("set", F.least("own", "other"), F.greatest("own", "other")).alias("set"), "print"))
    return (tiles.repartition("set").sortWithinPartitions("set")
            .mapInArrow(lambda batches: _link_batches(batches, max_bits), "a bigint, b bigint"))


def near_copy_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: its fingerprint in hexadecimal and the smallest id of its group."""
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    firsts = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    linked = connected_components(fingerprint_links(firsts.select("print"), max_bits))
    linked = linked.join(firsts, linked["node"] == firsts["print"]).select("print", "component", "first_id")
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = (firsts.join(linked.join(names, "component").select("print", "component_id"), "print", "left")
              .select("print", F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
