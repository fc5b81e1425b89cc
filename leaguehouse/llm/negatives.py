"""Hard-negative mining: for pairs of rows with one label, rows of other labels that score almost as high.

Anchors are a stated set of rows, searched against all rows in blocks. A block's anchors are put in clusters of
like direction. For a cluster, each task sorts its rows once by an upper bound of their score with any member:
a row at an angle t from the cluster's centre scores at most |row| cos(t - r) times the member's length, where
r is the widest angle of a member. Every member walks that list and stops where the bound of the next row can no
longer change its result, so nothing is missed. Rows are read from the shared folder in each round and never
shuffled; a task returns only the best rows of each anchor, and a second search starts from the positives found.

Scores are inner products of the vectors, whose components are multiplied by ``SCALE`` and rounded down to
integers; they are exact below 2^53. Equal scores are ordered by the smaller id. Rows with a null id or label, or a
null vector or one with a null or non-finite component, take no part. Of rows with one id, that with the
smallest label, then vector, counts. A shorter vector counts as followed by zeros. An anchor without another row
of its label, or whose positives have no row in the band, is not listed; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.session import fresh_subdir, stored

SCALE = 256
# Anchors searched in one round, and members of a cluster on average.
ANCHORS = 16_384
MEMBERS = 256
# Rows that a task sorts into one list.
LISTED = 65_536

_HITS = "slot bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows of floats, shorter ones followed by zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


@dataclass
class Anchors:
    """A block of anchors in clusters of like direction."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        units = _unit(self.vectors)
        count = math.ceil(len(units) / MEMBERS)
        self.centres = units[np.random.default_rng(5).permutation(len(units))[:count]]
        for _ in range(6):
            self.cluster = np.argmax(units @ self.centres.T, axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, self.cluster, units)
            self.centres = np.where(np.any(sums, axis=1, keepdims=True), _unit(sums), self.centres)
        self.cluster = np.argmax(units @ self.centres.T, axis=1)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        angles = np.arccos(np.clip(np.sum(units * self.centres[self.cluster], axis=1), -1, 1))
        self.radius = np.zeros(count)
        np.maximum.at(self.radius, self.cluster, angles)


@dataclass
class Slots:
    """Searches of anchors: each wants the ``k`` best rows with a score in its range, of the anchor's label or of others."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class Best:
    """The best rows found so far for each slot."""

    def __init__(self, slots: int, k: int):
        self.score, self.ids = np.full((slots, k), -np.inf), np.zeros((slots, k), np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched, k = np.unique(slot), self.score.shape[1]
        slot = np.concatenate((np.repeat(touched, k), slot))
        score = np.concatenate((self.score[touched].ravel(), score))
        ids = np.concatenate((self.ids[touched].ravel(), ids))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        top = rank < k
        self.score[slot[top], rank[top]], self.ids[slot[top], rank[top]] = score[top], ids[top]


def walk(anchors: Anchors, cluster: int, slots: Slots, best: Best, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
    """Let a cluster's slots walk the rows in the order of their upper bounds, each until it is certain of its result."""
    lengths = np.linalg.norm(rows, axis=1)
    angle = np.arccos(np.clip(rows @ anchors.centres[cluster] / np.maximum(lengths, 1e-300), -1, 1))
    # A little above the true bound, so that rounding never ends a walk early.
    bound = lengths * (np.cos(np.maximum(angle - anchors.radius[cluster], 0)) + 1e-6)
    order = np.argsort(-bound)
    walking, at, step = np.flatnonzero(anchors.cluster[slots.anchor] == cluster), 0, 64
    while at < len(order):
        reach = anchors.lengths[slots.anchor[walking]] * bound[order[at]]
        walking = walking[reach >= np.maximum(slots.low[walking], best.score[walking, -1])]
        if not len(walking):
            break
        part = order[at: at + step]
        members, member = np.unique(slots.anchor[walking], return_inverse=True)
        scores = (anchors.vectors[members] @ rows[part].T)[member]
        least = np.maximum(slots.low[walking], best.score[walking, -1])
        fits = (scores >= least[:, None]) & (scores <= slots.high[walking, None])
        slot, row = np.nonzero(fits)
        owner = slots.anchor[walking[slot]]
        wanted = ((anchors.labels[owner] == labels[part[row]]) == slots.same_label) & (anchors.ids[owner] != ids[part[row]])
        slot, row = slot[wanted], row[wanted]
        if len(slot):
            best.add(walking[slot], scores[slot, row], ids[part[row]])
        at, step = at + step, min(2 * step, 2048)


def _search(batches: Iterator[pa.RecordBatch], anchors: Anchors, slots: Slots) -> Iterator[pa.RecordBatch]:
    """The best rows of one task for every slot."""
    best, waiting = Best(len(slots.anchor), slots.k), []

    def use() -> None:
        table = pa.Table.from_batches(waiting).combine_chunks()
        width = anchors.vectors.shape[1]
        rows = _matrix(table["v"].combine_chunks(), width)[:, :width]
        for cluster in range(len(anchors.centres)):
            walk(anchors, cluster, slots, best, table["vec_id"].to_numpy(), table["label"].to_numpy(), rows)
        waiting.clear()

    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= LISTED:
            use()
    if waiting:
        use()
    slot, rank = np.nonzero(np.isfinite(best.score))
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(best.ids[slot, rank]), pa.array(best.score[slot, rank].astype(np.int64))],
                                     names=["slot", "vec_id", "score"])


def _ranked(rows: DataFrame, anchors: Anchors, slots: Slots) -> DataFrame:
    """The ``k`` best rows of each slot over all tasks, with their ``rank`` from 1."""
    place = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(lambda batches: _search(batches, anchors, slots), _HITS).withColumn("rank", place).where(F.col("rank") <= slots.k)


def usable(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows that take part: ``vec_id``, ``label`` and ``v``, the vector in integers."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
            .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("r")).select("vec_id", "r.*"))


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; ``anchor`` tells which rows are anchors. An anchor's positives are
    its best other rows of the same label. For each, the best rows of other labels follow whose score lies
    within ``band``, in percent of the positive's score. Gives ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    rows = stored(usable(rows), "vectors")
    chosen = stored(rows.where(anchor), "anchors")
    rounds = math.ceil(chosen.count() / ANCHORS)
    path = fresh_subdir(spark, "hard-negatives")
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], schema).write.parquet(f"{path}/round=none")
    for number in range(rounds):
        # About ANCHORS rows at a time reach the driver, whatever the table's size.
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == number).toArrow().combine_chunks()
        if not len(block):
            continue
        anchors = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["v"].combine_chunks()))
        every = np.arange(len(block))
        found = _ranked(rows, anchors, Slots(every, np.full(len(block), -np.inf), np.full(len(block), np.inf), True, positives)).toArrow()
        owner, partner, score = (found[c].to_numpy() for c in ("slot", "vec_id", "score"))
        low, high = -(-band[0] * score // 100), band[1] * score // 100
        some = low <= high
        owner, partner, score, low, high = (a[some] for a in (owner, partner, score, low, high))
        if not len(owner):
            continue
        names = pa.table({"slot": np.arange(len(owner)), "anchor_id": anchors.ids[owner], "positive_id": partner, "positive_score": score})
        ranked = _ranked(rows, anchors, Slots(owner, low.astype(float), high.astype(float), False, negatives))
        (ranked.join(spark.createDataFrame(names), "slot")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{path}/round={number}"))
    return spark.read.schema(schema + ", round string").parquet(path).drop("round")
