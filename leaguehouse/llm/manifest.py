"""Merkle manifest of a dataset: digests by which any row can be checked against one root.

Rows are leaves. Within each group the leaves stand in order of their id; every two neighbours have the
digest of their digests as parent, and a last one without a neighbour the digest of its own, until one node
is left, the group's subroot. The subroots, ordered by group, are joined into the root in the same way.
A leaf's proof lists the siblings that it meets on the way up.

The tree is processed forward in time. Each node has a label, its level and number, and messages travel
in the order of labels: a priority queue hands child digests to parents, and a sweep in the reverse order
hands every node the end of its proof, so that a leaf's proof is whole when the sweep reaches it. A task
holds one subtree of ``LEVELS`` levels; between tasks, Spark's shuffle by label is the external part of the
queue. No task holds more than one subtree, whatever a group's size, and the rounds grow with the
tree's height only (three for 10^11 rows).

Digests are SHA-256 in lower-case hexadecimal. A null group comes first, and within a group a null id; equal
ids are ordered by their digest. Repeated rows are separate leaves. An empty table has an empty manifest.
"""

from __future__ import annotations

import hashlib
import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.session import stored

# Levels of the subtree that one task processes: 8192 leaves.
LEVELS = 13

Nodes = dict[tuple[int, int], str]


def leaf(*columns: Column) -> Column:
    """The digest of a row: for each column ``-`` if null, else the value's length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.encode(F.concat(*parts), "UTF-8"), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rise(first: int, digests: list[str], levels: int) -> Nodes:
    """Digests of a subtree by label (level, number), given its lowest nodes, numbered from ``first``, and its height.

    Every digest is a message to the node's parent. Messages are delivered in the order of their senders'
    labels, so the children of one parent arrive together, before those of the next.
    """
    queue = [(0, first + i, found) for i, found in enumerate(digests)]  # sorted, hence a heap
    nodes: Nodes = {}
    while queue:
        level, number, found = heapq.heappop(queue)
        nodes[level, number] = found
        if level == levels:
            continue
        if number % 2 == 0 and queue and queue[0][:2] == (level, number + 1):
            nodes[level, number + 1] = heapq.heappop(queue)[2]
            found += nodes[level, number + 1]
        heapq.heappush(queue, (level + 1, number // 2, digest(found)))
    return nodes


def descend(nodes: Nodes, levels: int, above: str) -> Nodes:
    """The proof of every node of a subtree whose top node has the proof ``above``.

    A proof has one step a level: ``<`` and the sibling to the left, ``>`` and the one to the right, or ``-`` for none.
    """
    proofs: Nodes = {}
    for level, number in sorted(nodes, reverse=True):
        if level == levels:
            proofs[level, number] = above
            continue
        sibling = nodes.get((level, number ^ 1))
        step = "-" if sibling is None else ("<" if number % 2 else ">") + sibling
        proofs[level, number] = step + " " + proofs[level + 1, number // 2]
    return proofs


def siblings(proof: str) -> str:
    """All siblings of a proof as one text, from the leaf's to those below the root."""
    return "".join(step[1:] for step in proof.split())


def fold(found: str, proof: str) -> str:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    for step in proof.split():
        found = digest(step[1:] + found if step[0] == "<" else found + step[1:])
    return found


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``number``, their place within the group from 0, and ``height``, the levels above the group's leaves.

    Rows are sorted in ranges and numbered by the sizes of the ranges before, so a large group fills many tasks.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranged.select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("part")), "manifest-order")
    runs = placed.groupBy(F.col(group).alias("g"), F.col("part").alias("p")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    whole, earlier = Window.partitionBy("g"), Window.partitionBy("g").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("n").over(whole)
    runs = runs.select("g", "p", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                       F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height"))
    return (placed.join(runs, placed[group].eqNullSafe(runs["g"]) & (placed["part"] == runs["p"]))
            .select(*rows.columns, (F.col("at") + F.col("shift")).alias("number"), "height"))


def _subtree(nodes: pd.DataFrame, most: int) -> tuple[pd.DataFrame, Nodes, int]:
    nodes = nodes.sort_values("number")
    levels = min(most, int(nodes["height"].iloc[0]))
    return nodes, rise(int(nodes["number"].iloc[0]), nodes["digest"].tolist(), levels), levels


def _top(nodes: pd.DataFrame, most: int) -> pd.DataFrame:
    """The top node of a subtree, as a leaf of the next round."""
    nodes, risen, levels = _subtree(nodes, most)
    number = int(nodes["number"].iloc[0]) >> levels
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "number": number, "height": nodes["height"].iloc[0] - levels,
                         "digest": risen[levels, number]})


def _proofs(nodes: pd.DataFrame, above: pd.DataFrame, most: int) -> pd.DataFrame:
    """Proofs of a subtree's lowest nodes; ``above`` is the row of its top node."""
    nodes, risen, levels = _subtree(nodes, most)
    proofs = descend(risen, levels, above["proof"].iloc[0])
    return nodes.assign(proof=[proofs[0, n] for n in nodes["number"].tolist()], subroot=above["subroot"].iloc[0])


def _climb(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The nodes that each round starts with (``tree``, ``number``, ``height``, ``digest``); the last has each tree's top node."""
    rounds = [leaves]
    for _ in range(0, max(leaves.agg(F.max("height")).first()[0] or 0, 1), most):
        nodes = rounds[-1].select("tree", "number", "height", "digest")
        tops = nodes.groupBy("tree", F.shiftright("number", most)).applyInPandas(lambda n: _top(n, most), "tree bigint, number bigint, height int, digest string")
        rounds.append(stored(tops, "manifest-nodes"))
    return rounds


def _checked(nodes: pd.DataFrame, above: pd.DataFrame, most: int) -> pd.DataFrame:
    """Leaves with their proofs, the proofs' digests and the root that each present digest leads to."""
    found = _proofs(nodes, above, most)
    return found.assign(proof_sha256=found["proof"].map(siblings).map(digest), folded_root=list(map(fold, found["current"], found["proof"])))


def _with_proofs(rounds: list[DataFrame], tops: DataFrame, most: int) -> DataFrame:
    """The first round's nodes with their proofs, from those of each tree's top node (``tree``, ``number``, ``proof``, ``subroot``)."""
    above = tops
    for nodes in reversed(rounds[:-1]):
        leaves = "current" in nodes.columns
        prove = _checked if leaves else _proofs
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", proof string, subroot string"
        above = (nodes.groupBy("tree", F.shiftright("number", most)).cogroup(above.groupBy("tree", "number"))
                 .applyInPandas(lambda n, a: prove(n, a, most), kinds + ", proof_sha256 string, folded_root string" * leaves))
        above = above if leaves else above.select("tree", "number", "proof", "subroot")
    return above


def verify(rows: DataFrame, group: str, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's present digest against it.

    ``rows`` has ``doc_id``, the column ``group``, ``leaf`` (the digest that the manifest covers) and ``current`` (that of
    the row as found now). Gives ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof``, ``proof_sha256`` (the digest of the
    proof's siblings), ``folded_root`` (where the present digest leads) and ``verified``.
    """
    rows = stored(rows.select(F.col(group).alias("grp"), "doc_id", "leaf", "current"), "manifest-leaves")
    groups = stored(_numbered(rows.select("grp", F.lit(0).cast("bigint").alias("tree")).distinct(), "tree", ["grp"]), "manifest-groups")
    named = groups.select(F.col("grp").alias("name"), F.col("number").alias("tree"))
    leaves = rows.join(named, rows["grp"].eqNullSafe(named["name"])).select("tree", "doc_id", F.col("leaf").alias("digest"), "current")
    rounds = _climb(stored(_numbered(leaves, "tree", ["doc_id", "digest"]), "manifest-numbered"), levels)
    subroots = rounds[-1].select(F.col("tree").alias("number"), "digest")
    forest = _climb(groups.join(subroots, "number").select("tree", "number", "height", "digest"), levels)
    root = forest[-1].first()
    top = forest[-1].select("tree", "number", F.lit("").alias("proof"), F.col("digest").alias("subroot"))
    tops = _with_proofs(forest, top, levels).select(F.col("number").alias("tree"), "proof").join(
        subroots.select(F.col("number").alias("tree"), F.lit(0).cast("bigint").alias("number"), F.col("digest").alias("subroot")), "tree")
    whole = F.lit(root and root["digest"]).cast("string")
    return _with_proofs(rounds, tops, levels).select("doc_id", F.col("digest").alias("leaf"), "subroot", whole.alias("root"), "proof", "proof_sha256",
                                             "folded_root", (F.col("folded_root") == whole).alias("verified"))
