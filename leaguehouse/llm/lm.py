"""Language-model scoring by deleted interpolation.

Tokens are runs of non-white-space characters with A-Z in lower case, then one end token
per text. The model spells a token byte by byte: the maximum-likelihood estimates of byte
n-grams of every order are mixed, the longer context's estimate taking a weight that
depends on how often that context was seen. The weights are learned by expectation
maximisation on token counts that were held back (deleted) from the estimates. A last
weight, learned the same way, mixes in the token's own relative frequency. So an unseen
word gets the probability of its spelling, and a text's probability never drops to zero.

Word pairs come on top: how often a token followed the one before it (for a text's first
token: how often it began a text) is mixed with the above, with a learned weight for each
bucket of the earlier token's frequency. So the order of a text's words counts.

All training texts are counted, and counts grow with the corpus:

1. Each task tokenises its texts into blocks: a vocabulary and token numbers.
2. Vocabularies are summed into one table of distinct words, and the words' n-grams into a
   table with a row for each n-gram under its exact context.
3. Each distinct word is scored once, from the n-grams joined to it; blocks fetch the values
   of their vocabulary.
4. Each block counts its word pairs and deals them out by pair; the sums go back to the blocks.

Null texts count as empty and have one token, the end. Repeated rows give repeated
results. With no training text every count is zero and only the spelling's uniform part
remains. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import stored

ORDERS = 5
BUCKETS = 24
ROUNDS = 8
BLOCK_BYTES = 16_000_000
LIST_BYTES = 4_000_000
# One in so many training texts is held back to learn the mixture weights.
DELETED_SHARE = 10
# Step of a ratio of zero.
NEVER = -99_999


# ---------------------------------------------------------------- tokens

def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers, first bytes first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _block(ids: list[pa.Array], roles: list[np.ndarray], texts: list[pa.Array], number: int) -> pa.RecordBatch:
    """One row with the tokens of many texts. Roles: 0 scored only, 1 counted, 2 held back."""
    doc_ids, role = pa.concat_arrays(ids), np.concatenate(roles)
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.concat_arrays(texts)))
    flat, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    coded = flat.filter(filled).dictionary_encode()
    token = coded.indices.to_numpy()
    # Frequent words get small numbers, which compress well.
    seen = np.bincount(token, minlength=len(coded.dictionary))
    order = np.argsort(-seen, kind="stable")
    number_of = np.empty(len(order), np.int32)
    number_of[order] = np.arange(len(order), dtype=np.int32)
    token = number_of[token]
    size = len(order) + 1  # the end token is the last
    counts = [np.bincount(token[role[owner] == r], minlength=size) + np.append(np.zeros(size - 1, np.int64), (role == r).sum())
              for r in (1, 2)]
    words = pa.concat_arrays([coded.dictionary.take(pa.array(order)), pa.array([""], coded.dictionary.type)])
    row = lambda values, kind: pa.array([values], kind)
    lists = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return pa.RecordBatch.from_arrays(
        [row(number, pa.int64()), lists(doc_ids), lists(pa.array(np.bincount(owner, minlength=len(role)).astype(np.int32))),
         row(_packed(token), pa.binary()),
         lists(words), lists(pa.array(counts[0])), lists(pa.array(counts[1])), row(role.astype(np.int8).tobytes(), pa.binary())],
        names=["block", "doc_ids", "lengths", "tokens", "words", "counted", "deleted", "roles"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, roles, texts, size, number = [], [], [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            ids.append(part.column(0))
            roles.append(part.column(1).to_numpy())
            texts.append(part.column(2))
            size += pc.sum(pc.binary_length(part.column(2))).as_py() or 0
            if size >= BLOCK_BYTES:
                yield _block(ids, roles, texts, number)
                ids, roles, texts, size, number = [], [], [], 0, number + 1
    if ids:
        yield _block(ids, roles, texts, number)


# ---------------------------------------------------------------- spelling

def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of many distinct words each, with their counts."""
    kept, size, number = [], 0, TaskContext.get().partitionId() << 32

    def row() -> pa.RecordBatch:
        word, counted, deleted = (pa.concat_arrays([k.column(c) for k in kept]) for c in ("word", "counted", "deleted"))
        seen = pc.add(counted, deleted)
        lists = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), lists(word), lists(counted), lists(deleted), pa.array([pc.sum(counted).as_py()]),
             pa.array([pc.sum(seen).as_py()]), pa.array([pc.sum(pc.greater(seen, 0)).as_py()], pa.int64())],
            names=["list", "words", "counted", "deleted", "all_counted", "all_seen", "distinct"])

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            kept.append(batch.slice(at, 1000))
            size += pc.sum(pc.binary_length(kept[-1].column("word"))).as_py()
            if size >= LIST_BYTES:
                yield row()
                kept, size, number = [], 0, number + 1
    if kept:
        yield row()


def _grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every word and its closing mark: the word's index, and the byte with the exact bytes before it.

    The byte takes the lowest 8 bits, each earlier one the next 9 (0 before the word's first byte), nearest first.
    So a shorter context is the same number with its high bits cut off.
    """
    data = [w.encode() + b"\n" for w in words.to_pylist()]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    symbols = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    owner = np.repeat(np.arange(len(data)), lengths)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams = symbols.copy()
    for back in range(1, ORDERS):
        earlier = np.zeros(len(symbols), np.int64)
        earlier[back:] = symbols[:-back] + 1
        earlier[place < back] = 0
        grams |= earlier << _bits(back - 1)
    return owner, grams


def _bits(order: int) -> int:
    """Bits of a byte with ``order`` bytes of context."""
    return 8 + 9 * order


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each list of words, with their summed counts."""
    for batch in batches:
        for at in range(batch.num_rows):
            number, words, *counts = (batch.column(c).slice(at, 1) for c in ("list", "words", "counted", "deleted"))
            owner, grams = _grams(words.flatten())
            unique, place = np.unique(grams, return_inverse=True)
            sums = [np.bincount(place, c.flatten().to_numpy()[owner], len(unique)).astype(np.int64) for c in counts]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(unique), number[0].as_py())), pa.array(unique), *map(pa.array, sums)],
                                             names=["list", "gram", "counted", "deleted"])


def _estimates(grams: np.ndarray, counts: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per order and n-gram: the maximum-likelihood estimate and the bucket of its context's frequency.

    ``grams`` holds every n-gram of its contexts of two bytes; ``short`` has the counts of all contexts of one byte.
    """
    ml, bucket = np.zeros((ORDERS, len(grams))), np.zeros((ORDERS, len(grams)), np.int64)
    for order in range(ORDERS):
        cell = grams & (1 << _bits(order)) - 1
        if order == 0:
            count, total = short.sum(axis=0)[cell], short.sum()
        elif order == 1:
            count, total = short[cell >> 8, cell & 255], short.sum(axis=1)[cell >> 8]
        else:
            count, total = (np.bincount(at, counts)[at] for at in (np.unique(key, return_inverse=True)[1] for key in (cell, cell >> 8)))
        ml[order] = count / np.maximum(total, 1)
        bucket[order] = _bucket(total)
    return ml, bucket


def _mixtures(ml: np.ndarray, bucket: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Probabilities from the even distribution up to the longest context."""
    mixed = [np.full(ml.shape[1], 1 / 256)]
    for order in range(ORDERS):
        weight = weights[order][bucket[order]]
        mixed.append(weight * ml[order] + (1 - weight) * mixed[-1])
    return mixed


def _whole(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """The columns of a task's rows as arrays."""
    kept = list(batches)
    return tuple(np.concatenate([np.zeros(0, np.int64), *(k.column(c).to_numpy() for k in kept)]) for c in range(3))


def _learn(grams: DataFrame, short: np.ndarray) -> np.ndarray:
    """Mixture weights by expectation maximisation; each round is one pass over the held-back n-grams."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, counted, deleted = _whole(batches)
        ml, bucket = _estimates(gram, counted, short)
        held = np.flatnonzero(deleted)
        for part in np.split(held, range(100_000, len(held), 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                deleted[part].tobytes(), ml[:, part].tobytes(), bucket[:, part].astype(np.uint8).tobytes())], names=["times", "ml", "bucket"])

    held = stored(grams.mapInArrow(estimate, "times binary, ml binary, bucket binary"), "held-back")
    weights = np.full((ORDERS, BUCKETS), 0.5)
    weights[:, 0] = 0  # a context never seen has no estimate
    for _ in range(ROUNDS):
        current = weights

        def expect(batches: Iterator[pa.RecordBatch], current: np.ndarray = current) -> Iterator[pa.RecordBatch]:
            used, reached = np.zeros((ORDERS, BUCKETS)), np.zeros((ORDERS, BUCKETS))
            for row in (r for batch in batches for r in batch.to_pylist()):
                reach = np.frombuffer(row["times"], np.int64).astype(float)  # expected times that the mixture comes down to this order
                ml, bucket = (np.frombuffer(row[c], t).reshape(ORDERS, -1) for c, t in (("ml", float), ("bucket", np.uint8)))
                mixed = _mixtures(ml, bucket, current)
                for order in reversed(range(ORDERS)):
                    share = current[order][bucket[order]] * ml[order] / mixed[order + 1]
                    used[order] += np.bincount(bucket[order], reach * share, BUCKETS)
                    reached[order] += np.bincount(bucket[order], reach, BUCKETS)
                    reach = reach * (1 - share)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ORDERS * BUCKETS)), pa.array(used.ravel()), pa.array(reached.ravel())],
                                             names=["cell", "used", "reached"])

        rows = held.mapInArrow(expect, "cell bigint, used double, reached double").groupBy("cell").agg(F.sum("used"), F.sum("reached")).collect()
        used, reached = np.zeros(ORDERS * BUCKETS), np.zeros(ORDERS * BUCKETS)
        for cell, a, b in rows:
            used[cell], reached[cell] = a, b
        weights = np.where(reached > 0, used / np.maximum(reached, 1e-300), current.ravel()).reshape(ORDERS, BUCKETS)
        weights = np.minimum(weights, 0.9999)  # every byte stays possible
        weights[:, 0] = 0
    return weights


def _spelled(lists: DataFrame) -> DataFrame:
    """Every distinct word with a number, its counts and the natural logarithms of its spelling's probability.

    ``learned`` comes from the counted texts alone, ``spelled`` from the held-back ones too.
    """
    asked = lists.select("list", "words", "counted", "deleted").mapInArrow(_asked, "list bigint, gram bigint, counted bigint, deleted bigint")
    table = stored(asked.groupBy("gram").agg(F.sum("counted").alias("counted"), F.sum("deleted").alias("deleted")), "ngrams")
    low = lambda order: F.col("gram").bitwiseAND(F.lit((1 << _bits(order)) - 1))
    short = np.zeros((2, 257, 256))  # a byte's count after each byte: of the counted texts, of all
    for cell, counted, deleted in table.groupBy(low(1)).agg(F.sum("counted"), F.sum("deleted")).collect():
        short[:, cell >> 8, cell & 255] = counted, counted + deleted
    grams = table.repartition(F.shiftright(low(2), 8))  # contexts of two bytes stay whole
    weights = _learn(grams, short[0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, counted, deleted = _whole(batches)
        p = [np.log(_mixtures(*_estimates(gram, n, s), weights)[-1]) for n, s in ((counted, short[0]), (counted + deleted, short[1]))]
        yield pa.RecordBatch.from_arrays([pa.array(gram), *map(pa.array, p)], names=["gram", "learned", "spelled"])

    sizes = sorted(map(tuple, lists.select("list", F.size("words")).collect()))
    first, distinct = {}, 0
    for number, size in sizes:
        first[number], distinct = distinct, distinct + size
    if distinct >= 1 << 31:
        raise OverflowError(f"{distinct} distinct words; pairs of their numbers need more than 64 bits")

    def words(lists: pa.Table, found: pa.Table) -> pa.Table:
        word, counted, deleted = (lists.column(c).combine_chunks().flatten() for c in ("words", "counted", "deleted"))
        owner, grams = _grams(word)
        known = found.column("gram").to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known, grams, sorter=order)]
        number = first[lists.column("list")[0].as_py()] + np.arange(len(word))
        return pa.table({"word": word, "number": pa.array(number), "counted": counted, "deleted": deleted} | {
            c: pa.array(np.bincount(owner, found.column(c).to_numpy()[at], len(word))) for c in ("learned", "spelled")})

    values = asked.select("list", "gram").join(grams.mapInArrow(score, "gram bigint, learned double, spelled double"), "gram")
    return stored(lists.select("list", "words", "counted", "deleted").groupBy("list").cogroup(values.groupBy("list")).applyInArrow(
        words, "word string, number bigint, counted bigint, deleted bigint, learned double, spelled double"), "words")


def _word_share(words: DataFrame, counted: int) -> float:
    """Weight of a token's own relative frequency against its spelling, learned on the held-back tokens.

    Only the ratio of the two estimates matters, so the tokens are first counted by ratio, in steps of 2 %.
    """
    ratio = F.log(F.col("counted") / max(counted, 1)) - F.col("learned")
    step = F.when(F.col("counted") > 0, F.round(F.greatest(F.lit(-200), F.least(F.lit(200), ratio)) * 50)).otherwise(NEVER)
    return _weight(words.where("deleted > 0").groupBy(step.cast("bigint")).agg(F.sum("deleted")).collect())


def _weight(rows: list[tuple[int, float]]) -> float:
    """The likeliest weight of one estimate against another, from steps of their ratio and how often each was met."""
    if not rows:
        return 0.5
    step, n = np.array(rows, float).T
    ratio, share = np.where(step == NEVER, 0, np.exp(step / 50)), 0.5
    for _ in range(200):
        share = float((n * share * ratio / (share * ratio + 1 - share)).sum() / n.sum())
    return min(max(share, 1e-6), 0.9999)


# ---------------------------------------------------------------- word pairs

def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value is first met, in rising order, and each value's place in that order. Needs less memory than np.unique."""
    order = np.argsort(values, kind="stable").astype(np.int32)
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])[:len(values)]
    del values
    at = np.empty(len(order), np.int32)
    at[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], at


class Pairs:
    """The distinct word pairs of a block, in the order in which they are dealt to ``parts``."""

    def __init__(self, row: dict, parts: int):
        lengths, number = np.asarray(row["lengths"]) + 1, _unpacked(row["number"], np.int64)
        word = np.full(lengths.sum(), len(number) - 1, np.int32)  # a text begins after an end token and ends with one
        inside = np.ones(len(word), bool)
        inside[np.cumsum(lengths) - 1] = False
        word[inside] = _unpacked(row["tokens"], np.int32)
        del inside
        pair = number[np.append(word[-1:], word[:-1])] << 32 | number[word]
        place, at = _ranked(pair)
        pair = pair[place]
        part = ((pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        self.pair, self.ends = pair[order], np.cumsum(np.bincount(part, minlength=parts))
        self.before, self.after = word[place[order] - 1], word[place[order]]
        moved = np.empty(len(order), np.int32)
        moved[order] = np.arange(len(order), dtype=np.int32)
        self.at = moved[at]  # of each token: its pair
        self.word, self.owner = word, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def _bucket(total: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(total + 1)), BUCKETS - 1).astype(np.int64)


def _pair_counts(ready: DataFrame, parts: int) -> tuple[DataFrame, np.ndarray]:
    """How often each block's pairs occur in all training texts, and the weight of that estimate per bucket."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(batch.num_rows)):
            pairs, role = Pairs(row, parts), np.frombuffer(row["roles"], np.int8)
            role = role[pairs.owner]
            counted, deleted = (np.bincount(pairs.at[role == r], minlength=len(pairs.pair)).astype(np.int32) for r in (1, 2))
            total, p = _unpacked(row["counted"], np.int64)[pairs.before], _unpacked(row["learned"], np.float32)[pairs.after]
            start = 0
            for part, end in enumerate(pairs.ends):
                if end > start:
                    cut = slice(start, end)
                    held = deleted[cut] > 0
                    packed = (np.diff(pairs.pair[cut], prepend=0), counted[cut], deleted[cut], total[cut][held], p[cut][held])
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([row["block"]]), *(pa.array([_packed(x)], pa.binary()) for x in packed)],
                                                     names=["part", "of", "pair", "counted", "deleted", "total", "p"])
                start = end

    def count(dealt: pa.Table) -> pa.Table:
        column = lambda name, kind: [_unpacked(x, kind) for x in dealt.column(name).to_pylist()]
        pairs = [np.cumsum(x) for x in column("pair", np.int64)]
        counted, deleted, total, p = (np.concatenate(column(*c)) for c in (
            ("counted", np.int32), ("deleted", np.int32), ("total", np.int64), ("p", np.float32)))
        at = _ranked(np.concatenate(pairs))[1]
        learned, held = np.bincount(at, counted), np.flatnonzero(deleted)
        seen = (learned + np.bincount(at, deleted)).astype(np.int64)[at]
        learned = learned[at[held]]
        with np.errstate(divide="ignore"):
            ratio = np.log(learned / np.maximum(total, 1)) - p
        step = np.where(learned > 0, np.round(np.clip(ratio, -200, 200) * 50), NEVER).astype(np.int64)
        cells, cell = np.unique(_bucket(total) << 32 | step - NEVER, return_inverse=True)
        met = np.bincount(cell, deleted[held], len(cells))
        rest = [None] * (len(pairs) - 1)
        return pa.table({"part": dealt.column("part"), "of": dealt.column("of"),
                         "seen": pa.array([_packed(x) for x in np.split(seen, np.cumsum([len(x) for x in pairs])[:-1])], pa.binary()),
                         "cells": pa.array([cells.tolist(), *rest], pa.list_(pa.int64())), "met": pa.array([met.tolist(), *rest], pa.list_(pa.float64()))})

    dealt = ready.mapInArrow(deal, "part bigint, of bigint, pair binary, counted binary, deleted binary, total binary, p binary")
    found = stored(dealt.groupBy("part").applyInArrow(count, "part bigint, of bigint, seen binary, cells array<bigint>, met array<double>"), "pairs")
    by_bucket: dict[int, list[tuple[int, float]]] = {}
    for cell, n in found.select(F.explode(F.arrays_zip("cells", "met")).alias("m")).groupBy("m.cells").agg(F.sum("m.met")).collect():
        by_bucket.setdefault(cell >> 32, []).append(((cell & 0xFFFFFFFF) + NEVER, n))
    weights = np.array([_weight(by_bucket.get(bucket, [])) for bucket in range(BUCKETS)])
    weights[0] = 0  # nothing ever followed a word never seen
    return found.select("of", "part", "seen"), weights


# ---------------------------------------------------------------- scores

def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document with its log10 probabilities, learning from the documents that are not ``held_out``.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (token
    frequencies with half a count added to each, unseen ones included) and ``score`` (the interpolated model).
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    deleted = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(DELETED_SHARE)) == 0  # copies of a text stay together
    role = F.when(held_out, 0).when(deleted, 2).otherwise(1).cast("int")
    blocks = stored(docs.select("doc_id", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _blocks, f"block bigint, doc_ids array<{id_type}>, lengths array<int>, tokens binary, "
                 "words array<string>, counted array<bigint>, deleted array<bigint>, roles binary"), "token-blocks")
    listed = blocks.select("block", F.posexplode(F.arrays_zip("words", "counted", "deleted")).alias("at", "w")).select(
        "block", "at", F.col("w.words").alias("word"), F.col("w.counted").alias("counted"), F.col("w.deleted").alias("deleted"))
    lists = stored(listed.groupBy("word").agg(F.sum("counted").alias("counted"), F.sum("deleted").alias("deleted")).mapInArrow(
        _lists, "list bigint, words array<string>, counted array<bigint>, deleted array<bigint>, all_counted bigint, all_seen bigint, distinct bigint"),
        "word-lists")
    counted, total, distinct = lists.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("all_counted", "all_seen", "distinct"))).first()
    words = _spelled(lists)
    share = _word_share(words, counted)
    values = listed.select("block", "at", "word").join(words, "word").drop("word")

    kinds = {"at": np.int32, "number": np.int64, "counted": np.int64, "n": np.int64, "learned": np.float32, "p": np.float32}

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's words as one row per block."""
        if not (kept := list(batches)):
            return
        found = pa.Table.from_batches(kept)
        block, at, number, n, deleted, learned, spelled = (found.column(c).to_numpy() for c in (
            "block", "at", "number", "counted", "deleted", "learned", "spelled"))
        with np.errstate(divide="ignore"):
            learned, p = (np.logaddexp(np.log1p(-share) + spelling, np.log(share * times / max(of, 1)))
                          for spelling, times, of in ((learned, n, counted), (spelled, n + deleted, total)))
        learned[deleted == 0] = 0  # asked for held-back words only
        values, order = (at, number, n, n + deleted, learned, p), np.lexsort((at, block))
        for part in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            if len(part):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block[part[0]]]), *(pa.array([_packed(x[part].astype(k))], pa.binary()) for x, k in zip(values, kinds.values()))],
                    names=["block", *kinds])

    def vocabulary(found: pa.Table) -> pa.Table:
        values = {c: np.concatenate([_unpacked(x, k) for x in found.column(c).to_pylist()]) for c, k in kinds.items()}
        order = np.argsort(values.pop("at"))
        return pa.table({"block": found.column("block")[:1]} | {c: pa.array([_packed(x[order])], pa.binary()) for c, x in values.items()})

    vocabularies = stored(values.mapInArrow(gather, "block bigint, " + ", ".join(f"{c} binary" for c in kinds)).groupBy("block").applyInArrow(
        vocabulary, "block bigint, number binary, counted binary, n binary, learned binary, p binary"), "vocabularies")
    tokens = blocks.select("block", "doc_ids", "lengths", "tokens", "roles")
    parts = blocks.count() // 2 + 1
    pairs, weights = _pair_counts(tokens.drop("doc_ids").join(vocabularies.drop("n", "p"), "block"), parts)

    def sums(block: pa.Table, found: pa.Table) -> pa.Table:
        ids = block.column("doc_ids").combine_chunks().flatten()
        row = block.drop_columns("doc_ids").to_pylist()[0]
        tokens, n, p = Pairs(row, parts), _unpacked(row["n"], np.int64), _unpacked(row["p"], np.float32).astype(float)
        seen = np.concatenate([_unpacked(x, np.int64) for x in found.sort_by("part").column("seen").to_pylist()])
        before = n[tokens.before]
        weight = weights[_bucket(before)]
        with np.errstate(divide="ignore"):
            paired = np.logaddexp(np.log(weight * seen / np.maximum(before, 1)), np.log1p(-weight) + p[tokens.after]) / np.log(10)
        base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
        per_text = lambda value: np.bincount(tokens.owner, value, len(ids))
        return pa.table({"doc_id": ids, "n_tokens": pa.array(np.asarray(row["lengths"], np.int64) + 1),
                         "n_known": pa.array(np.rint(per_text((n > 0)[tokens.word])).astype(np.int64)),
                         "train_tokens": pa.array(np.full(len(ids), total, np.int64)),
                         "base_score": pa.array(per_text(base[tokens.word])), "score": pa.array(per_text(paired[tokens.at]))})

    return (tokens.drop("roles").join(vocabularies.select("block", "number", "n", "p"), "block").groupBy("block")
            .cogroup(pairs.groupBy("of")).applyInArrow(
                sums, f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))
