"""Language identification with a byte convolutional network.

A text is cut into windows of ``WINDOW`` bytes. Filters of two, three and four bytes slide
over each window, every filter keeps its highest response, and a softmax layer turns the
responses into language probabilities. A text's language is the one with the highest
probability over all its windows, weighted by their length.

The network is trained in NumPy on at most ``SAMPLE`` windows of each language, one from a
text each, taken at any place of the text. Texts that are null or have no letter get the language ``und`` and
score 0; so do all texts if nothing was labelled. Repeated rows give repeated results; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.session import stored

WINDOW = 128
FILTERS = 16
WIDTHS = (2, 3, 4)
SAMPLE = 4_000
EPOCHS = 12


@dataclass
class ByteNetwork:
    """Filters per width (width x 256 x filters), and the weights and offsets of the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    offsets: np.ndarray

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log-probabilities of every language for windows of bytes, one row each."""
        if not hasattr(self, "pairs"):
            # Responses to two bytes at once, so that a filter of four bytes takes two look-ups.
            pair = lambda f: (f[0][:, None] + f[1][None]).reshape(1 << 16, -1)
            two, three, four = self.filters
            self.pairs = pair(two), pair(three[:2]), pair(four[:2]), pair(four[2:])
        two, three, four, rest = self.pairs
        out = np.empty((len(windows), len(self.languages)))
        for at in range(0, len(windows), 64):
            x = windows[at: at + 64]
            pairs = x[:, :-1].astype(np.int32) << 8 | x[:, 1:]
            pooled = np.concatenate([
                two[pairs].max(axis=1),
                (three[pairs[:, :-1]] + self.filters[1][2][x[:, 2:]]).max(axis=1),
                (four[pairs[:, :-2]] + rest[pairs[:, 2:]]).max(axis=1)], axis=1)
            out[at: at + 64] = _log_softmax(np.maximum(pooled, 0) @ self.weights + self.offsets)
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The language of each whole text and its probability."""
        languages, scores = ["und"] * len(texts), [0.0] * len(texts)
        wanted = [i for i, text in enumerate(texts) if self.languages and any(map(str.isalpha, text))]
        for at in range(0, len(wanted), 256):
            some = wanted[at: at + 256]
            data = [texts[i].encode() for i in some]
            windows = np.frombuffer(b"".join(d.ljust(-(-len(d) // WINDOW) * WINDOW, b"\0") for d in data), np.uint8).reshape(-1, WINDOW)
            counts = np.array([-(-len(d) // WINDOW) for d in data])
            filled = np.full(len(windows), WINDOW)
            filled[np.cumsum(counts) - 1] = [len(d) - (n - 1) * WINDOW for d, n in zip(data, counts)]
            total = np.add.reduceat(self.log_probabilities(windows) * (filled / WINDOW)[:, None], np.cumsum(counts) - counts, axis=0)
            p = np.exp(_log_softmax(total))
            for i, best, row in zip(some, p.argmax(axis=1), p):
                languages[i], scores[i] = self.languages[best], float(min(row[best], 1.0))
        return languages, scores


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def train_network(windows: np.ndarray, labels: list[str], epochs: int = EPOCHS) -> ByteNetwork:
    """Fit the network by Adam on windows of bytes and their languages; rare languages weigh as much as frequent ones."""
    languages, y = np.unique(np.array(labels), return_inverse=True)
    if not len(languages):
        return ByteNetwork([], [], np.empty((0, 0)), np.empty(0))
    random = np.random.default_rng(11)
    parts = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))), np.zeros(len(languages))]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    weight = (len(y) / len(languages) / np.bincount(y))[y]
    step = 0
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 64)):
            x, step = windows[rows], step + 1
            places, pooled = [], []
            for width, filters in zip(WIDTHS, parts):
                response = sum(filters[k][x[:, k: WINDOW - width + 1 + k]] for k in range(width))
                place = response.argmax(axis=1)
                places.append(place)
                pooled.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
            pooled = np.concatenate(pooled, axis=1)
            active = np.maximum(pooled, 0)
            error = np.exp(_log_softmax(active @ parts[-2] + parts[-1]))
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[rows][:, None] / len(rows)
            back = (error @ parts[-2].T) * (pooled > 0)
            slopes = []
            for i, (width, place) in enumerate(zip(WIDTHS, places)):
                slope, own = np.zeros_like(parts[i]), back[:, i * FILTERS: (i + 1) * FILTERS]
                for k in range(width):  # only the place of the highest response takes part
                    np.add.at(slope[k], (np.take_along_axis(x, place + k, axis=1), np.arange(FILTERS)[None]), own)
                slopes.append(slope)
            for p, m, s, g in zip(parts, mean, square, [*slopes, active.T @ error, error.sum(axis=0)]):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(p.dtype)
    return ByteNetwork(languages.tolist(), parts[:-2], parts[-2], parts[-1])


def learn(docs: DataFrame, sample_size: int = SAMPLE) -> ByteNetwork:
    """Train on ``text`` and ``lang`` of at most ``sample_size`` documents per language, chosen by a hash of their ids."""
    spare = F.greatest(F.length("text") - WINDOW, F.lit(0))
    start = F.pmod(F.xxhash64("text"), spare + 1).cast("int") + 1
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    # Twice the wanted share of a frequent language passes, so that few rows are sorted.
    share = F.least(F.lit(1.0), F.lit(2.0 * sample_size) / F.count("*"))
    chosen = (labelled.join(labelled.groupBy("lang").agg(share.alias("share")), "lang")
              .where(F.pmod(order, F.lit(1_000_000)) <= F.col("share") * 1_000_000)
              .select("lang", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("part"), order.alias("order"))
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "part"))).where(F.col("place") <= sample_size))
    # Stored first, so that only the chosen rows reach this process.
    rows = stored(chosen, "labelled-windows").orderBy("order", "lang", "part").collect()
    windows = np.frombuffer(b"".join(r.part.encode()[:WINDOW].ljust(WINDOW, b"\0") for r in rows), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, [r.lang for r in rows])


def language(text: Column, network: ByteNetwork) -> Column:
    """A struct column of the predicted ``lang_pred`` and its probability ``score``."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores = network.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return identify(F.coalesce(text, F.lit("")))
