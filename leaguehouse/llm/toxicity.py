"""Toxicity scores from a weighted finite-state grammar over clauses.

Words fall into classes: insults, threats, targets, negations and verbs of reported
speech. Three transducers read the classes of a clause from left to right and rewrite
them: an insult or threat shortly after a negation is denied, one after a verb of speech
is reported, and an insult in a clause that names a target is aimed at somebody. The
composed transducer is one table of arcs, whose outputs carry weights. A clause scores
the sum of its outputs times the weights of its words, a text the sum of its clauses,
and a logistic curve turns that into a probability.

The words of the small classes are listed here. Insults are learned from labelled texts:
words and word beginnings that stand in many different surroundings in toxic texts and
in few elsewhere. Learning uses at most ``SAMPLE`` texts of either label; counting
surroundings instead of texts keeps copies of a text from making its words suspicious.

Null texts count as empty and get the score of a text without matches. Labelled ids that
repeat count once, toxic if any of their labels is. Without labels of both kinds no insult
is learned and only the listed threats score. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import stored

SAMPLE = 6_000
LEAST_SURROUNDINGS = 5
LEAST_RATIO = 12.0
STEMS = (5, 6, 7)

# Words that are no insults themselves but decide how a clause is meant: English, German, French, Spanish.
CLASSES = {
    "threat": "kill hurt destroy beat shoot burn umbringen töten schlagen vernichten tuer tuerai frapper détruire matar mataré golpear destruir",
    "target": "you your he she they him her them people du dich ihr euch sie er tu toi vous il elle ils tú usted ustedes él ella ellos",
    "negation": "not no never isn't aren't nicht kein keine nie niemals ne pas jamais nunca jamás",
    "report": "said says called claimed wrote quoted sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió",
}
_CLASS_OF = {word: name for name, words in CLASSES.items() for word in words.split()}
WEIGHTS = {"insult": 1.0, "aimed": 1.3, "threat": 0.3, "aimed threat": 1.5, "denied": 0.4, "reported": 0.5}
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, input) -> (state, output). Without an arc, the state stays and the input passes."""

    arcs: dict = field(default_factory=dict)

    def step(self, state, symbol: str) -> tuple:
        return self.arcs.get((state, symbol), (state, symbol))


def _negation(reach: int = 3) -> Transducer:
    """Insults and threats among the ``reach`` words after a negation are denied."""
    arcs = {(s, "negation"): (reach, "negation") for s in range(reach + 1)}
    for s in range(1, reach + 1):
        arcs |= {(s, x): (s - 1, x) for x in ("other", "target", "report")}
        arcs |= {(s, x): (s - 1, "denied") for x in ("insult", "threat")}
    return Transducer(arcs)


def _reported() -> Transducer:
    """Insults and threats after a verb of speech are reported until the clause ends."""
    return Transducer({(0, "report"): (1, "report"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")})


def _aimed() -> Transducer:
    """Insults and threats in a clause that has named a target are aimed."""
    return Transducer({(0, "target"): (1, "target"), (1, "insult"): (1, "aimed"), (1, "threat"): (1, "aimed threat"),
                       (0, "insult"): (2, "insult"), (2, "target"): (1, "aimed")})


def compose(first: Transducer, second: Transducer, symbols: tuple[str, ...]) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    arcs, todo = {}, [(0, 0)]
    seen = {(0, 0)}
    while todo:
        a, b = todo.pop()
        for symbol in symbols:
            to_a, between = first.step(a, symbol)
            to_b, out = second.step(b, between)
            arcs[((a, b), symbol)] = ((to_a, to_b), out)
            if (to_a, to_b) not in seen:
                seen.add((to_a, to_b))
                todo.append((to_a, to_b))
    names = {state: i for i, state in enumerate(sorted(seen, key=str))}
    start = names[(0, 0)]
    names = {state: (0 if i == start else start if i == 0 else i) for state, i in names.items()}
    return Transducer({(names[s], x): (names[t], out) for (s, x), (t, out) in arcs.items()})


_SYMBOLS = ("other", "insult", *CLASSES)
CLAUSE = compose(compose(_negation(), _reported(), _SYMBOLS), _aimed(), _SYMBOLS)


@dataclass
class Grammar:
    """Insults with their weights (a trailing ``*`` marks a word beginning) and the curve of the final score."""

    insults: dict[str, float]
    slope: float = 2.0
    offset: float = -3.0

    def __post_init__(self):
        import ahocorasick

        self.finder = ahocorasick.Automaton()
        for term in [*self.insults, *CLASSES["threat"].split()]:
            self.finder.add_word(term.rstrip("*"), len(term.rstrip("*")))
        self.finder.make_automaton()

    def __reduce__(self):
        return Grammar, (self.insults, self.slope, self.offset)

    def weight(self, word: str) -> float:
        """The insult weight of a word, 0 if it is none."""
        found = self.insults.get(word, 0.0)
        return max([found, *(self.insults.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n)])

    def clause(self, text: str) -> float:
        """The score of one clause in lower case."""
        state, total = 0, 0.0
        for word in _WORD.findall(text):
            weight = self.weight(word)
            state, out = CLAUSE.step(state, "insult" if weight else _CLASS_OF.get(word, "other"))
            total += WEIGHTS.get(out, 0.0) * (weight or 1.0)
        return total

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of every clause of ``text`` that scores."""
        text, found, end = text.lower(), [], -1
        for last, length in self.finder.iter(text):
            start = last - length + 1
            if start < end or (start and text[start - 1].isalpha()):
                continue
            # The clause before ended at a mark, so none further back matters.
            begin = max(text.rfind(mark, max(end, 0), start) for mark in ".!?;:\n") + 1
            stop = _CLAUSE_END.search(text, last + 1)
            end = stop.start() if stop else len(text)
            if score := self.clause(text[begin:end]):
                found.append((begin, end, score))
        return found

    def raw(self, text: str) -> float:
        return float(np.log1p(sum(score for _, _, score in self.matches(text))))

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        return float(1 / (1 + np.exp(-(self.slope * self.raw(text) + self.offset))))


def _labelled(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """At most ``size`` labelled texts of either kind, chosen by a hash of their ids."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id", F.lit("sample"))
    # At most 2 x size ids, so they can be sent to every task.
    chosen = known.where("toxic = 1").orderBy(order).limit(size).unionByName(known.where("toxic = 0").orderBy(order).limit(size))
    return stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
                  .select("text", "toxic").repartition(32), "labelled-texts")


def _learned_insults(sample: DataFrame) -> dict[str, float]:
    """Words and word beginnings typical of toxic texts, by the number of their different surroundings."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}']+"), lambda w: F.length(w) > 2)
    pairs = sample.select("toxic", words.alias("w")).select("toxic", F.explode(F.arrays_zip(
        F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))).alias("p")).where("p.word is not null")
    stems = [F.when(F.length("p.word") > n, F.concat(F.substring("p.word", 1, n), F.lit("*"))) for n in STEMS]
    terms = pairs.select("toxic", "p.before", F.explode(F.array("p.word", *stems)).alias("term")).where("term is not null")
    counts = (terms.distinct().groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")))
    texts = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return {}
    ratio = (F.col("bad") / F.lit(texts[1])) / ((F.col("good") + 0.5) / F.lit(texts[0]))
    # The sample bounds their number.
    best = counts.where(F.col("bad") >= LEAST_SURROUNDINGS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO).collect()
    return {row.term: float(min(np.log(row.ratio) / np.log(LEAST_RATIO), 2.0)) for row in best}


def learn(docs: DataFrame, labels: DataFrame, sample_size: int = SAMPLE) -> Grammar:
    """Learn insults and the final curve from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers."""
    sample = _labelled(docs, labels, sample_size)
    grammar = Grammar(_learned_insults(sample))

    @F.arrow_udf("double")
    def raw(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.raw(t) for t in texts.to_pylist()], pa.float64())

    rows = np.array(sample.select("toxic", raw("text")).collect(), float).reshape(-1, 2)  # at most 2 x sample_size
    if len(np.unique(rows[:, 0])) == 2:
        grammar.slope, grammar.offset = _logistic(rows[:, 1], rows[:, 0])
    return grammar


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton's method, both labels counting the same in total."""
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(beta[0]), float(beta[1])


def toxicity(text: Column, grammar: Grammar) -> Column:
    """The probability that a text is toxic."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(t.as_py()) for t in texts], pa.float64())

    return score(F.coalesce(text, F.lit("")))
