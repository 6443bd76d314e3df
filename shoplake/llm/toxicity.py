"""Toxicity of texts from a learned lexicon, tolerant of misspellings.

The lexicon is learned from labelled texts: words, and beginnings of words,
that toxic texts use far more often than others.  Whole words are found
despite one wrong, missing or extra letter: a Levenshtein automaton for the
word at hand runs down the trie of the lexicon and follows only branches
that can still match.  The words around a find decide whether it is said or
only quoted.  A logistic model turns the finds of a text into a score.

Both are fitted on a bounded sample of labelled texts: the terms on one half,
the weights on the other.  Labels serve for fitting alone; a score depends
on nothing but the text.  NULL and empty texts get the score of a text
without finds.  Repeated rows are scored each.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplake.llm.tables import prepare_text, texts
from shoplake.llm.vocabulary import WordCache

# Labelled texts that a model is fitted on, at most.
FIT_ROWS = 12_000
# A term is found in at least so many toxic texts, and is so many times as
# frequent there as elsewhere.
TERM_TEXTS, TERM_LIFT = 5, 25.0
# Terms looked at, the best first, and how often each toxic text should be covered.
MAX_TERMS = 10_000
COVER = 8
# Lengths of the word beginnings that can be terms of their own.
STEMS = range(4, 9)
# Shortest word that is also found with one letter wrong.
FUZZY_LENGTH = 5
# Words before and after a find that tell whether it is quoted.
WINDOW = 6
REPORTING = {"said", "says", "saying", "called", "calling", "quote", "quoted", "quoting", "word",
             "term", "slur", "wrote", "writes"}
QUOTES = re.compile(r"[\"“”„«»‘’]")
TRIM = re.compile(r"^[\W_]+|[\W_]+$")


class Lexicon:
    """Whole words in a trie, and beginnings of words, each with a weight."""

    def __init__(self, words: dict[str, float], stems: dict[str, float]):
        self.words, self.stems = words, stems
        self.trie: dict = {}
        fuzzy = [w for w in words if len(w) >= FUZZY_LENGTH]
        for word in fuzzy:
            node = self.trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = words[word]
        # One wrong letter leaves either the start or the end of a word intact
        # and changes its length by one at most.
        self.starts: set[tuple[int, str]] = set()
        self.ends: set[tuple[int, str]] = set()
        for word in fuzzy:
            half = len(word) // 2
            for length in range(len(word) - 1, len(word) + 2):
                self.starts.add((length, word[:min(4, half)]))
                self.ends.add((length, word[-min(4, len(word) - half):]))

    def find(self, token: str) -> tuple[float, bool] | None:
        """Weight of a token, and whether it was found letter by letter."""
        word = TRIM.sub("", token)
        if not word:
            return None
        exact = max([self.words.get(word, 0.0)]
                    + [self.stems.get(word[:n], 0.0) for n in STEMS if n <= len(word)])
        if exact:
            return exact, True
        if self._may_be_near(word):
            near = self._near(word)
            if near:
                return near, False
        return None

    def _may_be_near(self, word: str) -> bool:
        n = len(word)
        return (n >= FUZZY_LENGTH - 1
                and (any((n, word[:k]) in self.starts for k in (4, 3, 2))
                     or any((n, word[-k:]) in self.ends for k in (4, 3))))

    def _near(self, word: str) -> float:
        """Best weight of a lexicon word within one edit.

        The automaton's state is two sets of positions in ``word``, as bits:
        those reached without an error and with at most one.
        """
        where: dict[str, int] = {}
        for i, letter in enumerate(word):
            where[letter] = where.get(letter, 0) | 1 << i
        end, best = 1 << len(word), 0.0
        todo = [(self.trie, 1, 3)]
        while todo:
            node, clean, one = todo.pop()
            for letter, below in node.items():
                if letter == "":
                    if (clean | one) & end:
                        best = max(best, below)
                    continue
                hit = where.get(letter, 0)
                next_clean = (clean & hit) << 1
                next_one = (one & hit) << 1 | clean | clean << 1 | next_clean << 1 | next_clean
                if next_one & (end << 1) - 1:
                    todo.append((below, next_clean, next_one))
        return best


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_widened(features) @ self.weights, -30, 30)))


def _widened(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1))])


def measure(text: str, found: WordCache) -> list[float]:
    """Finds of a text: best and total weight said, best misspelled, best quoted."""
    tokens = text.lower().split()
    said = total = near = quoted = 0.0
    for i, find in enumerate(map(found.__getitem__, tokens)):
        if find is None:
            continue
        weight, exact = find
        before, after = tokens[max(0, i - WINDOW):i + 1], tokens[i:i + WINDOW + 1]
        if ((QUOTES.search(" ".join(before)) and QUOTES.search(" ".join(after)))
                or not REPORTING.isdisjoint(before)):
            quoted = max(quoted, weight)
        elif exact:
            said, total = max(said, weight), total + weight
        else:
            near = max(near, weight)
    return [said, math.log1p(total), near, quoted]


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit a model on at most ``fit_rows`` labelled texts, chosen by a hash of the id."""
    spark = docs.sparkSession
    prepare_text(spark)
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("at", F.xxhash64("doc_id", F.lit(5))).orderBy("at").limit(fit_rows))
    # The sample has at most fit_rows rows.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    half = F.col("at") % 2 == 0
    totals = {r["toxic"]: r["n"] for r in
              sample.where(half).groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    lexicon = _terms(sample.where(half).select("text", "toxic", "at"), totals.get(1, 0), totals.get(0, 0))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = WordCache(lexicon.find)
        for batch in batches:
            rows = [measure(t, found) for t in texts(batch.column(0))]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["toxic", "found"])

    rows = (sample.where(~half).select("text", "toxic")
            .mapInArrow(features, "toxic int, found array<double>").collect())
    x = np.array([r["found"] for r in rows], float).reshape(-1, 4)
    return Model(lexicon, _logistic(_widened(x), np.array([r["toxic"] for r in rows], float)))


def _terms(sample: DataFrame, n_toxic: int, n_clean: int) -> Lexicon:
    """Terms that set toxic texts apart; stems carry a ``*`` at the end until chosen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: dict[str, list[int]] = {}
        clean: Counter[str] = Counter()
        for batch in batches:
            for text, label, at in zip(texts(batch.column(0)), *map(pa.Array.to_pylist, batch.columns[1:])):
                words = {TRIM.sub("", w) for w in text.lower().split()} - {""}
                terms = words | {w[:n] + "*" for w in words for n in STEMS if len(w) >= n}
                if label:
                    for term in terms:
                        toxic.setdefault(term, []).append(at)
                else:
                    clean.update(terms)
        terms = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array([toxic.get(t) for t in terms], pa.list_(pa.int64())),
             pa.array([clean[t] for t in terms], pa.int64())], names=["term", "toxic", "clean"])

    lift = (F.size("toxic") / max(n_toxic, 1)) / ((F.col("clean") + 0.5) / max(n_clean, 1))
    found = (sample.mapInArrow(count, "term string, toxic array<long>, clean long").groupBy("term")
             .agg(F.flatten(F.collect_list("toxic")).alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.size("toxic") >= TERM_TEXTS).withColumn("lift", lift)
             .where(F.col("lift") >= TERM_LIFT)
             .orderBy(F.desc(F.size("toxic") * F.log("lift")), "term").limit(MAX_TERMS).collect())
    members = {r["term"]: set(r["toxic"]) for r in found}
    commonest: Counter[str] = Counter()
    for word in (t for t in members if not t.endswith("*")):
        for n in STEMS:
            commonest[word[:n] + "*"] = max(commonest[word[:n] + "*"], len(members[word]))
    # A stem stands for several words; the stem of a single word says nothing new.
    chosen = _cover({t: m for t, m in members.items() if len(m) >= 2 * commonest.get(t, 0)})
    weights = {r["term"]: math.log(r["lift"]) for r in found}
    return Lexicon({t: weights[t] for t in chosen if not t.endswith("*")},
                   {t[:-1]: weights[t] for t in chosen if t.endswith("*")})


def _cover(members: dict[str, set[int]], times: int = COVER) -> set[str]:
    """Few terms that together occur ``times`` times in every text, as far as they can.

    Copies of one toxic text make all its words look toxic.  Covering texts,
    not counting them, keeps only words that many different texts need.
    """
    terms = list(members)
    number = {m: i for i, m in enumerate(sorted(set().union(*members.values())))}
    holds = np.zeros((len(terms), len(number)), np.float32)
    for i, term in enumerate(terms):
        holds[i, [number[m] for m in members[term]]] = 1
    wanted, chosen = np.full(len(number), times, np.float32), set()
    while terms:
        gain = holds @ (wanted > 0)
        best = int(gain.argmax())
        if gain[best] < TERM_TEXTS:
            break
        chosen.add(terms[best])
        wanted -= holds[best]
        holds[best] = 0
    return chosen


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty on the weights."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w


def add_toxicity(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; a column of that name is replaced."""
    prepare_text(docs.sparkSession)
    rows = docs.drop("toxicity")
    at = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        found = WordCache(model.lexicon.find)
        for batch in batches:
            features = np.array([measure(t, found) for t in texts(batch.column(at))], float)
            scores = model.score(features.reshape(-1, 4))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)],
                                             names=[*batch.schema.names, "toxicity"])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("toxicity", DoubleType())]))
