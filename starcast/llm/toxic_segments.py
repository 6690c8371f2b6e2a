"""Toxic passages as maximum-scoring segments of token log-odds.

Training counts how often each word occurs in toxic and in clean documents.
Log-odds are smoothed along the word's beginnings: the Dirichlet prior of a
word is the rate of its first six characters, theirs that of the first five,
and so on up to the rate of all words.  Inflected forms that training never saw
so inherit the odds of their stem.

A text is scanned once.  Common words cost a little, toxic ones gain, and every
maximal segment with a positive sum is a passage.  How high the best segment of
a clean text of n words gets follows an extreme-value law, exp(-K n e^(-L s));
its parameters and a logistic curve over them, fitted on labelled documents that
the counts haven't seen, turn the best passage into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.text import whole
from starcast.session import materialize

MAX_LABELLED = 30_000   # training uses at most about so many labelled documents
STEMS = (3, 4, 5, 6)    # lengths of word beginnings, each the prior of the next
PRIOR = 10.0            # weight of the prior, in documents
COST = 2.0              # of every word, in nats
LEAST_CHANGE = 0.3      # words and stems nearer than this to their prior are left out
MARKS = ".,;:!?\"'()[]{}*$%&#|<>"


class ToxicModel(NamedTuple):
    odds: dict[str, float]      # log-odds against all words; stems end in '~'
    rate: float                 # L
    spread: float               # K
    weights: tuple[float, ...]  # logistic: constant, best passage, all passages


def plain(word: str) -> str:
    return word.lower().strip(MARKS)


class _Scores(dict):
    """Score of each word as written, looked up once per word and task."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> float:
        key = plain(word)
        value = self.odds.get(key)
        for size in reversed(STEMS):
            if value is None and len(key) >= size:
                value = self.odds.get(key[:size] + "~")
        if len(self) > 500_000:
            self.clear()
        self[word] = value = (value or 0.0) - COST
        return value


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in one pass over the gains.

    A candidate is joined with an earlier one when the sum before that one is
    lower and the sum after it no higher than the candidate's own.
    """
    total = np.concatenate([[0.0], np.cumsum(scores)])
    # start, end, sum before, sum after, and the nearest earlier candidate with a lower sum before
    found: list[tuple[int, int, float, float, int]] = []
    for at in np.flatnonzero(scores > 0):
        start, end, before, after = int(at), int(at) + 1, total[at], total[at + 1]
        k = len(found) - 1
        while k >= 0 and found[k][2] >= before:
            k = found[k][4]
        while k >= 0 and found[k][3] < after:
            start, _, before, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((start, end, before, after, k))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def _evidence(passages: list[tuple[int, int, float]], n_words: int, rate: float, spread: float) -> tuple[float, float]:
    """How far the best passage, and all of them together, exceed the chance level."""
    level = math.log(spread * max(n_words, 1))
    excess = [rate * score - level for *_, score in passages]
    return max(excess, default=-level), sum(x for x in excess if x > 0)


def _word_odds(words: pd.DataFrame, base: float) -> pd.DataFrame:
    """Log-odds of words and stems; all words of a stem must be there."""
    words = words.assign(toxic=words["toxic"].astype(float), clean=words["clean"].astype(float))
    prior, out = pd.Series(base, index=words.index), []
    odds = lambda rate: np.log(rate / (1 - rate)) - math.log(base / (1 - base))
    for size in (*STEMS, None):
        long = words["word"].str.len() >= (size or 0)
        key = words["word"].str[:size] + ("~" if size else "")
        sums = words[long].groupby(key[long])[["toxic", "clean"]].sum()
        before = prior[long].groupby(key[long]).first()
        rate = (sums["toxic"] + PRIOR * before) / (sums.sum(axis=1) + PRIOR)
        changed = (odds(rate) - odds(before)).abs() > LEAST_CHANGE
        out.append(pd.DataFrame({"word": rate.index[changed], "odds": odds(rate)[changed]}))
        # What is left out must leave its prior to those below it.
        prior = prior.where(~long, key.map(rate.where(changed, before)).fillna(prior))
    return pd.concat(out)


def train(documents: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
          label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicModel:
    """Fits the model to the labelled documents where `learn` holds.

    If there are more than `max_labelled`, a hash of the key picks about that
    many, which bounds the model and what reaches the driver.  Two thirds give
    the word counts, the rest the calibration.
    """
    marked = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(label).cast("int")).alias("toxic"))
    draw = F.pmod(F.xxhash64(F.lit("toxic"), "key"), F.lit(1_000_000)) / 1e6
    share = min(1.0, max_labelled / max(1, marked.count()))
    rows = materialize(documents.where(learn).select(F.col(key).alias("key"), whole(text).alias("text"))
                       .join(marked.where(draw < share), "key")
                       .select("toxic", "text", (draw < share * 2 / 3).alias("counted")), "labelled")
    word = F.regexp_replace(F.lower("word"), r"^[\p{Punct}]+|[\p{Punct}]+$", "")
    words = materialize(
        rows.where("counted").select("toxic", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"))
        .groupBy(word.alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .where("word <> ''"), "labelled-words")
    toxic, clean = (x or 0 for x in words.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return ToxicModel({}, 1.0, 1.0, (-3.0 if not toxic else 3.0, 0.0, 0.0))
    base = toxic / (toxic + clean)
    odds = {row.word: row.odds for row in words.groupBy(F.pmod(F.hash(F.substring("word", 1, STEMS[0])), F.lit(24)).alias("part")).applyInPandas(
        lambda group: _word_odds(group, base), "word string, odds double").collect()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(odds)
        for batch in batches:
            found = [_scan(text.as_py(), scores) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[x[2] for x in passages] for _, passages in found], pa.list_(pa.float64()))],
                ["toxic", "n", "scores"])

    seen = rows.where("NOT counted").select("toxic", "text").mapInArrow(
        scan, "toxic int, n long, scores array<double>").collect()
    rate, spread = _extreme_value_law([(row.n, max(row.scores, default=0.0)) for row in seen if not row.toxic])
    evidence = np.array([_evidence([(0, 0, s) for s in row.scores], row.n, rate, spread) for row in seen]).reshape(-1, 2)
    return ToxicModel(odds, rate, spread, _logistic(evidence, np.array([row.toxic for row in seen], float)))


def _extreme_value_law(best: list[tuple[int, float]]) -> tuple[float, float]:
    """(L, K) from the best scores of clean texts, by their mean and deviation."""
    if not best:
        return 1.0, 1.0
    n, score = np.array(best, float).T
    length, rate = np.log(np.maximum(n, 1)), 1.0
    for _ in range(50):
        rest = score - length / rate
        rate = min(5.0, max(0.2, math.pi / math.sqrt(6) / max(rest.std(), 1e-3)))
    return rate, math.exp(min(50.0, max(-50.0, rate * (score - length / rate).mean() - 0.5772)))


def _squash(evidence: np.ndarray) -> np.ndarray:
    """Constant, best passage and all passages; very strong evidence levels off."""
    best, every = evidence.T
    return np.stack([np.ones(len(best)), np.clip(best, -10, 10) / 5, np.log1p(every)], axis=1)


def _logistic(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Weights by Newton's method with a small ridge."""
    if not len(toxic):
        return (-3.0, 3.0, 1.0)
    x, w = _squash(evidence), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), x.T @ (toxic - p) - w)
    return tuple(float(v) for v in w)


def _scan(text: str, scores: _Scores) -> tuple[int, list[tuple[int, int, float]]]:
    words = text.split()
    return len(words), segments(np.fromiter(map(scores.__getitem__, words), float, len(words)))


def score_documents(documents: DataFrame, model: ToxicModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, passages) of every document.

    score is the probability that the text is toxic.  passages has the
    significant segments: first word, end (exclusive) and score.  Null and
    empty texts have no passages and the score of a text without evidence.
    """
    kind = documents.schema[key].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = _Scores(model.odds)
        for batch in batches:
            found = [_scan(text.as_py(), scores) for text in batch.column("text")]
            evidence = np.array([_evidence(p, n, model.rate, model.spread) for n, p in found]).reshape(-1, 2)
            p = 1 / (1 + np.exp(-_squash(evidence) @ np.array(model.weights)))
            passages = [[{"start": a, "end": b, "score": s} for a, b, s in segs
                         if model.rate * s > math.log(model.spread * max(n, 1))] for n, segs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(p), pa.array(passages, pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                ["key", "score", "passages"])

    return (documents.select(F.col(key).alias("key"), whole(text).alias("text")).mapInArrow(
        score, f"key {kind}, score double, passages array<struct<start:int,end:int,score:double>>")
        .withColumnRenamed("key", key))
