"""Toxic texts, learned by weak supervision.

Many voters, each a word or the way words start, vote on whether a text is
toxic.  A generative label model estimates how accurate each voter is and how
strongly voters repeat each other, and turns their votes into a probability
for every text of a sample, labelled or not.  A linear classifier trained on
these probabilities then scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupsort.llm.linear import fit_logistic, label_weight, labelled_sample, sigmoid
from groupsort.sources.storage import stable

_WORD = re.compile(r"\w+")
_STARTS = (4, 5, 6, 7)
_WORDS_KEPT = 500_000  # words whose voters one task remembers


def patterns(word: str) -> list[str]:
    """What a voter can look for in a word: its first letters (``lowe``), or all of it (``clown$``)."""
    return [word[:n] for n in _STARTS if len(word) >= n] + ([word + "$"] if len(word) > 2 else [])


def words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class ToxicityModel:
    """The weight of each pattern that a text holds, and the intercept."""

    weights: dict[str, float]
    intercept: float


class VoterIndex:
    """Finds the voters that a text sets off; lives in one task."""

    def __init__(self, voters: list[str]):
        self.number = {v: i for i, v in enumerate(voters)}
        self.by_word: dict[str, tuple[int, ...]] = {}

    def votes(self, text: str | None) -> list[int]:
        found: set[int] = set()
        for word in words(text):
            hits = self.by_word.get(word)
            if hits is None:
                if len(self.by_word) >= _WORDS_KEPT:
                    self.by_word.clear()
                hits = tuple(self.number[p] for p in patterns(word) if p in self.number)
                self.by_word[word] = hits
            found.update(hits)
        return sorted(found)


def _pattern_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts[label].update({p for w in words(text) for p in patterns(w)})
        keys = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([c[k] for k in keys], pa.int64()) for c in counts)],
            names=["pattern", "clean", "toxic"])


def choose_voters(sample: DataFrame, most: int, least_texts: int = 3) -> list[str]:
    """The ``most`` patterns that mark toxic texts best among the labelled rows of ``sample``.

    A voter must occur in ``least_texts`` toxic texts and be five times as
    frequent there as in clean ones.
    """
    labelled = sample.where("label IS NOT NULL")
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not totals.get(0) or not totals.get(1):
        return []
    clean, toxic = (F.col("clean") / totals[0]), (F.col("toxic") / totals[1])
    counts = labelled.mapInArrow(_pattern_counts, "pattern string, clean long, toxic long")
    counts = counts.groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = counts.where((F.col("toxic") >= least_texts) & (toxic > 5 * clean)).orderBy(
        (toxic - 5 * clean).desc(), "pattern").limit(most)
    return [r.pattern for r in best.collect()]


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from ``votes`` (texts by voters, 0 or 1) and known labels.

    Every voter has a hit rate on toxic and one on clean texts, estimated by
    expectation maximization.  A voter that finds nothing abstains: most know one
    language or one insult only, but that all are silent is a vote of its own.
    A known label (NaN where unknown) is one more,
    very accurate voter.  Voters that tend to fire together within a class
    share one vote: each counts by the inverse of its summed correlations.
    """
    silent = votes.sum(axis=1, keepdims=True) == 0
    votes = np.hstack([votes, silent])
    known = ~np.isnan(label)
    gold = np.where(known, np.where(label == 1, 6.0, -6.0), 0.0)
    belief = np.where(known, label, label[known].mean() if known.any() else 0.5)
    for _ in range(rounds):
        prior = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        on_toxic = (belief @ votes + 0.05) / (belief.sum() + 1)
        on_clean = ((1 - belief) @ votes + 0.05) / ((1 - belief).sum() + 1)
        expected = np.outer(belief, on_toxic) + np.outer(1 - belief, on_clean)
        rest = votes - expected
        scale = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
        share = 1 / together.sum(axis=0).clip(1)
        odds = np.log(prior / (1 - prior)) + votes @ (share * np.log(on_toxic / on_clean)) + gold
        renewed = sigmoid(odds)
        if np.abs(renewed - belief).max() < 1e-4:
            break
        belief = renewed
    return belief


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000, unlabelled: int = 3000,
                 voters: int = 600, label: str = "toxic") -> ToxicityModel:
    """Learn from ``labels`` (``doc_id`` and a 0/1 column, 1 for toxic text).

    At most ``per_class`` whole texts of each label and ``unlabelled`` others
    are used, and at most ``voters`` voters; only the votes reach the driver.
    Without labels of both kinds nothing is toxic.
    """
    sample = stable(labelled_sample(docs, labels, label, per_class, unlabelled))
    chosen = choose_voters(sample, voters)
    if not chosen:
        return ToxicityModel({}, -30.0)

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = VoterIndex(chosen)
        for batch in batches:
            fired = [index.votes(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(fired, pa.list_(pa.int32()))], names=["label", "fired"])

    rows = sample.mapInArrow(cast, "label int, fired array<int>").toPandas()
    votes = np.zeros((len(rows), len(chosen)), np.float64)
    for i, fired in enumerate(rows.fired):
        votes[i, list(fired)] = 1
    known = rows.label.to_numpy(float)
    belief = label_model(votes, known)
    weights = fit_logistic(votes, belief, label_weight(labels, label, known), ridge=0.1)
    return ToxicityModel(dict(zip(chosen, weights[:-1].tolist())), float(weights[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that ``text`` is toxic.  Null counts as empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = VoterIndex(list(model.weights))
        weights = np.array(list(model.weights.values()))
        for texts in batches:
            yield pd.Series(sigmoid(np.array([weights[index.votes(t)].sum() for t in texts]) + model.intercept))
    return score(text)
