import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from groupsort.llm.quality import fit_quality, quality_score
from groupsort.llm.toxicity import fit_toxicity, label_model, toxicity_score

WORDS = [a + b + c for a in ("ma", "ri", "to", "se") for b in ("lo", "ne", "ka") for c in ("", "s", "ra", "mi")]
ODD = [(9001, None), (9002, ""), (9003, "\U0001f600 !"), (9004, "malo " * 40000), (None, "malo"), (9001, "malo")]


def auc(score, truth):
    score, truth = np.array(score), np.array(truth) == 1
    return (score[truth][:, None] > score[~truth]).mean()


@pytest.mark.parametrize(("fit", "score", "mark"), [
    # Made-up insults, and shouted text, for the test.
    (fit_toxicity, toxicity_score, lambda pick, words, bad: [*words, pick.choice(["grobix", "grobian", "flegel"])] if bad else words),
    (fit_quality, quality_score, lambda pick, words, good: words if good else [w.upper() + "!!" for w in words]),
])
def test_held_out_rows_are_told_apart(spark, documents, fit, score, mark):
    pick = random.Random(6)
    truth = {i: int(pick.random() < 0.3) for i in range(600)}
    rows = [(i, " ".join(mark(pick, pick.choices(WORDS, k=pick.randint(40, 120)), t))) for i, t in truth.items()]
    docs = documents(rows + ODD).selectExpr("*", "1 AS label", "2 AS score")
    labels = spark.createDataFrame([(i, t) for i, t in truth.items() if i % 3], "doc_id long, mine int")
    model = fit(docs, labels, label="mine")
    got = docs.withColumn("score", score(F.col("text"), model)).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score, truth[r.doc_id]) for r in got if r.doc_id in truth and r.doc_id % 3 == 0]
    assert auc(*zip(*held)) > 0.98


@pytest.mark.parametrize(("fit", "score", "without"), [(fit_toxicity, toxicity_score, 0.0), (fit_quality, quality_score, 0.5)])
def test_without_labels(spark, documents, fit, score, without):
    docs = documents(ODD)
    model = fit(docs, spark.createDataFrame([], "doc_id long, mine int"), label="mine")
    assert {round(r[0], 6) for r in docs.select(score(F.col("text"), model)).collect()} == {without}


def test_voters_that_repeat_each_other_share_a_vote():
    draw = np.random.default_rng(0)
    n, languages, each = 6000, 3, 3
    truth, language = draw.random(n) < 0.3, draw.integers(0, languages, n)
    # Every voter knows one language, and is silent in the others.
    knows = np.repeat(np.arange(languages), each)
    hits, errors = 0.6, 0.05
    votes = (draw.random((n, len(knows))) < np.where(truth, hits, errors)[:, None]) & (language[:, None] == knows)

    def chance(rate):
        """The probability of each text's votes, whatever its language."""
        alike = [np.where(votes, rate, 1 - rate)[:, knows == i].prod(axis=1) * ~votes[:, knows != i].any(axis=1)
                 for i in range(languages)]
        return np.mean(alike, axis=0)

    best = ((0.3 * chance(hits) > 0.7 * chance(errors)) == truth).mean()
    label = np.where(np.arange(n) < 600, truth, np.nan)
    once = label_model(votes.astype(float), label)
    echoed = label_model(np.column_stack([votes[:, :1]] * 6 + [votes[:, 1:]]).astype(float), label)
    for belief in (once, echoed):
        assert ((belief > 0.5) == truth).mean() > best - 0.02
    # About half of the texts that only the first voter marks are toxic; six full votes would make that certain.
    alone = votes[:, 0] & (votes.sum(axis=1) == 1)
    assert echoed[alone].mean() < 0.9
