import random

import numpy as np
import pytest

from groupsort.llm.mixing import fit_rates, mix_to_targets

VOCABULARY = {"en": [f"en{i}" for i in range(60)], "de": [f"de{i}" for i in range(60)], "fr": [f"fr{i}" for i in range(60)]}


def text(pick, *langs, n=60):
    return " ".join(w for lang in langs for w in pick.choices([*VOCABULARY[lang], "both"], k=n))


def test_expected_tokens_match_targets(spark):
    pick = random.Random(5)
    rows = [(i, text(pick, lang, n=pick.randint(20, 90)), lang, 0) for i, lang in enumerate(["en"] * 60 + ["de"] * 25 + ["fr"] * 15)]
    rows += [(200, text(pick, "en", "de"), None, 0), (201, None, "en", 0), (202, "", None, 0), (203, "?", None, 0), (None, "en1 en2", None, 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, rate int")
    out = mix_to_targets(docs, {"en": 0.2, "de": 0.5, "fr": 0.3})
    got = out.toPandas()
    assert len(got) == len(rows) and (got.rate >= 0).all()
    tokens = np.stack(got.shares) * (got.rate * got.tokens).to_numpy()[:, None]
    assert tokens.sum(axis=0) / got.tokens.sum() == pytest.approx([0.2, 0.5, 0.3], abs=1e-4)
    both = got[got.doc_id == 200].iloc[0]
    assert both.shares[:2] == pytest.approx([0.5, 0.5], abs=0.1)
    known = got[got.lang.notna() & (got.tokens > 0)]
    assert ([["en", "de", "fr"][np.argmax(s)] for s in known.shares] == known.lang).all()


def test_targets_out_of_reach_are_met_as_nearly_as_possible(spark):
    rows = [(100.0, [0.9, 0.1]), (50.0, [0.6, 0.4])]
    df = spark.createDataFrame(rows, "tokens double, shares array<double>")
    rates = [r[0] for r in df.select(fit_rates(df, np.array([0.0, 60.0]))).collect()]
    # Only the second document is used: least squares of 50 * rate * (0.6, 0.4) against (0, 60).
    assert rates == pytest.approx([0, 60 * 0.4 / 50 / (0.6**2 + 0.4**2)], abs=1e-3)


def least_misfit(weights, target):
    """The least distance of ``weights @ rates`` from ``target`` over nonnegative rates, by active sets."""
    rates, used = np.zeros(weights.shape[1]), np.zeros(weights.shape[1], bool)
    while True:
        gain = np.where(used, -1, weights.T @ (target - weights @ rates))
        if gain.max() <= 1e-9 * target.sum():
            return np.linalg.norm(weights @ rates - target)
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(rates)
            best[used] = np.linalg.lstsq(weights[:, used], target, rcond=None)[0]
            if best[used].min() > 0:
                rates = best
                break
            falling = used & (best <= 0)
            rates = rates + (rates[falling] / (rates[falling] - best[falling])).min() * (best - rates)
            used &= rates > 1e-12


@pytest.mark.parametrize("seed", range(12))
def test_misfit_is_the_least_possible(spark, seed):
    draw = np.random.default_rng(seed)
    domains, n = draw.integers(2, 5), draw.integers(5, 50)
    shares = draw.dirichlet(np.full(domains, draw.choice([0.3, 1, 5])), n)
    tokens = draw.integers(1, 300, n).astype(float)
    target = draw.dirichlet(np.ones(domains)) * tokens.sum()
    df = spark.createDataFrame([(t, s.tolist()) for t, s in zip(tokens.tolist(), shares)], "tokens double, shares array<double>").coalesce(1)
    rates = np.array([r[0] for r in df.select(fit_rates(df, target)).collect()])
    weights = (shares * tokens[:, None]).T
    assert (rates >= 0).all()
    assert np.linalg.norm(weights @ rates - target) <= least_misfit(weights, target) + 2e-3 * tokens.sum()


def test_empty_table(spark):
    assert mix_to_targets(spark.createDataFrame([], "doc_id long, text string, lang string"), {"en": 1, "de": 1}).count() == 0
