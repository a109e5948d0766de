"""Weight documents so that the corpus meets a target mix of domains.

A document may belong to several domains at once.  A classifier learned from
documents with a known domain gives every text a share in each domain.  Then
each document gets a rate, the number of times to use it, so that the expected
tokens of each domain match their targets: nonnegative least squares, solved
by projected gradient steps over the distributed documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupsort.sources.storage import stable

_WORD = re.compile(r"\w+")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each domain a word occurs."""
    for batch in batches:
        counts = Counter(
            (domain, word) for text, domain in zip(batch.column("text").to_pylist(), batch.column("domain").to_pylist())
            for word in set(_WORD.findall((text or "").lower())))
        domains, words = zip(*counts) if counts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array(domains, pa.int32()), pa.array(list(counts.values()), pa.int64())],
            names=["word", "domain", "n"])


def learn_domains(docs: DataFrame, label: str, domains: list[str], per_domain: int = 1000, vocabulary: int = 5000,
                  key: str = "doc_id", text: str = "text") -> dict[str, np.ndarray]:
    """The log-likelihood of the ``vocabulary`` most telling words in each domain.

    Learned from at most ``per_domain`` whole texts of each domain, chosen by a
    hash of their key.
    """
    number = F.array_position(F.array(*map(F.lit, domains)), F.col(label)).cast("int") - 1
    labelled = docs.select(key, number.alias("domain")).where(f"domain >= 0 AND `{key}` IS NOT NULL")
    chosen = None
    for d in range(len(domains)):
        part = labelled.where(F.col("domain") == d).orderBy(F.xxhash64(key), key).limit(per_domain)
        chosen = part if chosen is None else chosen.union(part)
    keys = chosen.groupBy(key).agg(F.min("domain").alias("domain"))
    sample = stable(docs.select(key, F.col(text).alias("text")).join(F.broadcast(keys), key).select("text", "domain"))
    texts = {r.domain: r["count"] for r in sample.groupBy("domain").count().collect()}
    share = F.create_map(*[F.lit(x) for d in range(len(domains)) for x in (d, 1.0 / texts.get(d, 1))])
    counted = sample.mapInArrow(_word_counts, "word string, domain int, n long").groupBy("word", "domain").agg(
        (F.sum("n") * F.element_at(share, F.col("domain"))).alias("rate"))
    telling = counted.groupBy("word").agg(
        (F.max("rate") - (F.sum("rate") - F.max("rate")) / max(1, len(domains) - 1)).alias("gap"),
        F.collect_list(F.struct("domain", "rate")).alias("rates")).orderBy(F.desc("gap"), "word").limit(vocabulary)
    model = {}
    for row in telling.collect():
        rates = np.full(len(domains), 1e-3)
        for r in row.rates:
            rates[r.domain] += r.rate
        model[row.word] = np.log(rates / rates.sum())
    return model


def domain_shares(text: Column, model: Mapping[str, np.ndarray], domains: int) -> Column:
    """The share of a text that belongs to each domain, as an array that sums to 1.

    Every stretch of ten known words is judged by itself and the shares are
    the stretches' mean, so a text in two languages belongs to both.  Texts
    without known words belong to all domains alike.
    """
    @F.pandas_udf("array<double>")
    def shares(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        number = {w: i for i, w in enumerate(model)}
        weights = np.array([*model.values()]).reshape(-1, domains)
        for texts in batches:
            result = []
            for text in texts:
                known = [number[w] for w in _WORD.findall((text or "").lower()) if w in number]
                if not known:
                    result.append(np.full(domains, 1 / domains))
                    continue
                odds = np.add.reduceat(weights[known], np.arange(0, len(known), 10), axis=0)
                belief = np.exp(odds - odds.max(axis=1, keepdims=True))
                result.append((belief / belief.sum(axis=1, keepdims=True)).mean(axis=0))
            yield pd.Series(result)
    return shares(text)


def fit_rates(weighed: DataFrame, target: np.ndarray, nearness: float = 1e-7, rounds: int = 100,
              tolerance: float = 1e-6) -> Column:
    """The rate of each row of ``weighed`` (``tokens``, ``shares``) as a column over it.

    All rates start at 1.  Each round sums the domains' expected tokens over
    all documents and moves every rate against the gradient of the squared
    misfit; the moves add up, and where they would take a rate below 0 it is 0.
    A step is scaled by how strongly the documents in use tie the domains
    together, and shortened until it leads nearer to the optimum, so the fit
    always settles; if ``rounds`` don't suffice, an error says so.  Only sums
    reach Spark's driver: one per domain and pair of domains.

    ``nearness`` is the weight of the rates' distance from 1 against the misfit:
    of all rates that meet the targets equally well, those nearest 1 are found.
    """
    n = len(target)
    share = [F.get("shares", F.lit(d)) for d in range(n)]

    def rate(moves: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((share[d] * float(moves[d]) for d in range(n)), F.lit(0.0)))

    def judge(moves: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
        """The height above the optimum, up to a constant, its slope and curvature, and all tokens."""
        moved = weighed.select("tokens", "shares", rate(moves).alias("rate"))
        used = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0.0)
        sums = [x or 0.0 for x in moved.agg(
            F.sum("tokens"), F.sum(F.col("tokens") * F.col("rate")**2),
            *[F.sum(F.col("rate") * F.col("tokens") * share[d]) for d in range(n)],
            *[F.sum(used * share[a] * share[b]) for a in range(n) for b in range(n)]).first()]
        weight = nearness * sums[0]
        return (weight * moves @ moves / 2 + sums[1] / 2 + target @ moves,
                weight * moves + target - np.array(sums[2:2 + n]),
                np.array(sums[2 + n:]).reshape(n, n) + weight * np.eye(n), sums[0])

    moves = np.zeros(n)
    height, slope, curvature, total = judge(moves)
    if not total:
        return F.lit(1.0)
    step = np.linalg.solve(curvature, slope)
    for _ in range(rounds):
        if np.abs(slope).max() <= tolerance * total:
            return rate(moves)
        lower, *there = judge(moves - step)
        if lower <= height - 1e-4 * slope @ step:
            moves, height, (slope, curvature, _) = moves - step, lower, there
            step = np.linalg.solve(curvature, slope)
        else:
            step = step / 4
    raise RuntimeError(f"the rates have not settled after {rounds} rounds")


def mix_to_targets(docs: DataFrame, targets: Mapping[str, float], label: str = "lang", key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` with ``tokens``, ``shares`` (by domain, in the order of ``targets``) and ``rate``.

    ``targets`` gives each domain's wanted part of all tokens; rows with that
    domain in ``label`` teach the classifier, and it judges every row, labelled
    or not.  A rate of 0.4 means to keep the document with probability 0.4, and
    2 to use it twice.  Tokens are counted as words.

    Null and empty texts have no tokens, so their rate changes nothing.  A
    target that no document can serve is met as nearly as possible.  Repeated
    rows each get the same rate.  Columns named like the added ones are
    replaced; an empty table gives an empty result.
    """
    domains = list(targets)
    model = learn_domains(docs, label, domains, key=key, text=text)
    plain = docs.drop("tokens", "shares", "rate")
    size = F.when(F.coalesce(F.trim(text), F.lit("")) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+")))
    weighed = plain.withColumns({"tokens": size.cast("double"), "shares": domain_shares(F.col(text), model, len(domains))})
    # The fit reads only the tokens and shares, a few numbers for each document.
    sums = stable(weighed.select("tokens", "shares"))
    total = sums.agg(F.sum("tokens")).first()[0] or 0.0
    wanted = np.array([targets[d] for d in domains], float)
    rate = fit_rates(sums, total * wanted / wanted.sum())
    return weighed.withColumn("rate", rate).withColumn("tokens", F.col("tokens").cast("long"))
