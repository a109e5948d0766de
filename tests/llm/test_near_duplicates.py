import random
import re

import pytest

from groupsort.llm import near_duplicates
from groupsort.llm.near_duplicates import _MEMBERS, keep_one_of_each, similar_texts


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower()) or [(text or "").strip()]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    name = list(range(len(rows)))
    for _ in rows:
        name = [min([name[i], *(name[j] for j in links[i])]) for i in range(len(rows))]
    least = {}
    for n, (i, _) in zip(name, rows):
        least[n] = min(i, least.get(n, i))
    return sorted((i, least[n], len(x)) for (i, _), n, x in zip(rows, name, links))


def edited(pick, words, changes):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.random()}"
    return " ".join(words)


def test_equals_brute_force(documents):
    pick = random.Random(3)
    rows = []
    for _ in range(25):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.randint(3, 200))]
        rows += [edited(pick, base, pick.randrange(5)) for _ in range(pick.randint(1, 6))]
    rows += ["", None, " ", "...", "!!!", "...", "One two", "one, TWO!", "one two three", rows[0], rows[0]]
    pick.shuffle(rows)
    rows = list(enumerate(rows))
    docs = documents(rows).selectExpr("*", "0 AS set", "1 AS n", "2 AS band")
    assert sorted(map(tuple, similar_texts(docs).collect())) == brute_force(rows)


def test_group_larger_than_a_block(documents):
    pick = random.Random(4)
    base = [f"w{i}" for i in range(400)]
    rows = [(i, edited(pick, base, 1)) for i in range(_MEMBERS + 120)]
    got = similar_texts(documents(rows)).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, len(rows) - 1)}


def test_few_but_very_long_texts(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SHINGLES", 5000)
    pick = random.Random(5)
    base = [f"w{i}" for i in range(2000)]
    rows = [(i, edited(pick, base, pick.choice([5, 60]))) for i in range(12)] + [(20, "short text"), (21, "Short text")]
    assert sorted(map(tuple, similar_texts(documents(rows)).collect())) == brute_force(rows)


def test_blocks_are_bounded_by_the_length_of_their_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_SHINGLES", 10_000)
    members = spark.range(200).selectExpr(
        "CAST(CAST(id AS STRING) AS BINARY) AS set", "1L AS copies", "1000L AS size", "0 AS band", "7L AS value",
        "200L AS n", "200000L AS total")
    met = near_duplicates._dealt(members).groupBy("i", "j").count().collect()
    assert len(met) == 20 * 21 // 2
    assert max(r["count"] for r in met) <= 60  # about 20 sets in two blocks


def test_one_of_each_stays(documents):
    rows = [(3, "a b c d e f"), (2, "A b c d e f."), (5, "other words"), (5, "other words"), (None, "no id"), (1, None), (4, "")]
    kept = keep_one_of_each(documents(rows))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([2, 5, 5, None, 1], key=str)


@pytest.mark.parametrize("rows", [[], [(1, "alone")]])
def test_few_rows(documents, rows):
    assert similar_texts(documents(rows)).count() == len(rows)
