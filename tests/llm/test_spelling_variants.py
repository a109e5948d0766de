"""Spelling variants against a comparison of every two words."""

import random

import pytest

from groupsort.llm import spelling_variants
from groupsort.llm.spelling_variants import count_words, group_variants


def _one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and v != w and _one_error(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), form[w] and counts[form[w]]) for w, n in counts.items()}


@pytest.mark.parametrize("block", [4096, 8])
def test_words_meet_all_their_variants(spark, monkeypatch, block):
    # Small blocks make large buckets of what are small ones.
    monkeypatch.setattr(spelling_variants, "_BLOCK", block)
    draw = random.Random(3)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randint(7, 12)))
        counts[word] = 1000
        for _ in range(6):
            i = draw.randrange(len(word))
            word = draw.choice([word[:i] + word[i + 1:], word[:i] + draw.choice("abé") + word[i:],
                                word[:i] + draw.choice("xÿ") + word[i + 1:]])
            if len(word) >= 7:
                counts.setdefault(word, draw.choice([2, 5, 20, 200]))
    counts["a" * 3000] = 3
    counts["a" * 2999] = 30
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in group_variants(words).collect()} == _expected(counts)


def test_words_are_counted_over_all_texts(spark):
    texts = [(1, "Straßen, STRASSEN straßen"), (2, None), (None, "straßen Été×été 123 été×été"), (3, ""), (1, "Großes x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS word", "2 AS n")
    assert {tuple(r) for r in count_words(docs).collect()} == {("straßen", 3)}
    assert {tuple(r) for r in count_words(docs, least_count=1).collect()} == {
        ("straßen", 3), ("strassen", 1), ("Été×été", 1), ("été×été", 1)}


def test_no_words_give_no_groups(spark):
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0
