import random
import re

import pytest
from pyspark.sql import functions as F

from groupsort.llm.spot_signatures import ANCHORS, add_fingerprint, alike_fingerprints, likeness, signature_count

TEXTS = [
    "The cat sat on the mat, and the dog ran from a house by night.", "the Cat sat on the mat; and the dog ran home",
    "menu home contact imprint", "", None, "...", "the", "und der schnelle braune Fuchs für immer", "word " * 3000,
]


def chains(text):
    words = [w for w in re.split(r"[^\w]+", (text or "").lower()) if w]
    spots = [(w, i > 0 and words[i - 1] in ANCHORS) for i, w in enumerate(words) if w not in ANCHORS]
    some = any(a for _, a in spots)
    return {tuple(w for w, _ in spots[i:i + 3]) for i, (_, a) in enumerate(spots) if a or not some}


def test_likeness_equals_the_jaccard_similarity_of_chains(spark, documents):
    docs = add_fingerprint(documents(list(enumerate(TEXTS))), "text", "print")
    a, b = docs.alias("a"), docs.alias("b")
    rows = a.join(b, F.lit(True)).select(
        "a.doc_id", F.col("b.doc_id").alias("other"), signature_count(F.col("a.print")).alias("n"),
        likeness(F.col("a.print"), F.col("b.print"), least=0).alias("near")).collect()
    for r in rows:
        x, y = chains(TEXTS[r.doc_id]), chains(TEXTS[r.other])
        assert r.n == len(x)
        assert r.near == (len(x & y) / len(x | y) if x | y else 1)


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_all_alike_fingerprints_are_found(spark, least):
    draw = random.Random(2)
    sets = [{1}, {1, 2}, set(range(40)), set(range(41)), set(range(50))]
    for _ in range(40):
        base = {draw.randrange(300) for _ in range(draw.randint(1, 40))} | {7}  # one signature is in all of them
        sets += [base, base - {draw.choice([*base])}, base | {draw.randrange(300)}]
    prints = [" ".join(f"{x:08X}" for x in sorted(s)) for s in sets]
    df = spark.createDataFrame([(p,) for p in [*prints, prints[0], None]], "fingerprint string")
    by_print = {p: s for p, s in zip(prints, sets) if p}
    expected = {(p, q) for p, a in by_print.items() for q, b in by_print.items() if p < q and len(a & b) >= least * len(a | b)}
    got = alike_fingerprints(df, least).collect()
    assert {(r.fingerprint, r.other) for r in got} == expected and len(got) == len(expected) > 20
