import random
import tracemalloc

import numpy as np

from groupsort.llm.decontamination import ItemIndex, drop_leaks, find_leaks, tokens

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "en", "ist", "or", "un", "ei")]


def sentence(pick, n):
    return " ".join(pick.choices(WORDS, k=n)).capitalize() + "."


def test_search_finds_every_item_above_the_threshold():
    pick = random.Random(1)
    items = [(i, sentence(pick, pick.randint(8, 30))) for i in range(150)]
    index = ItemIndex(items)
    for _ in range(40):
        passage = sorted({index.number.get(w, 0) for w in tokens(sentence(pick, 40))} - {0})
        # Brute force over all postings, without bounds.
        scores = {}
        for w in passage:
            for item, weight in zip(index.items[w], index.weights[w]):
                scores[int(item)] = scores.get(int(item), 0) + weight
        want = {i: round(s, 9) for i, s in scores.items() if s >= 0.3}
        assert {i: round(s, 9) for i, s in index.search(np.array(passage), np.zeros(len(passage), int), 0.3)} == want


def test_leaks_are_found_anywhere_and_clean_texts_stay(spark, documents):
    pick = random.Random(2)
    items = [(i, f"{sentence(pick, 12)} {sentence(pick, 6)}") for i in range(50)]
    benchmark = spark.createDataFrame([*items, (50, None), (51, "..."), (None, "no id"), items[0]], "item_id long, text string")
    filler = [sentence(pick, 300) for _ in range(6)]
    question_only = items[9][1].split(". ")[0]
    rows = [
        (0, filler[0]), (1, f"{filler[1]} {items[3][1].upper()}\n{filler[2]}"), (2, items[7][1]), (3, None), (4, ""),
        (5, f"{items[4][1]} {filler[3]} {items[5][1]}"), (6, f"{filler[4]} {question_only}"), (None, items[1][1]), (2, items[7][1]),
        (None, filler[5]), (2, filler[0]),
    ]
    docs = documents(rows).selectExpr("*", "'x' AS item_id", "0 AS score")
    for at_once in (1_000, 20):
        got = find_leaks(docs, benchmark, items_per_index=at_once).collect()
        assert sorted(((r[0], r[1]) for r in got), key=str) == sorted(
            [(1, 3), (2, 7), (2, 7), (5, 4), (5, 5), (None, 1)], key=str)
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [rows[0], rows[3], rows[4], rows[6], (None, filler[5]), (2, filler[0])], key=str)


def test_items_with_short_questions_and_answers_are_found():
    pick = random.Random(3)
    long, before, after = sentence(pick, 12), sentence(pick, 80), sentence(pick, 80)
    # Made-up items: a short part stands before or after a long one, or alone.
    for question, answer in [(long, "Xa."), (long, "Xa xe."), ("Xa?", long), ("Xa xe?", long), ("Xa?", "Xe."), ("Xa xe.", "")]:
        item = f"{question} {answer}"
        index = ItemIndex([(1, item), (2, sentence(pick, 20))])
        assert [m[0] for m in index.matches(f"{before} {item} {after}", 0.7, 0.8)] == [1], item
        for part in (question, answer) if answer else ("Xe xa.",):
            assert index.matches(f"{before} {part} {after}", 0.7, 0.8) == [], part


def test_scores_do_not_depend_on_how_the_benchmark_is_split(spark, documents):
    pick = random.Random(4)
    items = [(i, f"{sentence(pick, pick.randint(8, 30))} {sentence(pick, 6)}") for i in range(40)]
    # Made-up partial copies: every item without its first two words.
    docs = documents([(i, f"{sentence(pick, 50)} {text.split(' ', 2)[2]}") for i, text in items])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, split = ({(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(
        docs, benchmark, least_overlap=0.5, items_per_index=n).collect()} for n in (1_000, 10))
    assert whole and split == whole


def test_item_ids_may_be_texts(spark, documents):
    items = [("q-1", "The quick fox ran over the old bridge. It was late."), ("q-2", "Another question stands here now. No.")]
    found = find_leaks(documents([(1, f"Before. {items[0][1]} After.")]), spark.createDataFrame(items, "item_id string, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, "q-1")]


def test_long_texts_take_little_memory():
    pick = random.Random(5)
    items = [(i, sentence(pick, 20)) for i in range(1000)]
    index = ItemIndex(items)
    words = pick.choices(WORDS, k=500_000)
    words[300_000:300_000] = tokens(items[5][1])
    tracemalloc.start()
    assert 5 in [m[0] for m in index.matches_of_words(words, 0.7, 0.8)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(documents([(1, "a b c")]), none).count() == 0
    assert find_leaks(documents([]), none).count() == 0
