"""Repeated passages against a comparison of all pairs of starts."""

import random
import re

import pytest

from groupsort.llm import line_dedup
from groupsort.llm.line_dedup import drop_repeated_lines


def brute_force(rows, least):
    """The pieces that stay when every later copy of every run goes, trying all pairs of starts."""
    seqs = {i: [x.strip() for x in re.split(r"(?<=\n)|(?<=[a-z0-9][.]\s)", t) if x.strip()] for i, t in rows}
    starts = [(i, p) for i in sorted(seqs) for p in range(len(seqs[i]))]
    gone = {i: set() for i in seqs}
    for a in range(len(starts)):
        for b in range(a):
            (i, p), (j, q) = starts[a], starts[b]
            n = words = 0
            while p + n < len(seqs[i]) and q + n < len(seqs[j]) and seqs[i][p + n] == seqs[j][q + n]:
                words += len(seqs[i][p + n].split())
                n += 1
                if words >= least:  # a run that overlaps its first copy is a copy beyond it only
                    gone[i].update(range(max(p, q + n) if i == j else p, p + n))
    return {i: " ".join(x for p, x in enumerate(seqs[i]) if p not in gone[i]).split() for i in seqs}


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force(documents, seed):
    pick = random.Random(seed)
    pool = [" ".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(6)]
    end = lambda: pick.choice(["\n", ". ", ".\n", "\n\n"])
    rows = []
    for i in range(12):
        blocks = ["".join(x + end() for x in pick.choices(pool, k=pick.randint(1, 7))) for _ in range(3)]
        rows.append((i, "".join(f"{b}only {i} {k}{end()}" for k, b in enumerate(blocks))))
    got = {r.doc_id: r.text.split() for r in drop_repeated_lines(documents(rows), 6).collect()}
    assert got == brute_force(rows, 6)


def test_passages_copies_and_odd_rows(documents):
    passage = "\n".join(f"line {n} of a passage" for n in range(12))
    rows = [
        (1, f"own start\n{passage}\nown end"), (2, f"{passage}\n\nother"), (3, "short line\nown"), (4, "short line"),
        (5, f"own start\n{passage}\nown end"), (6, None), (7, ""), (8, "\n".join(["again and"] * 100)), (None, "x"), (3, "y"),
        (9, "z\n" + "\n".join(f"  line {n} of a passage " for n in range(12))), (4, "short line"),
        (10, "few " * 25), (11, "few " * 25), (11, "few " * 25),
    ]
    docs = documents(rows).selectExpr("*", "1 AS runs", "2 AS seq", "3 AS rank", "4 AS removed_runs")
    out = drop_repeated_lines(docs)
    assert out.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in out.collect()), key=str)
    want = {1: rows[0][1], 2: "\nother", 5: "", 9: "z", 8: "\n".join(["again and"] * 20)}
    assert got == sorted(((i, want.get(i, t)) for i, t in rows), key=str)


def test_passages_that_start_or_end_inside_a_line(documents):
    passage = "".join(f"This is sentence {n} of it." + " \n"[n % 3 == 2] for n in range(9)).strip()
    rows = [
        (1, f"One. {passage} And one."), (2, f"Two. {passage} And two."), (3, f"Three.\n{passage}\nAnd three."),
        (4, f"Four. {passage}\nAnd four."), (5, f"{passage} And five."), (6, f"Six. {passage}"),
        (7, f"Half of seven {passage} And seven."),
    ]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == {
        1: rows[0][1], 2: "Two. And two.", 3: "Three.\nAnd three.", 4: "Four. \nAnd four.", 5: "And five.", 6: "Six.",
        7: "Half of seven This is sentence 0 of it. And seven.",
    }


def test_ranks_long_suffixes_only_where_runs_hold_as_many_lines(documents, monkeypatch):
    ranked = []

    def stored(df, purpose, store=line_dedup.stored):
        table = store(df, purpose)
        if purpose == "suffix-ranks":
            ranked.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", stored)
    long_lines = "".join(f"{'some words ' * 10}{n}\n" for n in range(6))  # a run of 40 words holds 2 of them
    short_lines = "".join(f"word {n}\n" for n in range(20))  # and 20 of these
    rows = [(i, f"own {i}\n{lines}end {i}") for i, lines in enumerate([long_lines, short_lines] * 2)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(documents(rows)).collect()}
    assert got == {0: rows[0][1], 1: rows[1][1], 2: "own 2\nend 2", 3: "own 3\nend 3"}
    assert ranked == [52, 40, 40, 40]


def test_rows_that_are_alike_lose_the_same_passages(documents):
    passage = "\n".join(f"line {n} of a passage" for n in range(12))
    rows = [(1, f"one\n{passage}\nend of one")] * 2 + [(2, f"two\n{passage}\nend of two")] * 3
    got = sorted((r.doc_id, r.text) for r in drop_repeated_lines(documents(rows)).collect())
    assert got == rows[:2] + [(2, "two\nend of two")] * 3


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).count() == 0
