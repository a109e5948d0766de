"""Group words with their spelling variants: words that differ by one letter.

Every pair of near words shares its first or its last half, whichever the
differing letter is not in, so words meet in buckets of equal halves.  Each
bucket holds a bit-sliced index: for every position and letter, a bitset of
the words that have this letter there.  A word is compared with all words of
its bucket at once, 64 to a machine word: letter by letter, some sets of words
are kept that agree so far without an error, and others that agree with one
letter replaced, missing or added, for which the positions are shifted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.sources.storage import stable, stored

_WORD = re.compile("[A-Za-zÀ-ÿ]+")
_WORDS_KEPT = 100_000  # distinct words that a task counts before it passes them on
_BLOCK = 4096  # words of one index


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in some texts; a word may come in several rows."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([*counts], pa.string()), pa.array([*counts.values()], pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            # Of encoded text, lower() changes A to Z only.
            counts.update(_WORD.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) >= _WORDS_KEPT:
                yield counted()
                counts.clear()
    yield counted()


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, text: str = "text") -> DataFrame:
    """``(word, n)``: the words of all texts with their number of occurrences.

    Words are runs of Latin letters; A to Z are lower-cased, other letters stay.
    Only words of ``least_length`` letters and ``least_count`` occurrences are
    returned.  Null texts have no words; repeated rows count each time.
    """
    long_ones = docs.select(text).mapInArrow(_word_counts, "word string, n long").where(
        F.char_length("word") >= least_length)
    return long_ones.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bitsets of words by position and letter; ``letters`` holds a word in each row, padded with 0."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self.size = -(-len(letters) // 64)
        word, place = np.nonzero(letters)
        codes, row = np.unique(self._code(place, letters[word, place]), return_inverse=True)
        # The last row is that of letters which no word has at a position.
        self.codes, self.sets = codes, self._bits(row, word, len(codes) + 1)
        self.of_length = {int(n): self._bits(0, np.flatnonzero(lengths == n), 1)[0] for n in np.unique(lengths)}

    @staticmethod
    def _code(place: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
        return np.int64(place) << 21 | letter.astype(np.int64)

    def _bits(self, row: np.ndarray | int, word: np.ndarray, rows: int) -> np.ndarray:
        sets = np.zeros((rows, self.size), np.uint64)
        np.bitwise_or.at(sets, (row, word >> 6), np.uint64(1) << (word & 63).astype(np.uint64))
        return sets

    def _having(self, place: int, letter: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``place``."""
        code = self._code(place, letter)
        row = np.searchsorted(self.codes, code)
        known = np.append(self.codes, -1)[row] == code
        return self.sets[np.where(known, row, len(self.codes))]

    def one_error(self, letters: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``letters``, words of ``length``, and an indexed word that differs by one letter."""
        same = np.full((len(letters), self.size), ~np.uint64(0))  # no error so far
        replaced, shorter, longer = (np.zeros_like(same) for _ in range(3))
        before = np.zeros_like(same)
        here = self._having(0, letters[:, 0])
        for i in range(length):
            after = self._having(i + 1, letters[:, i])
            replaced = replaced & here | same & ~here
            shorter = shorter & before | same  # the indexed word lacks a letter: it lags by one position
            longer = (longer | same) & after  # it has one more: it is ahead by one
            same = same & here
            if i + 1 < length:
                before, here = self._having(i, letters[:, i + 1]), self._having(i + 1, letters[:, i + 1])
        none = np.zeros(self.size, np.uint64)
        found = (replaced & self.of_length.get(length, none) | shorter & self.of_length.get(length - 1, none)
                 | (longer | same) & self.of_length.get(length + 1, none))
        query, block = np.nonzero(found)
        bits = np.unpackbits(found[query, block][:, None].view(np.uint8), axis=1, bitorder="little")
        pair, bit = np.nonzero(bits)
        return query[pair], block[pair] * 64 + bit


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    padded = np.array(words, f"U{lengths.max()}")
    return padded.view(np.uint32).reshape(len(words), -1), lengths


def _near_words(table: pa.Table) -> pa.Table:
    """For each word of two blocks how many near words it has in the other one, and the most frequent of them."""
    block, i, j = table.column("block").to_numpy(), table.column("i")[0].as_py(), table.column("j")[0].as_py()
    half, last = table.column("half")[0].as_py(), table.column("last")[0].as_py()
    words = table.column("word").to_pylist()
    letters, lengths = _letters(words)
    left = np.flatnonzero(block == i)
    right = left if i == j else np.flatnonzero(block == j)
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(left) and len(right):
        index = PositionIndex(letters[right], lengths[right])
        for length in np.unique(lengths[left]):
            asked = left[lengths[left] == length]
            query, found = index.one_error(letters[asked], int(length))
            a.append(asked[query])
            b.append(right[found])
    a, b = np.concatenate(a), np.concatenate(b)

    # Every pair counts in one bucket: that of its first half if that is equal, else that of its last.
    begins_alike = (letters[a, :half] == letters[b, :half]).all(axis=1)
    counts_here = (np.minimum(lengths[a], lengths[b]) // 2 == half) & (begins_alike != last)
    a, b = a[counts_here], b[counts_here]
    if i != j:
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
    n = table.column("n").to_numpy()
    order = np.argsort(np.array(words), kind="stable")  # by code point
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    best_last = np.lexsort((-place[b], n[b], a))
    a, b = a[best_last], b[best_last]
    ends = np.flatnonzero(np.diff(a, append=-1))
    take = lambda name, rows: table.column(name).take(pa.array(rows))
    return pa.table({"word": take("word", a[ends]), "near": pa.array(np.diff(ends, prepend=-1)),
                     "other": take("word", b[ends]), "other_n": take("n", b[ends])})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, other, other_n)`` for every word with near words; ``other`` is the most frequent of them.

    Of equally frequent ones, the first by code point.  ``words`` holds each
    word of at least two letters once, with its number ``n``.  Small buckets
    share an index, and large ones are cut into blocks of which every two meet,
    so no task holds more than two blocks.
    """
    size = F.char_length("word")
    sides = F.array(*[
        F.struct(half.cast("int").alias("half"), F.lit(last).alias("last"),
                 (F.right("word", half) if last else F.left("word", half)).alias("letters"))
        for half in (F.floor(size / 2), F.floor((size - 1) / 2)) for last in (False, True)])
    keyed = words.select("word", "n", F.explode(F.array_distinct(sides)).alias("_k")).select("word", "n", "_k.*")
    keys = ["half", "last", "letters"]
    buckets = keyed.groupBy(*keys).agg(F.count("*").alias("size"))
    small = F.col("size") <= _BLOCK // 2
    # So many shared indexes that each holds about half a block of words.
    indexes = buckets.where(small).groupBy("half", "last").agg(F.ceil(F.sum("size") / (_BLOCK // 2)).alias("indexes"))
    hashed = F.xxhash64("letters")
    blocks = F.when(small, 1).otherwise(F.ceil(F.col("size") / _BLOCK)).cast("int")
    dealt = keyed.join(buckets.join(indexes, ["half", "last"], "left"), keys).select(
        "word", "n", "half", "last", small.alias("shared"),
        F.when(small, F.pmod(hashed, F.col("indexes"))).otherwise(hashed).alias("index"),
        F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
    pairs = dealt.withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")}).drop("_other")
    found = pairs.groupBy("half", "last", "shared", "index", "i", "j").applyInArrow(
        _near_words, "word string, near long, other string, other_n long")
    # Strings compare by their UTF-8 bytes, which is the order of code points.
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", "_best.other", (-F.col("_best.less")).alias("other_n"))


def group_variants(words: DataFrame, least_ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words`` (``word``, ``n``).

    A word's form is its most frequent near word (see :func:`near_words`), if
    that occurs at least ``least_ratio`` times as often; else it is null.  Its
    root is the last word reached by going from form to form, which is the word
    itself without a form.  ``n_near`` counts its near words.  An empty table
    gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    has_form = F.col("other_n") >= least_ratio * F.col("n")
    formed = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("other")).alias("form"), F.when(has_form, F.col("other_n")).alias("form_n")), "word-forms")

    # Each round doubles the steps taken; forms are ever more frequent, so there are no circles.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moving = True
    while moving:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = stable(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), "_next"))
        moving = not moved.where("_next IS NOT NULL").isEmpty()
        roots = moved.select("word", "root")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
