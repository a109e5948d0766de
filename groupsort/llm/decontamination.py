"""Find benchmark items that leaked into training documents.

The benchmark is indexed as BM25 postings.  Every passage of every document
is a query against the index; blocks of items whose best possible score stays
below the threshold are skipped (block-max WAND), and what remains is
verified by the word sequences that the document shares with the item's
question and with its answer.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")
_K1, _B = 1.2, 0.75
_BLOCK = 8  # items in a block of postings
_SEQUENCE = 3  # words in a sequence that documents and items are compared by
_INDEXES = 20  # indexes that a task searches in one reading of the documents
_WORDS_AT_ONCE = 20_000  # words of passages whose bounds are held at a time


def tokens(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _sequences(words: list[str], n: int) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def _question_and_answer(text: str, words: list[str]) -> tuple[list[str], list[str]]:
    """The last sentence is the answer, what stands before it the question; without one of them, both are the whole.

    A part of one or two words takes in its neighbours, so that it fills a sequence.
    """
    n = len(tokens(_SENTENCE.split(text.strip())[-1]))
    if n in (0, len(words)):
        return words, words
    return words[:max(_SEQUENCE, len(words) - n)], words[-max(_SEQUENCE, n):]


class ItemStatistics:
    """What the weights of words depend on, over all items of a benchmark."""

    def __init__(self):
        self.items = self.words = 0
        self.longest = 1
        self.found_in: Counter[str] = Counter()  # items that hold each word

    def add(self, items: list[tuple[int, str]]) -> ItemStatistics:
        for _, text in items:
            words = tokens(text)
            self.items += bool(words)
            self.words += len(words)
            self.longest = max(self.longest, len(words))
            self.found_in.update(set(words))
        return self


class ItemIndex:
    """BM25 postings of benchmark items, with the largest weight of each word in each block of items.

    A weight is the word's share of the score that the item's own text would
    reach, so scores run from 0 to 1 for long and short items alike.  An index
    of a part of the items needs the statistics of all of them.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: ItemStatistics | None = None):
        overall = statistics or ItemStatistics().add(items)
        # Items of similar length share a block, which keeps the blocks' bounds tight.
        parsed = sorted(((i, tokens(t), t) for i, t in items), key=lambda x: (len(x[1]), x[0]))
        parsed = [x for x in parsed if x[1]]
        self.ids = [i for i, _, _ in parsed]
        self.longest = overall.longest
        self.parts = []
        for _, words, text in parsed:
            width = min(_SEQUENCE, len(words))
            self.parts.append((width, [_sequences(part, width) for part in _question_and_answer(text, words)]))
        counts = [Counter(w) for _, w, _ in parsed]
        found_in = overall.found_in
        mean = overall.words / max(1, overall.items)
        postings = defaultdict(list)
        for n, c in enumerate(counts):
            norm = _K1 * (1 - _B + _B * sum(c.values()) / mean)
            weight = {
                w: np.log1p((overall.items - found_in[w] + 0.5) / (found_in[w] + 0.5)) * k * (_K1 + 1) / (k + norm)
                for w, k in c.items()
            }
            own = sum(weight.values())
            for w, x in weight.items():
                postings[w].append((n, x / own))
        self.number = {w: i + 1 for i, w in enumerate(postings)}  # 0: not in the index
        blocks = (len(parsed) + _BLOCK - 1) // _BLOCK
        self.items, self.weights = [np.empty(0, int)], [np.empty(0)]
        self.block_max = np.zeros((len(postings) + 1, max(1, blocks)), np.float32)
        for w, entries in postings.items():
            item, weight = (np.array(x) for x in zip(*entries))
            self.items.append(item)
            self.weights.append(weight)
            np.maximum.at(self.block_max[self.number[w]], item // _BLOCK, weight)

    def search(self, words: np.ndarray, passage: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """``(item, score)`` wherever a passage scores ``least`` or more for an item.

        ``words`` are the distinct word numbers of each passage, one passage after
        another, and ``passage`` says which one each belongs to.
        """
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        part = starts // _WORDS_AT_ONCE
        for cut in np.split(starts, np.flatnonzero(np.diff(part)) + 1):
            if len(cut):
                end = starts[starts > cut[-1]][:1]
                whole = slice(cut[0], end[0] if len(end) else len(words))
                yield from self._search_part(words[whole], cut - cut[0], least)

    def _search_part(self, words: np.ndarray, starts: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        bounds = np.add.reduceat(self.block_max[words], starts, axis=0) + 1e-5
        ends = np.append(starts[1:], len(words))
        for n in np.flatnonzero(bounds.max(axis=1) >= least):
            own = words[starts[n]:ends[n]]
            item = np.concatenate([self.items[w] for w in own])
            hopeful = (bounds[n] >= least)[item // _BLOCK]
            score = np.bincount(item[hopeful], np.concatenate([self.weights[w] for w in own])[hopeful])
            for i in np.flatnonzero(score >= least):
                yield int(i), float(score[i])

    def matches(self, text: str | None, least: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """``(item, score, question overlap, answer overlap)`` of the items that ``text`` holds."""
        return self.matches_of_words(tokens(text), least, overlap)

    def matches_of_words(self, words: list[str], least: float, overlap: float) -> list[tuple[int, float, float, float]]:
        """As :meth:`matches`, of a text cut into words."""
        number = np.fromiter((self.number.get(w, 0) for w in words), np.int64, len(words))
        # Each passage is two stretches as long as the longest item, and shares one with
        # the next passage, so any item fits whole into one of them.
        stretch = np.arange(len(words)) // self.longest
        last = max(0, (len(words) - 1) // self.longest - 1)
        size = len(self.items)
        keys = np.concatenate([np.minimum(stretch, last) * size + number, np.maximum(stretch - 1, 0) * size + number])
        passage, distinct = np.divmod(np.unique(keys), size)
        known = distinct > 0
        best: dict[int, float] = {}
        for n, score in self.search(distinct[known], passage[known], least):
            best[n] = max(score, best.get(n, 0.0))
        if not best:
            return []
        held = {}
        for width in {self.parts[n][0] for n in best}:
            # Of a long text's sequences, only those of the items are kept.
            sought = set().union(*(part for n in best if self.parts[n][0] == width for part in self.parts[n][1]))
            held[width] = sought.intersection(zip(*(islice(words, k, None) for k in range(width))))
        found = []
        for n, score in sorted(best.items()):
            width, parts = self.parts[n]
            question, answer = (len(part & held[width]) / len(part) for part in parts)
            if question >= overlap and answer >= overlap:
                found.append((self.ids[n], min(score, 1.0), question, answer))
        return found


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.7, least_overlap: float = 0.8,
               items_per_index: int = 1_000, key: str = "doc_id", text: str = "text",
               item: str = "item_id") -> DataFrame:
    """``(key, item_id, score, question_overlap, answer_overlap)``: the items that each document holds.

    An item is found when a passage reaches ``least_score`` of the BM25 score
    that the item's own text would, and the document holds ``least_overlap``
    of the three-word sequences of its question and of its answer.  An item of
    one or two words is found wherever they stand in a row.

    A large benchmark is split into indexes of about ``items_per_index`` items,
    with the same scores.  Tasks hold 20 of them at a time, so the documents are
    read once for every 20,000 items.  Item ids may be of any type.  Null and
    empty texts match nothing, and items without words or id are never found.
    Repeated rows each give their matches; other columns are not read.
    """
    parts = max(1, -(-items.count() // items_per_index))
    named = items.select(F.col(item).alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).where("item_id IS NOT NULL")

    def rows(part: int) -> list[tuple]:
        mine = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) if parts > 1 else named
        return [tuple(r) for r in mine.distinct().collect()]

    statistics = None
    if parts > 1:
        statistics = ItemStatistics()
        for part in range(parts):
            statistics.add(rows(part))
    texts = docs.select(F.col(key), F.col(text).alias("text"))
    result = None
    for first in range(0, parts, _INDEXES):
        indexes = [ItemIndex(rows(part), statistics) for part in range(first, min(parts, first + _INDEXES))]
        found = _search_all(texts, indexes, named.schema["item_id"].dataType, least_score, least_overlap)
        result = found if result is None else result.unionByName(found)
    return result


def _search_all(texts: DataFrame, indexes: list[ItemIndex], id_type: DataType, least: float, overlap: float) -> DataFrame:
    key = texts.columns[0]
    shared = texts.sparkSession.sparkContext.broadcast(indexes)
    arrow_type = to_arrow_type(id_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                words = tokens(text.as_py())
                for index in shared.value:
                    for match in index.matches_of_words(words, least, overlap):
                        rows.append(row)
                        found.append(match)
            columns = list(zip(*found)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], arrow_type),
                 *(pa.array(c, pa.float64()) for c in columns[1:])],
                names=[key, "item_id", "score", "question_overlap", "answer_overlap"])

    return texts.mapInArrow(search, f"`{key}` {texts.schema[0].dataType.simpleString()}, item_id {id_type.simpleString()}, "
                                    "score double, question_overlap double, answer_overlap double")


def drop_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, whether their key is null, repeated or neither."""
    row = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    leaks = find_leaks(docs.select(row.alias("_row"), F.col(text).alias("text")), items, key="_row", **settings)
    return docs.withColumn("_row", row).join(leaks.select("_row").distinct(), "_row", "left_anti").select(*docs.columns)
