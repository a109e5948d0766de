"""Find near-duplicate texts: a similarity join on word sequences.

Texts are sets of five-word sequences.  Sets that share a band of MinHash
values are candidates.  A pair's MinHash values are then compared a few at a
time, and it is dropped as soon as the probability that its Jaccard
similarity reaches the threshold, given the matches so far, is below a
tolerance.  What remains is verified exactly.

Copies with the same set are joined as one.  Pairs never become rows: tasks
compare blocks of sets as matrices and return, for each set, its number of
links and the least set it hangs together with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.llm.components import connected_components
from groupsort.sources.storage import scratch_folder, stable

_WORD = re.compile(r"\w+")
_BANDS, _ROWS, _HASHES = 18, 3, 128
_STEPS = (32, 64, 96, _HASHES)  # after how many values a pair is judged
_MEMBERS = 384  # sets of one bucket that a block holds,
_SHINGLES = 4_000_000  # and their shingles together, 4 bytes each; only a larger set exceeds that
_WORDS_KEPT = 500_000
_SEED = np.random.default_rng(7)
_MULTIPLY = _SEED.integers(1, 2**63, _HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_ADD = _SEED.integers(0, 2**63, _HASHES, np.uint64)
_POWERS = _SEED.integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Turns texts into sorted arrays of 32-bit hashes of word sequences; lives in one task."""

    def __init__(self, words: int):
        self.words = words
        self.known: dict[str, int] = {}

    def _hash(self, word: str) -> int:
        value = self.known.get(word)
        if value is None:
            if len(self.known) >= _WORDS_KEPT:
                self.known.clear()
            value = self.known[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None) -> np.ndarray:
        """A text of fewer words is one sequence; a text without words is its own trimmed characters."""
        found = _WORD.findall((text or "").lower()) or [(text or "").strip()]
        hashes = np.fromiter(map(self._hash, found), np.uint64, len(found))
        n = min(self.words, len(hashes))
        total = np.zeros(len(hashes) - n + 1, np.uint64)
        for i in range(n):
            total += hashes[i:len(hashes) - n + 1 + i] * _POWERS[i]
        return np.unique((total ^ (total >> np.uint64(29))) * _POWERS[-1] >> np.uint64(32)).astype(np.uint32)


def minhash(shingles: np.ndarray, hashes: int = _HASHES) -> np.ndarray:
    least = np.full(hashes, 2**32 - 1, np.uint32)
    for i in range(0, len(shingles), 4096):  # bounds the memory a very long text takes
        part = shingles[i:i + 4096].astype(np.uint64)[:, None] * _MULTIPLY[:hashes] + _ADD[:hashes]
        np.minimum(least, (part >> np.uint64(32)).astype(np.uint32).min(axis=0), out=least)
    return least


def bands(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit value for each band of each signature."""
    rows = signatures[:, :_BANDS * _ROWS].reshape(len(signatures), _BANDS, _ROWS).astype(np.uint64)
    return (rows * _POWERS[:_ROWS]).sum(axis=2, dtype=np.uint64) ^ np.arange(_BANDS, dtype=np.uint64)


@lru_cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest matches among ``compared`` values that keep a pair.

    With a uniform prior the similarity is Beta distributed given the matches,
    and the probability that it reaches the threshold is a binomial sum.
    """
    chance = 0.0
    for matches in range(compared + 1):
        chance += comb(compared + 1, matches) * threshold**matches * (1 - threshold)**(compared + 1 - matches)
        if chance >= tolerance:
            return matches
    return compared


def shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each of the ``left`` sets shares with each of the ``right`` ones.

    The counts are a product of 0/1 matrices, taken some thousand columns at a time.
    """
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1  # what only one set holds is shared with none
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared[column]]
    column = (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    result = np.zeros((len(left), len(right)), np.float32)
    width = min(8192, int(shared.sum()))
    for start in range(0, int(shared.sum()), max(1, width)):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[lo:hi], column[lo:hi] - start] = 1
        result += part[left] @ part[right].T
    return result


def linked_pairs(sets: list[np.ndarray], signatures: np.ndarray, band: int, left: np.ndarray, right: np.ndarray,
                 threshold: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a left and a right set whose similarity reaches ``threshold``.

    Pairs that also share an earlier band are left to its bucket, so every
    pair is judged once.
    """
    values = bands(signatures)[:, :band]
    fresh = ~(values[left][:, None] == values[right][None]).any(axis=2)
    if left is right:
        fresh = np.triu(fresh, 1)
    i, j = np.nonzero(fresh)
    matches, compared = np.zeros(len(i), np.int64), 0
    for step in _STEPS:
        matches += (signatures[left[i], compared:step] == signatures[right[j], compared:step]).sum(axis=1)
        hopeful = matches >= least_matches(step, threshold, tolerance)
        i, j, matches, compared = i[hopeful], j[hopeful], matches[hopeful], step
    if not len(i):
        return i, j
    left_used, i = np.unique(i, return_inverse=True)
    right_used, j = np.unique(j, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    both = np.unique(np.concatenate([left[left_used], right[right_used]]))
    at = lambda members: np.searchsorted(both, members)
    shared = shared_shingles([sets[n] for n in both], at(left[left_used]), at(right[right_used]))[i, j]
    i, j = left[left_used][i], right[right_used][j]
    similar = shared >= threshold * (sizes[i] + sizes[j] - shared) - 1e-4
    return i[similar], j[similar]


def _least_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` sets the first one that the pairs connect it to."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _digests(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Each text's set, named by its digest, its size and its bands."""
    shingler = Shingler(words)
    for batch in batches:
        sets = [shingler.shingles(t.as_py()) for t in batch.column(1)]
        values = bands(np.stack([minhash(s, _BANDS * _ROWS) for s in sets])) if sets else np.empty((0, _BANDS), np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
             pa.array([len(s) for s in sets], pa.int64()), pa.array(list(values.view(np.int64)), pa.list_(pa.int64()))],
            names=[batch.schema.names[0], "set", "size", "bands"])


def _contents(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The sets of texts with all that a comparison needs."""
    shingler = Shingler(words)
    for batch in batches:
        sets = [shingler.shingles(t.as_py()) for t in batch.column(0)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.binary()) for x in (
                [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], [minhash(s).tobytes() for s in sets],
                [s.tobytes() for s in sets])],
            names=["set", "signature", "shingles"])


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` of buckets once for each pair ``i``, ``j`` of blocks that a task compares.

    A bucket of many sets, or of very long ones, is cut into blocks, and every
    two of its blocks meet in a task.
    """
    blocks = F.ceil(F.greatest(F.col("n") / _MEMBERS, F.col("total") / _SHINGLES)).cast("int")
    mine = F.pmod(F.xxhash64("set"), blocks).cast("int")
    met = members.withColumn("block", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return met.select("set", "copies", "band", "value", "block",
                      F.least("block", "_other").alias("i"), F.greatest("block", "_other").alias("j"))


def similar_texts(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, class_id, n_links)`` for every row of ``docs``.

    ``n_links`` is the number of other rows whose Jaccard similarity on
    sequences of ``words`` words is ``threshold`` or more, and ``class_id`` the
    least key of all rows that such links connect.  Every linked pair counts,
    in groups of any size; only pairs that MinHash misses, about one in a
    million at the threshold, or that ``tolerance`` gives up are not found.

    Case and punctuation don't matter.  Texts without words link only to equal
    ones; null and empty texts are equal.  Repeated rows are copies of each
    other; null keys get a result too but never name a class, unless it has no
    other.  Other columns are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    kind = texts.schema["_key"].dataType.simpleString()
    path = scratch_folder(spark, "shingle-sets")
    texts.mapInArrow(lambda b: _digests(b, words), f"_key {kind}, set binary, size long, bands array<long>").write.parquet(path)
    keyed = spark.read.parquet(path)

    sets = keyed.groupBy("set").agg(F.count("*").alias("copies"), F.any_value("size").alias("size"),
                                    F.any_value("bands").alias("bands"))
    banded = sets.select("set", "copies", "size", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("n"), F.sum("size").alias("total")).where("n > 1")
    members = stable(banded.join(shared, ["band", "value"]))

    # Only sets that share a bucket are compared, so only their texts are read again.
    candidates = members.select("set").distinct()
    carriers = keyed.select("_key", "set").join(candidates, "set").groupBy("set").agg(F.min("_key").alias("_key"))
    again = texts.alias("t").join(carriers.select("_key").distinct().hint("shuffle_hash").alias("c"),
                                  F.col("t._key").eqNullSafe(F.col("c._key")), "left_semi")
    contents = again.select("text").mapInArrow(
        lambda b: _contents(b, words), "set binary, signature binary, shingles binary").dropDuplicates(["set"])

    dealt = _dealt(members)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = lambda name: table.column(name).to_pylist()
        block, i, j = np.array(column("block")), column("i")[0], column("j")[0]
        left = np.flatnonzero(block == i)
        right = left if i == j else np.flatnonzero(block == j)
        signatures = np.frombuffer(b"".join(column("signature")), np.uint32).reshape(-1, _HASHES)
        sets = [np.frombuffer(s, np.uint32) for s in column("shingles")]
        a, b = linked_pairs(sets, signatures, column("band")[0], left, right, threshold, tolerance)
        copies = np.array(column("copies"))
        links = np.bincount(a, copies[b], len(sets)) + np.bincount(b, copies[a], len(sets))
        linked = np.flatnonzero(links)
        names = table.column("set")
        root = _least_connected(len(sets), a, b)
        return pa.table({"set": names.take(pa.array(linked)), "root": names.take(pa.array(root[linked])),
                         "links": pa.array(links[linked].astype(np.int64))})

    found = stable(dealt.join(contents, "set").groupBy("band", "value", "i", "j").applyInArrow(
        compare, "set binary, root binary, links long"))
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("set").alias("a"), F.col("root").alias("b")))
    placed = sets.select("set", "copies").join(links, "set", "left").join(
        parts.withColumnRenamed("node", "set"), "set", "left").select(
        "set", F.coalesce("component", "set").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    rows = keyed.select("_key", "set").join(placed, "set")
    classes = rows.groupBy("component").agg(F.min("_key").alias("class_id"))
    return rows.join(classes, "component").select(F.col("_key").alias(key), "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one document, that of the least key, left of each class of similar texts.

    Rows that repeat a key are one document.
    """
    kept = similar_texts(docs, key=key, **settings).where(F.col(key).eqNullSafe(F.col("class_id"))).select(key).distinct()
    kept = kept.withColumnRenamed(key, "_kept").hint("shuffle_hash")
    return docs.join(kept, F.col(key).eqNullSafe(F.col("_kept")), "left_semi")
