"""Align the tokens that two tokenizers give the same text.

Both token sequences cover the same bytes, so they can be cut wherever a token
of each ends at the same byte.  The cuts are found by divide and conquer: a
common end near the middle of a stretch is located by bisection, then both
halves are searched in the same way; a stretch without a common end is a group
of tokens that belong together.  All stretches of a block of texts are halved
at once.

The last tokens of a group end together and are linked.  How often each pair of
token ids is linked in the whole corpus is counted in Spark, and every text
learns how common its links are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupsort.llm.token_counts import _PIECE, _UNSETTLED
from groupsort.sources.storage import stored

_BLOCK_CHARS = 1_000_000  # characters of text aligned at once; a longer text is a block of its own
_SIDE = 32  # bits of the second id in a pair


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteLevelTokens:
    """Ids of a byte-level BPE in ``tokenizers`` format, without special tokens, and the bytes of each id."""

    def __init__(self, definition: bytes):
        self.exact = tokenizers.Tokenizer.from_buffer(definition)
        self.exact.encode_special_tokens = True  # their strings in a text are ordinary text
        self.exact.no_truncation()
        self.exact.no_padding()
        byte = _byte_of_character()
        vocabulary = self.exact.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if all(c in byte for c in t)}
        self.bytes = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        # The same merges, several times faster; sure to split alike where Unicode's classes are settled.
        self.fast = tiktoken.Encoding("byte-level", pat_str=_PIECE.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if _UNSETTLED.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.int64)
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)


class PieceTokens:
    """Ids of a ``sentencepiece`` model, which puts a space before the text, and the bytes of each id."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ascending numbers ``a`` and ``b`` are equal: ascending positions in each.

    Every stretch of ``a`` is probed from its middle outwards until bisection
    finds a number in ``b``, and is cut there.
    """
    first, cuts = np.array([0]), [np.empty(0, np.int64)]
    end = np.array([len(a)])
    while True:
        inside = first < end
        first, end = first[inside], end[inside]
        if not len(first):
            break
        cut = np.full(len(first), -1)
        open_, middle, step = np.arange(len(first)), (first + end) // 2, 0
        while len(open_):
            at = middle[open_] + ((step + 1) // 2 if step % 2 else -(step // 2))
            probed = (at >= first[open_]) & (at < end[open_])
            number = a[at[probed]]
            place = np.searchsorted(b, number)
            equal = b[np.minimum(place, len(b) - 1)] == number if len(b) else np.zeros(len(number), bool)
            found = np.zeros(len(open_), bool)
            found[np.flatnonzero(probed)[equal]] = True
            cut[open_[found]] = at[found]
            step += 1
            open_ = open_[~found & (step <= end[open_] - first[open_])]
        halved = cut >= 0
        cuts.append(cut[halved])
        # Both halves side by side: in ascending order, bisection reads what it has just read.
        cut = cut[halved]
        first, end = np.stack([first[halved], cut + 1], 1).ravel(), np.stack([cut, end[halved]], 1).ravel()
    i = np.sort(np.concatenate(cuts))
    return i, np.searchsorted(b, a[i])


@lru_cache(1)
def _tokenizers(definition: bytes, model: bytes) -> tuple:
    """Both tokenizers, the length of each id's bytes, and each id as text with what can follow it."""
    a, b = ByteLevelTokens(definition), PieceTokens(model)
    lengths = [np.array([len(t) for t in x.bytes]) for x in (a, b)]
    written = [f"{i}{mark}" for x, last in ((a, "|"), (b, ";")) for mark in (",", last) for i in range(len(x.bytes))]
    return a, b, *lengths, np.array(written, object)


def _align_block(texts: list[str | None], definition: bytes, model: bytes) -> dict[str, object]:
    """Token and group counts, the digest of the groups and the linked id pairs of each text."""
    first, second, length_a, length_b, written = _tokenizers(definition, model)
    nothing = np.empty(0, np.int64)
    ids_a, ids_b = [], []
    for text in texts:
        a = b = nothing
        if text:
            whole = b" " + text.encode()
            pieces = second.encode(text)
            if b"".join(map(second.bytes.__getitem__, pieces)) == whole:
                a, b = first.encode(" " + text), np.array(pieces, np.int64)
                if length_a[a].sum() != len(whole):  # joined bytes are never changed, but some may be unknown
                    a = b = nothing
        ids_a.append(a)
        ids_b.append(b)
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b))
    a, b = (np.concatenate([nothing, *ids]) for ids in (ids_a, ids_b))
    # The texts' bytes in a row; each text ends with a common end.
    i, j = common_ends(np.cumsum(length_a[a]), np.cumsum(length_b[b]))
    groups = np.diff(np.searchsorted(i, np.cumsum(n_a)), prepend=0)

    # A group's first ids are written before its second ones.
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[i] = last_b[j] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    row = np.empty(len(a) + len(b), np.int64)
    row[np.arange(len(a)) + np.concatenate([[0], j + 1])[group_a]] = a + last_a * len(length_a)
    row[np.arange(len(b)) + (i + 1)[group_b]] = b + last_b * len(length_b) + 2 * len(length_a)
    digests, start = [], 0
    for n in n_a + n_b:
        digests.append(hashlib.sha256("".join(written[row[start:start + n]])[:-1].encode()).hexdigest() if n else "")
        start += n
    return {"n_a": n_a, "n_b": n_b, "n_groups": groups, "groups_sha256": digests, "links": (a[i] << _SIDE) | b[j]}


def _aligned_blocks(batches: Iterator[pa.RecordBatch], definition: bytes, model: bytes) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts; ``links`` gives each link's place among the block's distinct ``pairs``."""
    for batch in batches:
        keys, texts = batch.column(0), batch.column(1)
        sizes = np.cumsum([len(t.as_py() or "") for t in texts])
        cuts = np.flatnonzero(np.diff(sizes // _BLOCK_CHARS, prepend=0)) if len(sizes) else []
        starts = sorted({0, *map(int, cuts), len(texts)})
        for lo, hi in zip(starts, starts[1:]):
            found = _align_block(texts[lo:hi].to_pylist(), definition, model)
            pairs, links, times = np.unique(found["links"], return_inverse=True, return_counts=True)
            columns = {
                "block": uuid.uuid4().bytes, "keys": keys[lo:hi].to_pylist(), **{k: found[k] for k in (
                    "n_a", "n_b", "n_groups", "groups_sha256")},
                "links": links.astype(np.int32).tobytes(), "pairs": pairs, "times": times,
            }
            types = {"block": pa.binary(), "keys": pa.list_(keys.type), "groups_sha256": pa.list_(pa.string()),
                     "links": pa.binary()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], types.get(k, pa.list_(pa.int64()))) for k, v in columns.items()], names=[*columns])


def _count_links(key: tuple, block: pa.Table, known: pa.Table) -> pa.Table:
    """The rows of a block's texts, with how common their links are."""
    row = {name: block.column(name)[0] for name in block.column_names}
    links = np.frombuffer(row["links"].as_py(), np.int32)
    known = known.sort_by("pair")
    total, best = (known.column(c).to_numpy().astype(np.int64) for c in ("total", "best"))
    counts = row["n_groups"].values.to_numpy()
    before = np.concatenate([[0], np.cumsum(counts)])
    summed = lambda x: np.diff(np.concatenate([[0], np.cumsum(x[links])])[before]) if len(x) else np.zeros_like(counts)
    lists = {name: row[name].values for name in ("keys", "n_a", "n_b", "n_groups", "groups_sha256")}
    return pa.table({
        "key": lists["keys"], "n_a": lists["n_a"], "n_b": lists["n_b"], "n_groups": lists["n_groups"],
        "n_links": lists["n_groups"], "n_best": summed(best), "count_sum": summed(total),
        "groups_sha256": lists["groups_sha256"],
    })


def align_tokens(docs: DataFrame, tokenizer_file: str, model_file: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``docs``.

    ``tokenizer_file`` is a byte-level BPE in ``tokenizers`` format (A), which
    encodes the text after a space, and ``model_file`` a ``sentencepiece``
    model (B), which adds that space itself; both lie on Spark's driver.
    Returns ``(key, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``:

    * groups are the shortest stretches of tokens that begin and end together,
      and their digest covers ``a1,a2|b1;a3|b2,b3``, the ids in order;
    * a link joins an A and a B token that end together; ``count_sum`` adds up
      how often each link's pair of ids is linked in all texts;
    * ``n_best`` counts the links whose pair is the most frequent one, ties
      included, of its B id.

    Null and empty texts, and texts that a tokenizer changes (so that its
    tokens' bytes differ from them), have no tokens: all counts are 0 and the
    digest is empty.  Repeated rows and repeated or null keys each give their
    own row and count each time.  Other columns are not read; an empty table
    gives an empty result.

    Tasks return one row for each block of texts, with its distinct pairs, so
    what is shuffled is a block's distinct pairs and never its links.
    """
    with open(tokenizer_file, "rb") as a, open(model_file, "rb") as b:
        align = partial(_aligned_blocks, definition=a.read(), model=b.read())
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    kind = texts.schema["_key"].dataType.simpleString()
    blocks = stored(texts.mapInArrow(align, f"""
        block binary, keys array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>,
        groups_sha256 array<string>, links binary, pairs array<long>, times array<long>"""), "aligned-blocks")

    linked = blocks.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("_p")).select(
        "block", F.col("_p.pairs").alias("pair"), F.col("_p.times").alias("times"))
    totals = stored(linked.groupBy("pair").agg(F.sum("times").alias("total")), "linked-pairs")
    second = F.col("pair").bitwiseAND((1 << _SIDE) - 1)
    most = totals.groupBy(second.alias("second")).agg(F.max("total").alias("most"))
    judged = totals.withColumn("second", second).join(most, "second").select(
        "pair", "total", (F.col("total") == F.col("most")).alias("best"))
    known = linked.select(F.col("block").alias("of_block"), "pair").join(judged, "pair")
    counted = blocks.drop("pairs", "times").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        _count_links, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                      "groups_sha256 string")
    return counted.withColumnRenamed("key", key)
