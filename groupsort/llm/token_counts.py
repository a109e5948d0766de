"""Token counts of texts, with a cache of counts kept by content digest.

A text is encoded at most once per tokenizer: its SHA-256 digest is looked up
in the cache, only the distinct digests that are missing are encoded, and
their counts are appended to the cache for later runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.sources.storage import scratch_folder

CACHE_SCHEMA = "digest binary, n_tokens long"
_CHUNK = 64  # texts encoded at once, which bounds the memory that encodings take
_PIECES_KEPT = 500_000  # pieces whose counts one task remembers

# How byte-level BPE cuts a text before merging; the pieces are encoded independently.
_PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside these long-settled blocks, Unicode versions may class a character differently.
_UNSETTLED = regex.compile("[^\u0000-ԯ -⃏]")


class TokenCounter:
    """Counts the tokens of texts exactly as ``tokenizers`` does for one file.

    For a byte-level BPE without a normalizer the count of a text is the sum
    over its pieces, and pieces repeat so much that remembering their counts is
    several times faster than encoding whole texts.  Texts that hold an added
    token's string, or characters outside the settled blocks, and all texts of
    other tokenizers, are encoded whole.
    """

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces: dict[str, int] = {}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        state = self.tokenizer.pre_tokenizer.__getstate__() if self.tokenizer.pre_tokenizer else b"{}"
        settings = state.decode() if isinstance(state, bytes) else str(state)
        self.by_piece = (
            self.tokenizer.normalizer is None
            and '"type":"ByteLevel"' in settings
            and '"add_prefix_space":false' in settings
            and '"use_regex":true' in settings
        )

    def _encoded(self, texts: list[str]) -> list[int]:
        counts: list[int] = []
        for i in range(0, len(texts), _CHUNK):
            batch = self.tokenizer.encode_batch_fast(texts[i:i + _CHUNK], add_special_tokens=False)
            counts.extend(len(e) for e in batch)
        return counts

    def count(self, text: str) -> int:
        if not self.by_piece or _UNSETTLED.search(text) or any(a in text for a in self.added):
            return self._encoded([text])[0]
        pieces = _PIECE.findall(text)
        known = self.pieces
        missing = list({p for p in pieces if p not in known})
        if len(known) + len(missing) > _PIECES_KEPT:
            known.clear()
            missing = list(set(pieces))
        known.update(zip(missing, self._encoded(missing)))
        return sum(map(known.__getitem__, pieces))


def _count_batches(batches: Iterator[pa.RecordBatch], definition: bytes) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(definition)
    for batch in batches:
        counts = [counter.count(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"]
        )


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 512,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver; ``cache``
    is a folder every executor can reach, created when absent.  Counts are kept
    there apart for each tokenizer version (the file's and the library's
    digest), so a changed tokenizer never meets old counts.

    Texts count whole, without begin or end tokens.  The only normalization is
    that a null text counts as an empty one (0 bytes, 0 tokens), since any
    other could change the count.  Repeated rows and repeated or null keys each
    give their own output row; an empty table gives an empty result.  Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    version = hashlib.sha256(definition + tokenizers.__version__.encode()).hexdigest()
    counts_path = f"{cache.rstrip('/')}/tokenizer={version}"
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(counts_path)

    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    keyed_path = scratch_folder(spark, "token-digests")
    texts.select("_key", F.octet_length("text").cast("long").alias("n_bytes"), digest).write.parquet(keyed_path)
    keyed = spark.read.parquet(keyed_path)

    # One row carries each missing text; only its key and digest are shuffled to find it.
    carriers = (
        keyed.groupBy("digest").agg(F.min("_key").alias("_key"))
        .join(spark.read.schema(CACHE_SCHEMA).parquet(counts_path), "digest", "left_anti")
    )
    missing = texts.select("_key", "text", digest).alias("t").join(
        carriers.hint("shuffle_hash").alias("c"),
        F.col("t._key").eqNullSafe(F.col("c._key")) & (F.col("t.digest") == F.col("c.digest")),
        "left_semi",
    )
    encoded = missing.select("digest", "text").mapInArrow(
        partial(_count_batches, definition=definition), CACHE_SCHEMA
    )
    encoded.write.mode("append").parquet(counts_path)

    # Runs that overlap may append a digest twice, with the same count.
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(counts_path)
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return keyed.join(counts, "digest").select(
        F.col("_key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fresh_cache(spark: SparkSession) -> str:
    """A new cache folder on the session's shared storage, for a run that keeps none."""
    return scratch_folder(spark, "token-counts")
