"""The text operators as queries over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``documents``, ``labels``, ``benchmark``, ``pages``; one Parquet dataset
each), applies one operator to its whole table and returns the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.llm.decontamination import find_leaks
from groupsort.llm.line_dedup import drop_repeated_lines
from groupsort.llm.main_text import extract_main_text
from groupsort.llm.mixing import mix_to_targets
from groupsort.llm.near_duplicates import similar_texts
from groupsort.llm.quality import fit_quality, quality_score
from groupsort.llm.token_alignment import align_tokens
from groupsort.llm.token_counts import count_tokens, default_tokenizer_file, fresh_cache
from groupsort.llm.toxicity import fit_toxicity, toxicity_score
from groupsort.llm.url_filter import judge_urls, rule_table
from groupsort.sources.tables import read_table

#: Which sites' pages to keep: whole domains, and language sections of them.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


#: The part of all tokens that each language should have.
LANGUAGE_MIX = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}

#: Scores from which a text counts as toxic, and as good.
TOXIC_FROM, GOOD_FROM = 0.3, 0.7


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return count_tokens(docs, default_tokenizer_file(), fresh_cache(spark), limit=512)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by site rules and the hosts' link graph."""
    pages = read_table(spark, folder, "pages", "page_id", "url", "html")
    return judge_urls(pages, rule_table(spark, SITE_RULES))


def held_out(key: str = "doc_id") -> Column:
    """Whether a row's label is kept for testing: a quarter of all keys."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def _scored(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "toxic").where(~held_out())
    return _scored(docs, toxicity_score(F.col("text"), fit_toxicity(docs, labels)), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    labels = read_table(spark, folder, "labels", "doc_id", "quality").where(~held_out())
    return _scored(docs, quality_score(F.col("text"), fit_quality(docs, labels)), GOOD_FROM)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its later copies of passages of 50 words or more, and which lines went."""
    return drop_repeated_lines(read_table(spark, folder, "documents", "doc_id", "text"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that the languages get their part of all tokens."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    return mix_to_targets(docs, LANGUAGE_MIX).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return similar_texts(read_table(spark, folder, "documents", "doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return find_leaks(docs, read_table(spark, folder, "benchmark", "item_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer's tokens correspond to a word-piece tokenizer's in every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return align_tokens(docs, default_tokenizer_file(), default_tokenizer_file("piece_bpe_32k.model"))
