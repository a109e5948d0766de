"""From raw documents to a weighted training corpus.

Five steps over the ``documents`` table: toxic documents go, later copies of
repeated passages are cut from the texts, one document of each group of near
duplicates stays, documents that hold benchmark items go, and what remains is
weighted to a target mix of languages.

Every step takes null and empty texts, repeated rows, null keys and empty
tables as its operator does: null and empty texts are clean, and like other
equal texts one of them stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.llm.decontamination import drop_leaks
from groupsort.llm.line_dedup import drop_repeated_lines
from groupsort.llm.mixing import mix_to_targets
from groupsort.llm.near_duplicates import keep_one_of_each
from groupsort.llm.queries import LANGUAGE_MIX, TOXIC_FROM, held_out
from groupsort.llm.toxicity import fit_toxicity, toxicity_score
from groupsort.sources.storage import scratch_folder
from groupsort.sources.tables import read_table

#: The part of a text that must be left when its repeated passages are gone.
LEAST_KEPT = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic").where(~held_out())
    return docs.where(toxicity_score(F.col("text"), fit_toxicity(docs, labels)) < TOXIC_FROM)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of repeated passages; ``n_chars`` follows the text.

    A document that consists of such passages but for a scrap, less than a fifth
    of its text, goes as a whole.
    """
    cut = drop_repeated_lines(docs.withColumn("_whole", F.char_length("text")))
    is_cut, length = F.size("removed_runs") > 0, F.char_length("text")
    cut = cut.where(~is_cut | (length >= LEAST_KEPT * F.col("_whole")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(is_cut, length.cast(kind)).otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))


def weigh_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the rate at which to use them."""
    return mix_to_targets(docs, LANGUAGE_MIX)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", weigh_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to shared storage and read again."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
