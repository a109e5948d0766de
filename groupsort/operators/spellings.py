"""Groups that a text key's spellings keep apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from groupsort.functions.formatting import utf16_sort_key
from groupsort.operators.grouping import join_runs
from groupsort.sources.storage import stored

# Zero-width space, non-joiner and joiner, word joiner, and byte order mark.
_INVISIBLE = dict.fromkeys([0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])


def spelling_class(key: str) -> str:
    """The same text for all keys that differ only in case, Unicode form or invisible characters.

    Folding case can undo a normal form and the other way round, so both are
    done twice, as Unicode defines compatibility caseless matching.
    """
    folded = unicodedata.normalize("NFD", key.translate(_INVISIBLE)).casefold()
    return unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", folded).casefold())


@F.pandas_udf(StringType())
def _spelling_class(keys: pd.Series) -> pd.Series:
    return keys.map(spelling_class)


def rejoin_split_groups(pairs: DataFrame) -> DataFrame:
    """``(key, spellings, sorted_values)`` for each set of two or more alike keys of ``(key, value)`` records.

    ``spellings`` starts with the key of most records, which names the group;
    ties are in UTF-16 order.  ``sorted_values`` joins the values of all of them.
    Only distinct keys are compared, and only counts of distinct values move to
    the joined groups.
    """
    counts = stored(pairs.groupBy("key", "value").agg(F.count("*").alias("n")), "value-counts")
    keys = counts.groupBy("key").agg(F.sum("n").alias("n"))
    by_use = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), utf16_sort_key("key").alias("order"), "key")))
    alike = keys.groupBy(_spelling_class("key").alias("class")).agg(by_use.alias("found")).where(F.size("found") > 1)
    named = alike.select(F.transform("found", lambda x: x["key"]).alias("spellings"))
    members = named.select(F.get("spellings", F.lit(0)).alias("group"), F.explode("spellings").alias("key"))

    values = counts.join(members, "key").groupBy("group", "value").agg(F.sum("n").alias("n"))
    runs = values.groupBy("group").agg(F.sort_array(F.collect_list(F.struct(F.col("value").alias("v"), "n"))).alias("runs"))
    return named.withColumn("key", F.get("spellings", F.lit(0))).join(
        runs.withColumnRenamed("group", "key"), "key").select("key", "spellings", join_runs("runs").alias("sorted_values"))
