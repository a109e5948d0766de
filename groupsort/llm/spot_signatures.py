"""Document fingerprints from the words that follow common words.

Common words ("the", "der", "les") are spread all over running text but are
rare in menus and link lists.  Each one anchors a signature: the chain of the
next three content words after it.  A text's fingerprint is the set of its
signatures, and two texts are as alike as their sets (Jaccard similarity).

Sets can only be alike if their sizes are, so fingerprints are partitioned by
size and compared within a partition and with the next one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupsort.sources.storage import stored

# Common function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from he in is it of on or that the this to was with you "
    "das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au ce dans de du elle en est et la le les par pas pour que qui sur un une "
    "al como con del el es las los no por se su una y"
).split()
_WIDTH = 9  # characters of one signature in a fingerprint: eight hexadecimal digits and a space


def add_fingerprint(df: DataFrame, text: str, name: str, anchors: Sequence[str] = ANCHORS, chain: int = 3) -> DataFrame:
    """``df`` with ``name``: the fingerprint of the whole of ``text``.

    A fingerprint is a string of signatures in ascending order, so equal texts
    have equal fingerprints.  In a text without anchors every word anchors a
    chain; a null text, or one without words, has an empty fingerprint.
    """
    common = lambda w: w.isin(list(anchors))
    words = F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    after = F.zip_with("_words", F.concat(F.array(F.lit("")), "_words"),
                       lambda w, before: F.struct(w.alias("w"), common(before).alias("anchored")))
    spots = F.filter(after, lambda s: s["w"].isNotNull() & ~common(s["w"]))
    following = lambda i: [F.get("_spots", i + n)["w"] for n in range(1, chain)]
    signatures = F.transform("_spots", lambda s, i: F.when(s["anchored"] | ~F.col("_any"), F.hash(s["w"], *following(i))))
    digits = lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")
    ordered = F.array_sort(F.array_distinct(F.array_compact(signatures)))
    return (
        df.withColumn("_words", words)
        .withColumn("_spots", spots)
        .withColumn("_any", F.exists("_spots", lambda s: s["anchored"]))
        .withColumn(name, F.array_join(F.transform(ordered, digits), " "))
        .drop("_words", "_spots", "_any")
    )


def signature_count(fingerprint: Column) -> Column:
    """How many signatures a fingerprint holds."""
    return F.floor((F.length(fingerprint) + 1) / _WIDTH)


def likeness(a: Column, b: Column, least: float = 0.02) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1; two empty ones are alike.

    Sets whose sizes differ so much that they can't reach ``least`` are not
    compared and count as 0.
    """
    n, m = signature_count(a), signature_count(b)
    shared = F.size(F.array_intersect(F.split(a, " "), F.split(b, " ")))
    return (
        F.when(a == b, 1.0)
        .when(F.least(n, m) < least * F.greatest(n, m), 0.0)
        .when(F.least(n, m) == 0, 0.0)
        .otherwise(shared / (n + m - shared))
    )


def alike_fingerprints(docs: DataFrame, least: float = 0.8, fingerprint: str = "fingerprint") -> DataFrame:
    """``(fingerprint, other, likeness)``: every two different fingerprints of ``docs`` that are alike.

    Each pair with a likeness of ``least`` or more comes once, the lesser one
    first.  Texts with equal fingerprints are alike anyway and are compared as
    one, so joining ``docs`` by fingerprint gives every document's partners.
    Null and empty fingerprints have none.

    Of two alike sets, the rarest signatures can't all differ: each set is found
    by as many of its rarest ones as ``least`` makes necessary.  Common
    signatures are looked up only for sets that have no others.
    """
    text = F.col(fingerprint)
    sets = stored(docs.where(text != "").select(text.alias("print")).distinct().select(
        F.unhex(F.md5("print")).alias("id"), "print", signature_count(F.col("print")).alias("n")), "fingerprints")
    held = sets.select("id", "n", F.explode(F.split("print", " ")).alias("signature"))
    counted = held.groupBy("signature").agg(F.count("*").alias("times"))
    by_rarity = held.join(counted, "signature").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("times", "signature"))).alias("_all"))
    needed = (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int")
    # Sets of alike size are in the same partition or in neighbouring ones.
    part = F.floor(F.log("n") / -math.log(least) + 1e-9)
    found = stored(by_rarity.select("id", part.alias("part"), F.explode(F.slice("_all", F.lit(1), needed)).alias("_s"))
                   .where("_s.times > 1").select("id", "part", "_s.signature"), "rare-signatures")
    near = found.select(F.col("id").alias("other_id"), F.col("part").alias("_own"), "signature",
                        F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    once = (F.col("_own") != F.col("part")) | (F.col("id") < F.col("other_id"))
    pairs = found.join(near, ["signature", "part"]).where(once).select("id", "other_id").distinct()
    named = lambda id_, name: sets.select(F.col("id").alias(id_), F.col("print").alias(name))
    both = pairs.join(named("id", "_a"), "id").join(named("other_id", "_b"), "other_id")
    compared = both.select(F.least("_a", "_b").alias(fingerprint), F.greatest("_a", "_b").alias("other"),
                           likeness(F.col("_a"), F.col("_b")).alias("likeness"))
    return compared.where(F.col("likeness") >= least)
