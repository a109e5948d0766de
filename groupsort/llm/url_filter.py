"""Allow or block web pages by their URL.

Explicit rules decide first.  Where none fits, the host's place in the link
graph does: trust spreads from hosts that rules allow along the links they
make, and distrust spreads from hosts that rules block back to the hosts that
link to them (personalised PageRank, the second on reversed edges).  A host
is blocked when distrust makes up more than a set share of the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groupsort.sources.storage import stable

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, path, verdict): fits the host and its subdomains where the path starts with ``path``.
Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """``rules`` as a table with the columns that :func:`judge_urls` reads."""
    return spark.createDataFrame(list(rules), "rule_host string, rule_path string, rule_verdict string")


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)``: for each host that any rule fits, its rules, strongest first.

    Every host meets the rules through its own suffixes, so a long rule list is
    joined by equality.  The longest rule is strongest; ties go to the longer
    rule host, then to ``block``.
    """
    labels = F.split("host", r"\.", -1)
    suffixes = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )).alias("rule_host"))
    text = F.concat("rule_host", "rule_path")
    return suffixes.join(rules, "rule_host").groupBy("host").agg(F.reverse(F.array_sort(F.collect_set(F.struct(
        F.length(text).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), text.alias("rule"), F.col("rule_path").alias("path"),
    )))).alias("_rules"))


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(source, target, links)``: how many pages of one known host name another one.

    A host is named by a link to it or in the page's text.  Hosts are counted
    once a page, and summed before anything is shuffled by host.
    """
    # Plain runs of a host's letters, so that the time grows with the length of any html.
    runs = F.transform(F.regexp_extract_all(F.lower("html"), F.lit("[a-z0-9.-]+"), F.lit(0)), lambda x: F.btrim(x, F.lit(".-")))
    named = pages.where(F.col("host") != "").select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.filter(runs, lambda x: F.contains(x, F.lit("."))))).alias("target"),
    )
    counted = named.where(F.col("source") != F.col("target")).groupBy("source", "target").agg(F.count("*").alias("links"))
    return counted.join(hosts.select(F.col("host").alias("target")), "target", "left_semi")


def spread(seeds: DataFrame, links: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """``(host, trust, distrust)`` by personalised PageRank.

    Rounds are repeated until none of the scores changes by more than
    ``tolerance`` of itself.  A host that is reached for the first time changes
    by its whole score, so every host that links lead to is reached.

    ``seeds`` holds the starting shares ``(host, kind, seed)`` for the kinds
    ``trust`` and ``distrust``; trust follows links, distrust runs against
    them, and both spread in the same joins.  Each round is checkpointed to
    shared storage, so plans stay short and a lost executor costs one round.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("from"), F.col("target").alias("to"), "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("from"), F.col("source").alias("to"), "links")
    edges = forward.unionByName(backward)
    leaving = edges.groupBy("kind", "from").agg(F.sum("links").alias("_all"))
    edges = stable(edges.join(leaving, ["kind", "from"]).select(
        "kind", F.col("from").alias("host"), "to", (F.col("links") / F.col("_all")).alias("share")))
    start = seeds.select("host", "kind", (F.col("seed") * (1 - damping)).alias("score"))
    scores = seeds.select("host", "kind", F.col("seed").alias("score"))
    moving = not edges.isEmpty()
    while moving:
        passed = scores.join(edges, ["kind", "host"]).select(
            F.col("to").alias("host"), "kind", (F.col("score") * F.col("share") * damping).alias("score"))
        before = scores.select("host", "kind", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        scores = stable(passed.unionByName(start).withColumn("before", F.lit(0.0)).unionByName(before)
                        .groupBy("host", "kind").agg(F.sum("score").alias("score"), F.sum("before").alias("before")))
        moving = not scores.where(F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score")).isEmpty()
    amount = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    return scores.groupBy("host").agg(amount("trust").alias("trust"), amount("distrust").alias("distrust"))


def judge_urls(pages: DataFrame, rules: DataFrame, max_distrust: float = 0.5, tolerance: float = 1e-4,
               damping: float = 0.85, key: str = "page_id") -> DataFrame:
    """``(key, host, path, rule, verdict, trust, distrust)`` for every row of ``pages``.

    ``rule`` is the strongest rule that fits, else null; its verdict holds.
    Other pages are blocked when their host's distrust exceeds ``max_distrust``
    of its trust and distrust together; a host that neither reaches is allowed.
    A host seeds trust by its share of all pages that rules allow.  It seeds
    distrust only when rules block more than ``max_distrust`` of its own pages,
    by its share of the blocked pages of all such hosts.

    A null or malformed URL has empty host and path, fits no rule and is
    allowed.  Null html names no hosts.  Repeated rows and keys each give a
    row; an empty table gives an empty result; other columns are not read.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select(F.col(key).alias("_key"), host.alias("host"), path.alias("path"))
    hosts = stable(parsed.where(F.col("host") != "").select("host").distinct())
    first = F.get(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    ruled = parsed.join(host_rules(hosts, rules), "host", "left").select(
        "_key", "host", "path", first["rule"].alias("rule"), first["verdict"].alias("_by_rule"))

    pages_by = lambda verdict: F.count_if(F.col("_by_rule") == verdict)
    # A blocked section says little about a host that has more pages elsewhere.
    blocked = F.when(pages_by("block") > max_distrust * F.count("*"), pages_by("block"))
    counted = ruled.groupBy("host").agg(pages_by("allow").alias("trust"), blocked.alias("distrust"))
    judged = counted.select("host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "n")).where("n > 0")
    totals = judged.groupBy("kind").agg(F.sum("n").alias("_all"))
    seeds = stable(judged.join(totals, "kind").select("host", "kind", (F.col("n") / F.col("_all")).alias("seed")))
    links = host_links(pages.select(host.alias("host"), "html"), hosts)

    scores = spread(seeds, links, tolerance, damping)
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    by_host = F.when(distrust > max_distrust * (trust + distrust), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        F.col("_key").alias(key), "host", "path", "rule",
        F.coalesce("_by_rule", by_host).alias("verdict"), trust.alias("trust"), distrust.alias("distrust"),
    )
