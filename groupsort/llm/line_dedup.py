"""Delete passages that repeat lines already seen elsewhere in the corpus.

A passage may start or end inside a line, so lines are cut further at the ends
of sentences, and the corpus is read as sequences of the pieces' ids.  Prefix
doubling sorts all suffixes of these sequences by their first 1, 2, 4, ...
pieces, as for a suffix array.  Suffixes with equal rank share that many pieces:
they are the array's longest-common-prefix intervals.  Every run of pieces that
is long enough and lies in such an interval with an earlier run is a later copy
and is deleted, and overlapping copies join into maximal runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groupsort.sources.storage import stored

_DOC = "_doc"
_LINE = ["line", "line_too"]  # two hashes of a line, which together tell it from all others
_SPACES = " \t\n\r\f\v"
# Pieces end after a line break, or after the space that follows a word's full stop.
_PIECE_END = r"[\n.!?](?:(?<=\n)|(?<=[\p{Ll}\d].)\s)"
_CUT = "\0"  # put where a piece ends; texts that hold it are cut by a slower pattern without it
_CUT_PLACE = r"(?<=\n)|(?<=[\p{Ll}\d][.!?]\s)"


def _document(key: str, text: str) -> Column:
    # Rows alike in key and text are one document and are treated alike.
    return F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("hash"))


def _pieces(text: str) -> Column:
    """The text in pieces that join to the whole: lines, cut further at the ends of sentences."""
    marked = F.regexp_replace(text, _PIECE_END, f"$0{_CUT}")
    return F.when(F.contains(F.col(text), F.lit(_CUT)), F.split(text, _CUT_PLACE, -1)).otherwise(F.split(marked, _CUT, -1))


def _words(line: str) -> Column:
    """The number of words in a trimmed line: its spaces tell, unless there are other gaps than single spaces."""
    wide = reduce(Column.__or__, [F.contains(F.col(line), F.lit(gap)) for gap in ("  ", "\t", "\r", "\f", "\v")])
    spaces = F.octet_length(line) - F.octet_length(F.replace(F.col(line), F.lit(" "), F.lit("")))
    return F.when(wide, F.regexp_count(line, F.lit(r"\S+"))).otherwise(spaces + 1)


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(_doc, seq, piece_no, line, words)``: the pieces that hold words, ``seq`` counting only them."""
    numbered = F.transform(_pieces(text), lambda piece, i: F.struct(i.alias("no"), F.btrim(piece, F.lit(_SPACES)).alias("line")))
    kept = F.filter(numbered, lambda x: x["line"] != "")
    # The text is hashed before it is taken apart, once and not for each piece.
    named = docs.select(_document(key, text).alias(_DOC), text)
    return named.select(_DOC, F.posexplode(kept).alias("seq", "_l")).select(
        _DOC, "seq", F.col("_l.no").alias("piece_no"), F.xxhash64("_l.line").alias("line"),
        F.xxhash64(F.lit(1), "_l.line").alias("line_too"), _words("_l.line").alias("words"),
    )


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """``distinct`` with a ``rank`` that ascends in ``order``: a range sort, numbered by partition and row."""
    return distinct.orderBy(*order).withColumn("rank", F.monotonically_increasing_id())


def _whole_copies(lines: DataFrame) -> DataFrame:
    """``(_doc)``: the documents whose text equals an earlier document's."""
    heads = stored(lines.where("seq = 0").select(_DOC, F.col(f"{_DOC}.hash").alias("_text"), *_LINE).distinct(), "first-lines")
    firsts = heads.groupBy("_text", *_LINE).agg(F.min(_DOC).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    return heads.join(firsts, ["_text", *_LINE]).where(F.col(_DOC) != F.col("_first")).select(_DOC)


def _repeated_lines(lines: DataFrame, least_words: int) -> DataFrame:
    """The lines that a repeated run can hold, with their rank and place in a stretch of such lines.

    ``part`` is a number that only the lines of one stretch share.

    A line that occurs once ends every repeated run, and a stretch between such
    lines with fewer than ``least_words`` words holds none.
    """
    repeated = lines.groupBy(*_LINE).agg(F.count("*").alias("_n")).where("_n > 1").select(*_LINE)
    # Stored before the sort, which reads its input twice, and after it, so that few
    # repeated lines reach all others without a shuffle of these.
    ranks = stored(_numbered(stored(repeated, "line-names"), *_LINE), "line-ranks")
    found = lines.join(ranks, _LINE).drop(*_LINE)
    by_doc = Window.partitionBy(_DOC).orderBy("seq")
    # Rows that are alike have their lines side by side here, and one of each stays.
    stretch = found.withColumns({
        "stretch": F.col("seq") - F.dense_rank().over(by_doc),
        "_again": F.coalesce(F.lag("seq").over(by_doc) == F.col("seq"), F.lit(False)),
    }).where("NOT _again").drop("_again").withColumn("_row", F.monotonically_increasing_id())
    whole = Window.partitionBy(_DOC, "stretch")
    in_order = whole.orderBy("seq")
    placed = stretch.withColumns({
        "end": F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
        "all": F.sum("words").over(whole),
        "part": F.min("_row").over(whole),
    }).where(F.col("all") >= least_words).drop("_row")
    return placed.withColumn("start", F.col("end") - F.col("words"))


def _with_runs(placed: DataFrame, least_words: int) -> DataFrame:
    """Add the number of lines of the shortest long enough run that starts, and that ends, at each line.

    ``most`` is the largest such number in the line's stretch.
    """
    whole = Window.partitionBy(_DOC, "stretch")
    ahead = whole.orderBy("start").rangeBetween(0, least_words - 1)
    back = whole.orderBy("end").rangeBetween(1 - least_words, 0)
    count = F.count("*")
    return placed.withColumns({
        "from_here": F.when(F.col("all") - F.col("start") >= least_words, count.over(ahead)),
        "to_here": F.when(F.col("end") >= least_words, count.over(back)),
    }).withColumn("most", F.max(F.greatest("from_here", "to_here")).over(whole)).select(
        _DOC, "part", "seq", "piece_no", "rank", "from_here", "to_here", "most")


def repeated_runs(docs: DataFrame, least_words: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(_doc, runs)``: for each document with later copies, its maximal runs of them as piece numbers.

    Copies are later in the order of key, then piece.  All repeated runs of at
    least ``least_words`` words count, in whatever number of documents and
    also within one.  Where a run overlaps its own first copy, only the part
    beyond it is a copy.
    """
    every_line = stored(_lines(docs, key, text), "lines")
    # Copies of whole texts go as a whole; the suffix array is built over the others.
    copies = stored(_whole_copies(every_line), "whole-copies")
    gone = every_line.join(copies, _DOC).groupBy(_DOC).agg(
        F.array(F.struct(F.min("piece_no").alias("first"), F.max("piece_no").alias("last"))).alias("runs"),
        F.sum("words").alias("_words"), F.count_if(F.col("seq") == 0).alias("_rows"),
    ).where(F.col("_words") >= least_words * F.col("_rows")).drop("_words", "_rows")
    lines = every_line.join(copies, _DOC, "left_anti")
    placed = stored(_with_runs(_repeated_lines(lines, least_words), least_words), "repeated-lines")
    widest = placed.agg(F.max("most")).first()[0] or 1

    # ranks[j] orders the suffixes by their first 2**j lines, in stretches with runs of so many.
    ranked = placed.select("part", "seq", "most", F.array("rank").alias("ranks"))
    in_order = Window.partitionBy("part").orderBy("seq")
    width, ready = 1, []
    while 2 * width <= widest:
        ready.append(ranked.where(F.col("most") < 2 * width))
        pairs = ranked.where(F.col("most") >= 2 * width).withColumns({
            "_first": F.element_at("ranks", -1),
            "_second": F.coalesce(F.lead(F.element_at("ranks", -1), width).over(in_order), F.lit(-1)),
        })
        names = _numbered(pairs.select("_first", "_second").distinct(), "_first", "_second")
        ranked = stored(pairs.join(names, ["_first", "_second"]).select(
            "part", "seq", "most", F.array_append("ranks", F.col("rank")).alias("ranks")), "suffix-ranks")
        width *= 2
    ranked = reduce(DataFrame.unionByName, ready, ranked).drop("most")

    starting = placed.where("from_here IS NOT NULL").select(_DOC, "part", "seq", F.col("from_here").alias("n"))
    ending = placed.where("to_here IS NOT NULL").select(
        _DOC, "part", (F.col("seq") - F.col("to_here") + 1).alias("seq"), F.col("to_here").alias("n"))
    runs = starting.union(ending).distinct().withColumn("level", F.floor(F.log2("n")).cast("int"))
    # Two blocks of 2**level lines, from the run's start and up to its end, cover the run.
    head = runs.join(ranked, ["part", "seq"]).select(
        _DOC, "part", "seq", "n", "level", F.get("ranks", F.col("level")).alias("head"),
        (F.col("seq") + F.col("n") - F.pow(F.lit(2), "level").cast("long")).alias("_tail_seq"))
    tail = ranked.select("part", F.col("seq").alias("_tail_seq"), F.col("ranks").alias("_tail_ranks"))
    named = stored(head.join(tail, ["part", "_tail_seq"]).select(
        _DOC, "part", "seq", "n", "head", F.get("_tail_ranks", F.col("level")).alias("tail")), "line-runs")
    interval = ["n", "head", "tail"]
    first = named.groupBy(*interval).agg(F.min(F.struct(_DOC, "seq")).alias("_first"), F.count("*").alias("_n"))
    # Stored, so that the join is planned by its size and can split the rows of a very common passage.
    copies = named.join(stored(first.where("_n > 1").drop("_n"), "first-runs"), interval).where(F.struct(_DOC, "seq") != F.col("_first"))
    beyond = F.when(F.col(f"_first.{_DOC}") == F.col(_DOC), F.col("_first.seq") + F.col("n"))
    spans = copies.select("part", F.greatest("seq", beyond).alias("lo"), (F.col("seq") + F.col("n") - 1).alias("hi"))
    return _maximal(spans.where("lo <= hi"), placed).unionByName(gone)


def _maximal(spans: DataFrame, placed: DataFrame) -> DataFrame:
    """Join overlapping and touching spans, and give them as numbers of the text's pieces."""
    by_start = Window.partitionBy("part").orderBy("lo", "hi")
    before = F.max("hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.distinct().withColumn("_opens", F.coalesce((F.col("lo") > before + 1).cast("int"), F.lit(1)))
    merged = opened.withColumn("_run", F.sum("_opens").over(by_start)).groupBy("part", "_run").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    firsts = placed.select(_DOC, "part", F.col("seq").alias("lo"), F.col("piece_no").alias("first"))
    lasts = placed.select("part", F.col("seq").alias("hi"), F.col("piece_no").alias("last"))
    lined = merged.join(firsts, ["part", "lo"]).join(lasts, ["part", "hi"])
    return lined.groupBy(_DOC).agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _kept(pieces: str, runs: str) -> Column:
    """The text of ``pieces`` without its ``runs``, whose last line break stays if they start inside a line."""
    ends_line = lambda piece: F.coalesce(F.endswith(piece, F.lit("\n")), F.lit(True))

    def from_run_to_next(run: Column, n: Column) -> Column:
        broken = ends_line(F.get(pieces, run["last"])) & ~ends_line(F.get(pieces, run["first"] - 1))
        until = F.coalesce(F.get(runs, n + 1)["first"], F.size(pieces))
        rest = F.slice(pieces, run["last"] + 2, until - run["last"] - 1)
        return F.concat(F.when(broken, "\n").otherwise(""), F.array_join(rest, ""))

    start = F.array_join(F.slice(pieces, F.lit(1), F.get(runs, F.lit(0))["first"]), "")
    text = F.concat(start, F.array_join(F.transform(runs, from_run_to_next), ""))
    cut_at_end = F.element_at(runs, -1)["last"] == F.size(pieces) - 1
    return F.when(cut_at_end, F.regexp_replace(text, r"\s+\z", "")).otherwise(text)


def drop_repeated_lines(docs: DataFrame, least_words: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the later copies of repeated passages, and ``removed_runs``, their first and last pieces.

    A text's pieces are its lines, cut further at the ends of sentences and
    numbered from 0.  They are compared without surrounding white space; blank
    ones count for nothing and go only from within a deleted run.  A passage
    that begins or ends within a sentence leaves that part of it: the default
    ``least_words`` finds passages of 50 words that lose up to ten so.

    A document that is a copy as a whole ends up with an empty text.  Null texts
    stay null.  Rows alike in key and text are one document and keep the same
    pieces.  Other columns pass through, but for an earlier ``removed_runs``; an
    empty table gives an empty result.
    """
    runs = repeated_runs(docs, least_words, key, text).withColumnRenamed("runs", "_runs")
    joined = docs.withColumn(_DOC, _document(key, text)).join(runs.hint("shuffle_hash"), _DOC, "left")
    cut = joined.withColumn("_pieces", F.when(F.col("_runs").isNotNull(), _pieces(text)))
    return cut.withColumns({
        text: F.when(F.col("_runs").isNull(), F.col(text)).otherwise(_kept("_pieces", "_runs")),
        "removed_runs": F.coalesce("_runs", F.array().cast("array<struct<first:int,last:int>>")),
    }).select(*[c for c in docs.columns if c != "removed_runs"], "removed_runs")
