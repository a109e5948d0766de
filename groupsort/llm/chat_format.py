"""Chat transcripts as training examples, one for each assistant reply.

Every assistant turn becomes its own example: all turns before it are context
and only that reply is trainable.  Turns are marked as

    <|role|>
    text</s>

and control strings inside roles and texts are escaped so that no text can
open or close a turn, and the original text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</s>\n"

# Control strings of common chat formats: <|...|> markers, <s>, </s>, [INST], [/INST].
# Escaping adds one backslash after the opening bracket, unescaping removes one.
_CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"(<|\[)(\\*)\\(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """``text`` with every control string broken by a backslash."""
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escape_role(role: Column) -> Column:
    # A role must end neither its own header nor a turn.
    return F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\p")), F.lit("<"), F.lit("\\l"))


def _unescape_role(role: Column) -> Column:
    parts = F.split(role, r"\\\\", -1)
    plain = lambda p: F.replace(F.replace(p, F.lit("\\p"), F.lit("|")), F.lit("\\l"), F.lit("<"))
    return F.array_join(F.transform(parts, plain), "\\")


def prefix_target_examples(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                           role: str = "role", text: str = "text") -> DataFrame:
    """One example per assistant turn: ``(conv_id, position, n_turns, formatted, loss_start, loss_end)``.

    ``formatted`` holds all turns up to and including the reply.  The loss mask
    is the code points from ``loss_start`` up to ``loss_end``: the reply's text
    as it stands in ``formatted``.  A conversation that does not end with an
    assistant turn gets one more example with an empty mask, so that no turn
    is lost; ``position`` is the index of the last turn an example holds.

    Turns go by ``order``, nulls first; ties go by role, then text, and repeated
    rows stay.  Null roles and texts count as empty, a null conversation id is
    a conversation of its own.  Other columns are not read.  The output of a
    conversation grows with the square of its turns, as the format demands.
    """
    ordered = turns.groupBy(F.col(conversation).alias(conversation)).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col(order).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            F.coalesce(F.col(text), F.lit("")).alias("text"),
        ))).alias("_turns")
    )
    marked = ordered.select(
        conversation,
        F.transform("_turns", lambda t: F.struct(
            F.concat(F.lit("<|"), _escape_role(t["role"]), F.lit("|>\n")).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"),
        )).alias("_marked"),
    )
    last = F.size("_marked") - 1
    examples = marked.select(conversation, "_marked", F.posexplode(F.col("_marked.reply")).alias("position", "_reply"))
    examples = examples.where(F.col("_reply") | (F.col("position") == last))
    before = F.array_join(
        F.transform(F.slice("_marked", F.lit(1), F.col("position")),
                    lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    turn = F.get("_marked", F.col("position"))
    opened = examples.select(
        conversation, "position", "_reply", F.size("_marked").cast("long").alias("n_turns"),
        F.concat(before, turn["head"]).alias("_opening"), turn["body"].alias("_body"),
    )
    start = F.char_length("_opening").cast("long")
    return opened.select(
        conversation, "position", "n_turns",
        F.concat("_opening", "_body", F.lit(END)).alias("formatted"),
        start.alias("loss_start"),
        F.when(F.col("_reply"), start + F.char_length("_body")).otherwise(start).alias("loss_end"),
    )


def trained_text(formatted: Column, start: Column, end: Column) -> Column:
    """The original text under an example's loss mask."""
    return unescape(F.substring(formatted, (start + 1).cast("int"), (end - start).cast("int")))


def read_turns(formatted: Column) -> Column:
    """The turns of an example, read back as an array of ``(role, text)``."""
    closed = F.split(formatted, END, -1)
    bodies = F.slice(closed, F.lit(1), F.size(closed) - 1)
    header = r"(?s)^<\|([^|]*)\|>\n(.*)$"
    return F.transform(bodies, lambda t: F.struct(
        _unescape_role(F.regexp_extract(t, header, 1)).alias("role"),
        unescape(F.regexp_extract(t, header, 2)).alias("text"),
    ))


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What each conversation's examples hold, read back from them, as digests and lengths.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` all trainable text in turn order with nothing between.
    """
    reply = trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))
    newline = F.lit("\n")
    everything = F.array_join(
        F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], newline, t["text"], newline)), "")
    read = examples.select(
        conversation, "position", "n_turns", reply.alias("_reply"),
        F.char_length("formatted").cast("long").alias("_chars"),
        # The last example holds every turn.
        F.when(F.col("position") == F.col("n_turns") - 1, F.sha2(everything, 256)).alias("_turns_sha"),
    )
    grouped = read.groupBy(conversation).agg(
        F.max("n_turns").alias("n_turns"),
        F.max("_turns_sha").alias("turns_sha256"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "_reply"))),
                                 lambda r: r["_reply"]), "").alias("_trained"),
        F.sum("_chars").alias("formatted_chars"),
    )
    return grouped.select(
        conversation, "n_turns", "turns_sha256",
        F.char_length("_trained").cast("long").alias("loss_chars"),
        F.sha2("_trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
