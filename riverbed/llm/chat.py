"""Chat conversations as training text with marked turns and a loss mask.

A turn is written as ``<|im_start|>role``, a newline, the text and ``<|im_end|>``.  Each turn is
checked by a round trip: it is rendered as it is, parsed again, and if the parser doesn't find
exactly that turn, because its text holds control strings or something that looks escaped, the
turn is rendered escaped.  Escaping puts a backslash behind the ``<`` of every control string,
also of those that have backslashes there, and the parser takes one away, so any text survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.arrays import let

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|(im_start|im_end)\|>", r"<$1\\|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def parse_turns(formatted: Column) -> Column:
    """Turns of a formatted conversation: array of ``role, text``."""
    parts = F.split(formatted, r"<\|im_start\|>")
    turn = lambda part: let(F.substring_index(part, END, 1), lambda body: let(
        F.substring_index(body, "\n", 1), lambda role: F.struct(
            _unescape_role(role).alias("role"),
            unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"))))
    return let(parts, lambda p: F.transform(F.slice(p, 2, F.size(p)), turn))


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: ``<id_col>, segments``.

    ``segments`` is an array of ``text, loss`` whose texts, joined, are the formatted
    conversation.  ``loss`` marks what a model is trained to say: the assistant's texts.

    Turns come in the order of ``turn_col``, nulls first; equal ones by role and text, and
    repeated rows stay.  A null role or text counts as empty, and rows with a null id form one
    conversation.  Other columns are ignored.
    """
    said = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    plain = F.struct("role", "text")
    same = parse_turns(F.concat(_header(F.col("role")), "text", F.lit(END), F.lit("\n"))) == F.array(plain)
    written = said.withColumn("same", same).select(
        "id", "turn", "role", "text",
        F.when(F.col("same"), F.col("role")).otherwise(_escape_role(F.col("role"))).alias("as_role"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("as_text"))
    segments = lambda t: F.array(
        F.struct(_header(t["as_role"]).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["as_text"].alias("text"), (t["role"] == LEARNED_ROLE).alias("loss")),
        F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    return (written.groupBy("id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "as_role", "as_text"))).alias("turns"))
        .select(F.col("id").alias(id_col), F.flatten(F.transform("turns", segments)).alias("segments")))


def formatted_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was said, joined without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
