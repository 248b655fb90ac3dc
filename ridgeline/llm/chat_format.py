"""Render conversations as training text that a parser reads back without loss.

A turn is written as ``<s>role``, a line break, its text and ``</s>``. Texts may contain
such marks themselves, so every turn makes a round trip: it is rendered and parsed, and
if role or text come back changed, both are escaped and the turn is rendered anew.
Escaping doubles backslashes and puts one into each mark; the parser undoes both. Turns
without conflicts are written as they are.

The loss mask covers what the model should learn to say: the texts of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, BREAK = "<s>", "</s>", "\n"
BROKEN_MARKS = {OPEN: "<\\s>", CLOSE: "<\\/s>"}
BROKEN_BREAK = "<\\n>"  # for roles, which end at the first line break
TRAINED_ROLE = "assistant"


def escape(field: Column) -> Column:
    """The field without any mark in it."""
    field = F.replace(field, F.lit("\\"), F.lit("\\\\"))
    for mark, broken in BROKEN_MARKS.items():
        field = F.replace(field, F.lit(mark), F.lit(broken))
    return field


def unescape(field: Column) -> Column:
    """What ``escape`` was given. After it, a single backslash only stands in a broken mark."""
    for mark, broken in {**BROKEN_MARKS, BREAK: BROKEN_BREAK}.items():
        field = F.replace(field, F.lit(broken), F.lit(mark))
    return F.replace(field, F.lit("\\\\"), F.lit("\\"))


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(BREAK), text, F.lit(CLOSE))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of (role, text)."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, BREAK, 1)
        text = F.substring_index(F.substr(part, F.length(role) + 2), CLOSE, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, OPEN)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """(id, formatted, loss_spans): one row per conversation.

    Turns stand in the order of ``turn_col``, nulls first, then by role and text; repeated
    rows are repeated turns. A null role or text is an empty one. A null id is a
    conversation of its own. loss_spans holds the (start, length) of each assistant text in
    ``formatted``, in characters from 0, as written, so possibly escaped. A conversation
    is one output row, so it has to fit one. Other columns of ``turns`` are ignored.
    """
    role, text = F.col("role"), F.col("text")
    plain = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
                         F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    survives = parse(_render(role, text)) == F.array(F.struct(role, text))
    safe_role = F.when(survives, role).otherwise(F.replace(escape(role), F.lit(BREAK), F.lit(BROKEN_BREAK)))
    safe_text = F.when(survives, text).otherwise(escape(text))
    so_far = Window.partitionBy("id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rendered = (plain.withColumn("safe_role", safe_role).withColumn("safe_text", safe_text)
                .withColumn("rendered", _render(F.col("safe_role"), F.col("safe_text")))
                .withColumn("stop", F.sum(F.length("rendered")).over(so_far)))
    chars = F.length("safe_text")
    span = F.struct((F.col("stop") - len(CLOSE) - chars).alias("start"), chars.cast("long").alias("length"))
    in_order = F.sort_array(F.collect_list(F.struct("stop", "rendered")))
    return rendered.groupBy(F.col("id").alias(id_col)).agg(
        F.array_join(F.transform(in_order, lambda x: x["rendered"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(role == TRAINED_ROLE, span))).alias("loss_spans"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) and sum up what the parser reads back from the output."""
    read = format_conversations(turns).select("conv_id", "formatted", "loss_spans", parse(F.col("formatted")).alias("turns"))
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform("loss_spans", lambda span: unescape(
        F.substr("formatted", (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
