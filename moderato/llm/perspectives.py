"""Dialogues as chat training texts, once from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moderato.operators.ordering import number_rows
from moderato.sources.tables import read_table

BEGIN, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 256


def _message(heading: Column, text: Column) -> Column:
    return F.concat(F.lit(BEGIN), heading, F.lit("\n"), text, F.lit(END + "\n"))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                        speaker: str = "role", text: str = "text",
                        narrator: str = "system") -> DataFrame:
    """``conv_id, participant, part, first_turn, n_turns, text, mask``.

    For every participant the whole dialogue is rendered with their turns as ``assistant`` and
    all others as ``user`` with a name. ``mask`` lists the spans of ``text``, as start and
    length in characters, that a model learns: the participant's words and end marks.

    Turns are ordered by ``order``, then speaker and text, nulls first. The ``narrator`` speaks
    as ``system`` and has no perspective of its own; neither has a null speaker, a user without a
    name. A null text is empty. Markers within a text are broken up by a space. Turns without a
    conversation id belong to one conversation. Dialogues of more than 256 turns come in parts of so
    many, numbered by ``part`` from 0, so that no conversation has to fit into memory.
    """
    def plain(value: Column) -> Column:
        """Text in which no marker is left."""
        return F.replace(value, F.lit("<|im_"), F.lit("< |im_"))

    rows = number_rows(turns.select(
        F.col(conversation).alias("conv_id"), F.col(order).cast("long").alias("turn"),
        F.col(speaker).cast("string").alias("speaker"),
        plain(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("said")),
        [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "speaker", "said")], "place")
    firsts = rows.groupBy(F.col("conv_id").alias("same")).agg(F.min("place").alias("first"))
    part = F.floor((F.col("place") - F.col("first")) / TURNS_PER_PART).alias("part")
    parts = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("same"))) \
        .groupBy("conv_id", part) \
        .agg(F.array_sort(F.collect_list(F.struct("place", "turn", "speaker", "said"))).alias("turns"))
    participants = rows.where(F.col("speaker").isNotNull() & (F.col("speaker") != narrator)) \
        .select(F.col("conv_id").alias("of"), F.col("speaker").alias("participant")).distinct()
    both = parts.join(participants, F.col("conv_id").eqNullSafe(F.col("of")))

    def render(turn: Column) -> Column:
        name = plain(turn["speaker"])
        for character, escaped in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):  # the heading is one line
            name = F.replace(name, F.lit(character), F.lit(escaped))
        heading = F.when(turn["speaker"] == F.col("participant"), F.lit("assistant")) \
            .when(turn["speaker"] == narrator, F.lit("system")) \
            .when(turn["speaker"].isNull(), F.lit("user")) \
            .otherwise(F.concat(F.lit("user name="), name))
        return F.struct(
            _message(heading, turn["said"]).alias("message"),
            F.when(turn["speaker"] == F.col("participant"),
                   F.length(turn["said"]) + len(END)).alias("learned"))

    empty = F.array().cast("array<struct<start: int, length: int>>")
    spans = F.aggregate(
        "messages", F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda seen, m: F.struct(
            (seen["at"] + F.length(m["message"])).alias("at"),
            F.when(m["learned"].isNull(), seen["spans"]).otherwise(F.concat(
                seen["spans"], F.array(F.struct(
                    (seen["at"] + F.length(m["message"]) - m["learned"] - 1).alias("start"),
                    m["learned"].alias("length"))))).alias("spans")),
        lambda seen: seen["spans"])
    first = F.col("turns")[0]["turn"]
    return both.withColumn("messages", F.transform("turns", render)).select(
        "conv_id", "participant", "part", first.alias("first_turn"), F.size("turns").alias("n_turns"),
        F.array_join(F.col("messages.message"), "").alias("text"), spans.alias("mask"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``conversations``, rendered for each of their participants."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
