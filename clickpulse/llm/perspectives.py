"""Dialogues told from every participant's side, for training on each speaker's turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.tables import read_table

# Turns of one conversation that a row holds; longer ones go on in further rows.
PART_TURNS = 256
SYSTEM = "system"
UNNAMED = "unnamed"
_END = "<|end|>\n"


def _rendered(turns: Column, speaker: Column) -> Column:
    """Per turn: its heading, its text with the end mark, and whether the speaker said it."""
    return F.transform(turns, lambda turn: F.struct(
        F.when(turn.role == speaker, F.lit("<|assistant|>\n"))
        .when(turn.role == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user name="), F.regexp_replace(turn.role, r"[|<>\s]", "_"), F.lit("|>\n")))
        .alias("head"),
        F.concat(turn.text, F.lit(_END)).alias("body"), (turn.role == speaker).alias("own")))


def _spans(rendered: Column) -> Column:
    """Start and end, in characters, of the text that the speaker said."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("array()").cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        begin = done.at + F.length(turn.head)
        end = begin + F.length(turn.body)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn.own, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return F.aggregate(rendered, start, step, lambda done: done.spans)


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, participant and part: ``conv_id``, ``speaker``, ``part``, ``n_turns``, ``text``, ``spans``.

    The speaker's turns are the assistant's; the others are users with their
    names; system turns stay what they are, and have no side of their own.
    ``spans`` are the character ranges of ``text`` to train on: the speaker's
    turns with their end marks, and none in a part where the speaker is silent.

    A turn that was delivered twice counts once. Turns that share a number are
    ordered by role and text; those without a number come first, in part 0. A null
    role is a participant called "unnamed", a null text an empty one, and a null
    conversation id a conversation like any other.
    """
    clean = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                         F.coalesce("role", F.lit(UNNAMED)).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    part = F.greatest(F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)), F.lit(0))
    parts = clean.groupBy("conv_id", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = clean.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    sides = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn(
        "rendered", _rendered(F.col("turns"), F.col("speaker")))
    return sides.select("conv_id", "speaker", "part", F.size("turns").cast("long").alias("n_turns"),
                        F.array_join(F.transform("rendered", lambda turn: F.concat(turn.head, turn.body)), "").alias("text"),
                        _spans(F.col("rendered")).alias("spans"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, once from each participant's side."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
