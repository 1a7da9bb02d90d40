"""Preference pairs for training on chosen and rejected answers, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>\n"


def _side(name: str) -> Column:
    """Turns of one side in order; equal turns that a table repeats count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_set(F.when(F.col("side") == name, turn)))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(TURN_CLOSE))), "")


def _trained_spans(turns: Column) -> Column:
    """Where in the rendered turns the assistant's words stand: [start, end) in characters."""
    length = lambda t: F.char_length(_header(t)) + F.char_length(t["text"]) + len(TURN_CLOSE)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, t: Column) -> Column:
        begin = state["at"] + F.char_length(_header(t))
        # The closing mark is trained too, so that the model learns to end its turn.
        span = F.struct(begin.alias("start"), (state["at"] + length(t) - 1).alias("end"))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + length(t)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from turns (pair_id, side ``chosen`` or ``rejected``, turn, role, text).

    The longest run of leading turns with equal role and text on both sides is rendered once as
    ``prompt``; what follows becomes the completions ``chosen`` and ``rejected``.  The mask of a
    completion lists the character spans to train on: the assistant's texts with their closing
    marks.  Turns order by number, then role and text; null roles and texts are empty; exact
    repeats count once.  Equal sides, or a missing one, give empty completions and masks.  Rows
    without pair_id or turn take no part.  Other columns are ignored.
    """
    pairs = (
        turns.where(F.col("pair_id").isNotNull() & F.col("turn").isNotNull())
        .groupBy("pair_id").agg(_side("chosen").alias("c"), _side("rejected").alias("r"))
    )
    same = F.zip_with("c", "r", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_other = F.array_position(same, False)
    shared = F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.greatest(F.size(side) - F.col("shared"), F.lit(0)))
    return (
        pairs.withColumn("shared", shared)
        .select("pair_id", F.col("shared").alias("prompt_turns"), F.slice("c", F.lit(1), F.col("shared")).alias("p"),
                rest(F.col("c")).alias("c"), rest(F.col("r")).alias("r"))
        .select("pair_id", "prompt_turns", _rendered(F.col("p")).alias("prompt"),
                _rendered(F.col("c")).alias("chosen"), _trained_spans(F.col("c")).alias("chosen_mask"),
                _rendered(F.col("r")).alias("rejected"), _trained_spans(F.col("r")).alias("rejected_mask"))
    )
