"""Preference pairs as one prompt and two completions with loss spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is a header with its role, its text, and an end mark.
HEADER, END = ("<|", "|>\n"), "<|end|>\n"
SPANS = "array<struct<start:int,end:int>>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(HEADER[0]), F.coalesce(turn["role"], F.lit("")), F.lit(HEADER[1]))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _loss_spans(turns: Column, role: str) -> Column:
    """Places in the rendered turns, in code points, that hold what ``role`` says, end marks included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def further(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        own = F.coalesce(turn["role"] == role, F.lit(False))
        return F.struct(end.alias("at"), F.when(own, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, further, lambda state: state["spans"])


def format_preferences(turns: DataFrame, pair_col: str = "pair_id", loss_role: str = "assistant") -> DataFrame:
    """Split each pair of conversations where they part, and render both ways on.

    ``turns`` has a row per turn: ``pair_col, side`` (``chosen`` or
    ``rejected``), ``turn, role, text``. The turns that both sides share from the
    first on are the prompt, rendered once. Returns ``pair_col, prompt_turns,
    prompt, chosen, chosen_loss, rejected, rejected_loss``; the loss columns
    are the spans of a completion to train on, all else in it is masked.

    Repeated rows count once. Different rows for one turn follow each other by role
    and text, rows without a turn number come last. Null roles and texts render as
    empty and equal each other. Rows without pair or side are left out. Sides that
    never part have empty completions; a missing side has an empty one, and the other
    side's turns are all completion. Other columns are ignored.
    """
    said = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, said))).alias(name)
    pairs = (
        turns.select(F.col(pair_col).alias("pair"), "side", "turn", "role", "text")
        .filter(F.col("pair").isNotNull() & F.col("side").isin("chosen", "rejected"))
        .groupBy("pair")
        .agg(side("chosen"), side("rejected"))
    )
    differ = lambda a, b: ~(a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    fork = F.array_position(F.zip_with("chosen", "rejected", differ), True)
    shared = F.when(fork > 0, fork - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda name: F.slice(name, F.col("n") + 1, F.greatest(F.size(name) - F.col("n"), F.lit(0))).alias(name)
    split = pairs.withColumn("n", shared).select("pair", F.slice("chosen", F.lit(1), F.col("n")).alias("shared"), rest("chosen"), rest("rejected"))
    return split.select(
        F.col("pair").alias(pair_col),
        F.size("shared").alias("prompt_turns"),
        _rendered(F.col("shared")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"),
        _loss_spans(F.col("chosen"), loss_role).alias("chosen_loss"),
        _rendered(F.col("rejected")).alias("rejected"),
        _loss_spans(F.col("rejected"), loss_role).alias("rejected_loss"),
    )
