"""Preference examples: a shared prompt with a chosen and a rejected completion.

The turns that both conversations begin with are rendered once as the prompt. What
follows becomes the two completions; only the assistant's words and the mark that ends
them are trained on, which the spans of each completion tell.

A null role counts as ``user`` and a null text as empty. Conversations without turns give
empty strings; two equal conversations give a prompt and two empty completions and are
marked as not informative. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _plain(turns: Column) -> Column:
    """Turns with defaults for nulls; marks of the template inside a text are broken up."""
    return F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("user")).alias("role"),
        F.regexp_replace(F.coalesce(t["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >").alias("text")))


def shared_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations begin with in common."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.when(F.array_position(same, False) == 0, F.size(a)).otherwise(F.array_position(same, False).cast("int") - 1)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def trained_spans(turns: Column) -> Column:
    """Start and end (in characters of the rendered turns) of what the model learns to write."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        first = state["at"] + F.length(_head(turn))
        last = first + F.length(_body(turn))
        own = F.array(F.struct(first.alias("start"), last.alias("end")))
        return F.struct((last + 1).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_examples(pairs: DataFrame, pair_id: str = "conv_id", chosen: str = "chosen",
                        rejected: str = "rejected") -> DataFrame:
    """One example for each row with two arrays of ``(role, text)`` turns."""
    both = pairs.select(F.col(pair_id).alias("pair_id"), _plain(F.col(chosen)).alias("c"), _plain(F.col(rejected)).alias("r"))
    both = both.withColumn("n", shared_turns(F.col("c"), F.col("r")))
    rest = {side: F.slice(F.col(side), F.col("n") + 1, F.greatest(F.size(side) - F.col("n"), F.lit(0))) for side in ("c", "r")}
    both = both.select("pair_id", F.col("n").cast("long").alias("prompt_turns"), F.slice("c", F.lit(1), F.col("n")).alias("p"),
                       rest["c"].alias("c"), rest["r"].alias("r"))
    return both.select(
        "pair_id", "prompt_turns", render(F.col("p")).alias("prompt"),
        render(F.col("c")).alias("chosen"), trained_spans(F.col("c")).alias("chosen_trained"),
        render(F.col("r")).alias("rejected"), trained_spans(F.col("r")).alias("rejected_trained"),
        ((F.size("c") > 0) | (F.size("r") > 0)).alias("informative"))


def conversation_turns(rows: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order; repeated rows count once."""
    turns = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return (rows.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))
