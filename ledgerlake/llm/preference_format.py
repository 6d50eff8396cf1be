"""Preference pairs rendered as one prompt and two masked completions.

A chosen and a rejected conversation usually share their first turns. The
longest common run of turns is rendered once as the prompt; what follows in
each is its completion, with the character spans that training should learn
from: the assistant's words and the mark that closes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import other_columns, quoted

TURN = "role string, text string"


def conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (role, text).

    Repeated rows of a turn count once; where rows of one turn differ, the
    first by role and text stays. They are merged before conversations are
    gathered. A null role or text counts as empty; rows without a conversation
    or turn number belong to none and are left out.
    """
    one = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    single = turns.where("conv_id is not null and turn is not null").groupBy("conv_id", "turn").agg(F.min(one).alias("said"))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "said")))
    return single.groupBy("conv_id").agg(F.transform(ordered, lambda t: t["said"]).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations share from the start."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    differs = F.array_position(
        F.zip_with(F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter), lambda a, b: a == b), False
    )
    return F.when(differs == 0, shorter).otherwise(differs - 1).cast("int")


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _closed(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """Turns as text: a role mark, the words, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _closed(t))), "")


def learnt_spans(turns: Column) -> Column:
    """Character spans of the rendered ``turns`` that the assistant wrote, as (start, end)."""
    lengths = F.transform(
        turns,
        lambda t: F.struct(
            F.length(_opening(t)).alias("opening"), F.length(_closed(t)).alias("said"), (t["role"] == "assistant").alias("own")
        ),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + t["opening"]
        end = start + t["said"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(t["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(lengths, nothing, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pairs`` with their conversations rendered for preference training.

    Reads ``chosen`` and ``rejected`` (arrays of (role, text)) and replaces
    them by ``prompt_turns``, ``prompt``, ``chosen_text``, ``chosen_spans``,
    ``rejected_text``, ``rejected_spans`` and ``usable``. A pair is usable
    when both completions hold words of the assistant and differ, so equal
    conversations, or one that merely continues the other, are marked and not
    dropped. A null conversation counts as one without turns.
    """
    added = ["prompt_turns", "prompt", "chosen_text", "chosen_spans", "rejected_text", "rejected_spans", "usable"]
    rest = [quoted(c) for c in other_columns(pairs, [*added, "chosen", "rejected"])]
    turns = f"array<struct<{TURN.replace(' ', ':').replace(',:', ',')}>>"
    empty = F.array().cast(turns)

    def known(name: str) -> Column:
        said = F.transform(
            F.col(name),
            lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
        )
        return F.coalesce(said, empty).alias(f"_{name}")

    split = pairs.select(*rest, known("chosen"), known("rejected")).withColumn("prompt_turns", common_turns(F.col("_chosen"), F.col("_rejected")))
    after = {n: F.slice(f"_{n}", F.col("prompt_turns") + 1, F.greatest(F.size(f"_{n}"), F.lit(1))) for n in ("chosen", "rejected")}
    formed = split.select(
        *rest,
        "prompt_turns",
        render(F.slice("_chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        *[c for n, left in after.items() for c in (render(left).alias(f"{n}_text"), learnt_spans(left).alias(f"{n}_spans"))],
    )
    return formed.withColumn("usable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
