"""Preference pairs as training samples: one prompt and two masked completions.

The turns that a chosen and a rejected conversation share from the start are
rendered once, as the prompt. What follows in each is rendered as a completion
in segments, of which only the assistant's own words are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _body(turn: Column) -> Column:
    """The text with the end mark; marks inside the text are broken up, so they cannot pass for real ones."""
    return F.concat(F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit(END))


def _completion(turns: Column) -> Column:
    """Segments ``(text, trained)``: each turn's header, then its words."""
    return F.flatten(
        F.transform(turns, lambda t: F.array(
            F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
            F.struct(_body(t).alias("text"), (t["role"] == "assistant").alias("trained")),
        ))
    )


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, shared_turns, prompt, chosen, rejected, usable``.

    ``turns`` has a row per turn: ``pair_id, side`` ("chosen" or "rejected"),
    ``turn, role, text``. The prompt is the longest common prefix of turns with
    equal role and text. ``usable`` is false if a completion has no words of
    the assistant, as where a side is missing or both are equal. A null role
    is a user's, a null text is empty, repeated rows count once and turns with
    one number are ordered by role and text. Rows with another side, or
    without a pair, are left out. A pair becomes one row, so its conversations
    must fit in one.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    side = lambda name: F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)
    pairs = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected")).groupBy("pair_id").agg(
        side("chosen"), side("rejected")
    )
    same = F.zip_with(
        "chosen", "rejected", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))
    )
    first_other = F.array_position(same, False).cast("int")
    n = F.when(first_other == 0, F.size("chosen")).otherwise(first_other - 1)
    rest = lambda name: F.slice(name, F.col("shared_turns") + 1, F.greatest(F.size(name) - F.col("shared_turns"), F.lit(0)))
    prompt = F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("shared_turns")), lambda t: F.concat(_header(t), _body(t))), "")
    learns = lambda name: F.exists(name, lambda s: s["trained"] & (s["text"] != END))
    return (
        pairs.withColumn("shared_turns", n)
        .select("pair_id", "shared_turns", prompt.alias("prompt"),
                _completion(rest("chosen")).alias("chosen"), _completion(rest("rejected")).alias("rejected"))
        .withColumn("usable", learns("chosen") & learns("rejected"))
    )
