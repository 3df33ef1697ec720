"""Preference pairs as one prompt with two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|", "|>"
#: The role whose turns are trained on.
TRAINED_ROLE = "assistant"


def conversation_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``key`` and ``turns``, its (role, text) in order.

    Null turn numbers come first; turns with equal numbers are ordered by role and text.
    Null roles and texts stay null.
    """
    row = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    ordered = F.sort_array(F.collect_list(row))
    return turns.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _rendered(turn: Column) -> Column:
    head = F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(f"{TURN_END}\n"))
    return F.concat(head, F.coalesce(turn["text"], F.lit("")), F.lit("\n"))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Render the turns that both conversations begin with once, and what follows in each.

    ``chosen`` and ``rejected`` are arrays of (role, text).  Adds ``shared_turns``,
    ``prompt`` and, in place of the two columns, their completions: arrays of ``text`` and
    ``trained``, which is true for the assistant's turns.  Joined, prompt and texts give
    the whole conversation.  A null text or role is rendered as an empty one, and two
    null ones are equal.  Equal conversations leave empty completions; a null
    conversation counts as one without turns.
    """
    one, two = (F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in (chosen, rejected))
    differs = F.transform(
        one, lambda turn, i: ~(turn["role"].eqNullSafe(F.get(two, i)["role"]) & turn["text"].eqNullSafe(F.get(two, i)["text"])) | (i >= F.size(two))
    )
    first = F.array_position(differs, True)
    shared = F.when(first > 0, first - 1).otherwise(F.size(one)).cast("int")

    def completion(turns: Column) -> Column:
        rest = F.slice(turns, F.col("shared_turns") + 1, F.size(turns))
        return F.transform(rest, lambda t: F.struct(_rendered(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")))

    prompt = F.array_join(F.transform(F.slice(one, 1, F.col("shared_turns")), _rendered), "")
    return (
        pairs.withColumn("shared_turns", shared)
        .withColumn("prompt", prompt)
        .withColumns({chosen: completion(one), rejected: completion(two)})
    )
