"""Preference formatting: one shared prompt and two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _turns(side: DataFrame, key: str, name: str) -> DataFrame:
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (side.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("pair_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias(name)))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END))), "")


def _segments(turns: Column) -> Column:
    """Pieces of the rendered turns; masked pieces carry no training loss."""
    def pieces(t):
        head = F.struct(F.concat(F.lit(TURN_START), t["role"], F.lit("\n")).alias("text"), F.lit(True).alias("masked"))
        body = F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"),
                        (t["role"] != "assistant").alias("masked"))
        return F.array(head, body)
    return F.flatten(F.transform(turns, pieces))


def preference_examples(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """Turn two answers to the same conversation into one training example.

    ``chosen`` and ``rejected`` hold one row per turn (``key, turn, role,
    text``).  The longest run of equal leading turns is rendered once as
    ``prompt``; what follows on each side becomes a completion: a list of
    ``(text, masked)`` pieces in which only the assistant's words and the end of
    its turn are left unmasked.

    Returns ``pair_id, shared_turns, prompt, chosen, rejected``.  Keys found on
    one side only, and rows without a key, have no pair and give no row.  Null
    roles and texts count as empty, null turn numbers come first, and turns with
    the same number are ordered by role and text.  Identical conversations give
    two empty completions.  Other columns are ignored.
    """
    both = _turns(chosen, key, "c").join(_turns(rejected, key, "r"), "pair_id")
    same = F.zip_with("c", "r", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_difference = F.array_position(same, False)
    both = both.withColumn("shared", F.when(first_difference > 0, first_difference - 1)
                           .otherwise(F.size("c")).cast("int"))
    rest = lambda side: F.slice(F.col(side), F.col("shared") + 1, F.size(side))
    return both.select("pair_id", F.col("shared").alias("shared_turns"),
                       _render(F.slice("c", F.lit(1), F.col("shared"))).alias("prompt"),
                       _segments(rest("c")).alias("chosen"), _segments(rest("r")).alias("rejected"))
