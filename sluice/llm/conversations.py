"""Chat formatting: logged conversations, each only in its longest form, as one text with role markers.

Chat logs often hold a snapshot after every turn, so most conversations are the beginning of a longer one. A rolling
hash names each beginning of each conversation. Conversations whose whole is a proper beginning elsewhere drop out by an
anti-join, equal ones are kept once, and only what remains is put together and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with a null role or text made plain, and two hashes that name a turn's role and text."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    return conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit((1 << 63) - 1)).alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit("second"), text, role).alias("h2"))


def longest(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of conversations that don't begin a longer one.

    Of equal conversations the one with the smallest conv_id stays, and n_copies counts them. Only hashes are
    shuffled. A conversation is put in order in one task; it has to fit in one, as it becomes one text.
    """
    turns = _turns(conversations).select("conv_id", "turn", "h1", "h2").distinct()
    whole = W.partitionBy("conv_id")
    so_far = whole.orderBy("turn", "h1", "h2")
    ranked = turns.select("conv_id", "h1", "h2", F.row_number().over(so_far).alias("n"), F.count("*").over(whole).alias("turns"))
    order = whole.orderBy("n").rowsBetween(W.unboundedPreceding, 0)
    begun = ranked.select("conv_id", "n", "turns", F.bit_xor(F.xxhash64("n", "h1")).over(order).alias("p1"),
                          F.bit_xor(F.xxhash64("h2", "n")).over(order).alias("p2"))
    finished = begun.where("n = turns").groupBy("n", "p1", "p2").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    beginnings = begun.where("n < turns").select("n", "p1", "p2").distinct()
    return finished.join(beginnings, ["n", "p1", "p2"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def _plain(text: Column) -> Column:
    """Text in which nothing reads like a marker, so that no turn can forge another."""
    return F.replace(text, F.lit("<|im_"), F.lit("<| im_"))


def formatted(conversations: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_copies and text: the conversations that `longest` keeps, rendered.

    Turns come in order of `turn`, those without one last; equal rows count once. A null text is an empty turn, and a
    null role is `unknown`. Rows without conv_id take no part. In texts, a space goes into whatever looks like a marker.
    """
    kept = longest(conversations)
    turn = F.struct("turn", "h1", "h2", "role", "text")
    rendered = F.array_join(F.transform(F.sort_array(F.collect_set(turn)), lambda t: F.concat(
        F.lit(BEGIN), _plain(t["role"]), F.lit("\n"), _plain(t["text"]), F.lit(END + "\n"))), "")
    texts = _turns(conversations).join(kept.select("conv_id"), "conv_id", "left_semi").groupBy("conv_id").agg(rendered.alias("text"))
    return kept.join(texts, "conv_id")
