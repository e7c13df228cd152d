"""Logged conversations, reduced to the longest snapshot of each and rendered as training text.

Chat services log a conversation again after every turn, so the log holds each state of it as a
conversation of its own. Every conversation gets a digest per prefix of its turns, each built from the
digest before it; one whose last digest is an inner digest of another is an earlier snapshot of it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.tables import stored

#: How a turn is written; the two places take the role and the text.
TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
MARKER = re.compile(r"<\|.*?\|>")


def _turns() -> Column:
    """A conversation's distinct turns in order; a missing role or text counts as empty."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return F.array_sort(F.collect_set(turn))


def longest_snapshots(turns: DataFrame) -> DataFrame:
    """The conversations that no other one continues, one of each set of equal ones.

    Takes conv_id, turn, role and text; other columns are ignored. Returns conv_id and n_turns. Turns
    are ordered by number, with NULL numbers first and ties by role and text; repeated rows count
    once. Of equal conversations the smallest conv_id stays. Rows without conv_id belong to no
    conversation and are left out.
    """
    digested = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text")
    )

    def extend(digests: Column, turn: Column) -> Column:
        return F.concat(digests, F.array(F.sha2(F.to_json(F.struct(F.element_at(digests, -1), turn["role"], turn["text"])), 256)))

    prefixes = F.aggregate("turns", F.array(F.lit("")), extend)
    logged = digested.groupBy("conv_id").agg(_turns().alias("turns")).select("conv_id", prefixes.alias("prefixes"))
    logged = stored(logged, "conversation-prefixes")
    last = F.element_at("prefixes", -1)
    distinct = logged.groupBy(last.alias("digest")).agg(
        F.min("conv_id").alias("conv_id"), F.first(F.size("prefixes") - 1).alias("n_turns")
    )
    inner = logged.select(F.explode(F.slice("prefixes", F.lit(2), F.size("prefixes") - 2)).alias("digest")).distinct()
    return distinct.join(inner, "digest", "left_anti").select("conv_id", "n_turns")


def _without_markers(text: Column, template: str) -> Column:
    """A role or text in which the template's markers are broken by a space, so that it cannot end its turn."""
    for marker in sorted(set(MARKER.findall(template))):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def render_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """conv_id, n_turns and text of each conversation that longest_snapshots keeps.

    Markers of the template (`<|name|>`) that a role or text holds get a space behind their first character."""
    kept = longest_snapshots(turns)
    lines = F.transform(
        "turns", lambda turn: F.format_string(template, *(_without_markers(turn[part], template) for part in ("role", "text")))
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(_turns().alias("turns"))
        .select("conv_id", F.size("turns").alias("n_turns"), F.array_join(lines, "").alias("text"))
    )


def format_logged_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered for chat training."""
    return render_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
