"""Repair of damaged conversations by the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in
alternation. Turns are kept, deleted or given another role, and empty turns are inserted. Of all cheapest
ways, the one whose edit letters sort first is taken. Both wishes fit one integer: its high digits hold the
cost, and its low digits the letters, one digit each from the highest place down, with zeros after the last
letter. The smallest integer over an acyclic graph of turns and roles is therefore the answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of the edits Delete, Insert, Keep and Rerole in ASCII order, and what each edit costs.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1

_WHITE_SPACE = " \t\n\v\f\r"
_DIGIT = {letter: place for place, letter in enumerate(EDIT_COSTS, 1)}
_DIGIT_BITS = 3

# States of the repaired turns so far: none, or the last one's role. For each role initial, the states that it
# may follow and the state that it leads to; and the role that an insertion or a change gives after each state.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = {"s": {_NONE: _SYSTEM}, "u": dict.fromkeys((_NONE, _SYSTEM, _ASSISTANT), _USER), "a": {_USER: _ASSISTANT}}
_GIVEN = {_NONE: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


def find_faults(turns: Sequence[tuple[str, str]]) -> list[str]:
    """The first fault of each (role, text): `blank`, `duplicate` of an earlier turn, `truncated` or none."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(_WHITE_SPACE)
        if not text:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def cheapest_edits(roles: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair turns with these roles and faults."""
    # No gap between turns takes more than two insertions, and the last digit stays zero.
    width = _DIGIT_BITS * 3 * (len(roles) + 1)
    letters = (1 << width) - 1

    def edit(letter: str, rest: int, more: int = 0) -> int:
        """The weight of an edit followed by edits of weight `rest`."""
        later = rest & letters
        cost = EDIT_COSTS[letter] + more << width
        return rest - later + cost + (_DIGIT[letter] << width - _DIGIT_BITS) + (later >> _DIGIT_BITS)

    def with_insertions(weights: list[int]) -> list[int]:
        once = [min(weight, edit("I", weights[_GIVEN[state]])) for state, weight in enumerate(weights)]
        return [min(weight, edit("I", once[_GIVEN[state]])) for state, weight in enumerate(weights)]

    impossible = 10 * (len(roles) + 1) << width
    weights = with_insertions([0, impossible, impossible, 0])
    for role, fault in zip(reversed(roles), reversed(faults)):
        follows, before = _FOLLOWS.get(role[:1], {}), []
        more = TRUNCATED_COST if fault == "truncated" else 0
        for state in range(4):
            ways = [edit("D", weights[state])]
            if fault not in ("blank", "duplicate"):
                ways.append(edit("R", weights[_GIVEN[state]], more))
                if state in follows:
                    ways.append(edit("K", weights[follows[state]], more))
            before.append(min(ways))
        weights = with_insertions(before)
    digits = f"{weights[_NONE] & letters:0{width // _DIGIT_BITS}o}".rstrip("0")
    return weights[_NONE] >> width, "".join(" DIKR"[int(digit)] for digit in digits)


def apply_edits(turns: Sequence[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The repaired turns that edits given by their letters make."""
    state, left = _NONE, iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "K":
            state = _FOLLOWS[role[:1]][state]
            yield role, text
        elif letter != "D":
            state = _GIVEN[state]
            yield _ROLES[state], text


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
    for batch in batches:
        rows = []
        for conv_id, gaps, roles, texts in zip(batch["conv_id"], batch["gaps"], batch["roles"], batch["texts"]):
            turns = list(zip(roles, texts))
            faults = find_faults(turns)
            counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
            illegal = sum(one[:1] + other[:1] not in ("su", "ua", "au") for one, other in zip(roles, roles[1:]))
            cost, audit = cheapest_edits(roles, faults)
            repaired = [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]
            rows.append((conv_id, gaps, *counts, illegal, cost, audit, repaired))
        yield pd.DataFrame(rows, columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Diagnose every conversation and repair it with the cheapest edits.

    Takes conv_id, turn (a whole number), role and text; other columns are ignored. Returns one row per
    conv_id: gaps (missing turn numbers between the first and the last), the turns that are blank, duplicate
    or truncated, illegal (neighbours whose roles may not follow each other), cost and audit (letters) of the
    edits, and the repaired `turns` as an array of role and text. A NULL role or text counts as one space, so
    such a text is blank. Turns are ordered by number, NULL first, and those of one number by role and text;
    repeated rows are repeated turns. Rows without conv_id belong to no conversation and are left out. A task
    holds the turns of one conversation at a time, as its repaired row does.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    grouped = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    numbers = F.array_compact(F.array_distinct("turns.turn"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    listed = grouped.select("conv_id", gaps.alias("gaps"), F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    return listed.mapInPandas(
        _repair,
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, "
        "illegal long, cost long, audit string, turns array<struct<role: string, text: string>>",
    )
