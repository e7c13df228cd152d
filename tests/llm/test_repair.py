"""Repair of conversations against every possible way to edit short ones."""

import random
import re
from itertools import product

from refinery.llm.repair import apply_edits, cheapest_edits, find_faults, repair_conversations


def all_repairs(roles, faults, budget):
    """Cost and letters of every way to edit the turns at up to `budget`, found by plain recursion."""
    found = []

    def go(at, made, cost, letters):
        if cost > budget:
            return
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", made):
            found.append((cost, letters))
        for role in "ua":
            go(at, made + role, cost + 2, letters + "I")
        if at < len(roles):
            more = faults[at] == "truncated"
            go(at + 1, made, cost + 3, letters + "D")
            if faults[at] in ("", "truncated"):
                go(at + 1, made + roles[at][:1], cost + more, letters + "K")
                for role in "ua":
                    go(at + 1, made + role, cost + 2 + more, letters + "R")

    go(0, "", 0, "")
    return found


def test_edits_are_the_cheapest_and_first_of_all_ways():
    roles = ["system", "user", "assistant", "tool"]
    cases = [(list(chosen), [""] * n) for n in range(4) for chosen in product(roles, repeat=n)]
    draw = random.Random(3)
    for _ in range(80):
        n = draw.randint(1, 4)
        cases.append((draw.choices(roles, k=n), draw.choices(["", "truncated", "blank", "duplicate"], k=n)))
    for chosen, faults in cases:
        cost, audit = cheapest_edits(chosen, faults)
        assert (cost, audit) == min(all_repairs(chosen, faults, cost)), (chosen, faults)


def test_faults_are_named_by_the_first_that_applies():
    turns = [("user", " \t"), ("user", "Hi."), ("user", "Hi."), ("assistant", "Hi.\n"), ("user", "no "), ("user", " \t")]
    assert find_faults(turns) == ["blank", "", "duplicate", "", "truncated", "blank"]


def test_long_conversations():
    roles = ["user", "assistant"] * 500
    assert cheapest_edits(roles, [""] * 1000) == (0, "K" * 1000)
    assert cheapest_edits(roles[:-1], [""] * 999) == (2, "K" * 999 + "I")


def test_conversations_of_odd_rows(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "user", "Hello.", 7), (1, 3, "assistant", "Hi", 7), (1, 3, "assistant", "Hi", 7), (1, None, "system", "Be brief.", 7),
        (2, None, None, None, 7), (2, None, "user", "", 7), (3, 5, "assistant", "x" * 100_000 + "!", 7), (None, 1, "user", "lost.", 7),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, gaps int")
    found = {row["conv_id"]: row.asDict(recursive=True) for row in repair_conversations(turns).collect()}
    assert set(found) == {1, 2, 3}
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [found[1][name] for name in counts] == [2, 0, 1, 1, 1, 4, "KKKD"]
    assert [tuple(turn.values()) for turn in found[1]["turns"]] == [("system", "Be brief."), ("user", "Hello."), ("assistant", "Hi")]
    assert [found[2][name] for name in counts] == [0, 2, 0, 0, 1, 6, "DD"] and found[2]["turns"] == []
    assert [found[3][name] for name in counts] == [0, 0, 0, 0, 0, 2, "IK"] and found[3]["turns"][0] == {"role": "user", "text": ""}
    assert repair_conversations(turns.where("false")).collect() == []


def test_applied_edits_are_a_legal_conversation():
    draw = random.Random(8)
    for _ in range(300):
        turns = [(draw.choice(["system", "user", "assistant", ""]), draw.choice(["a.", "b", "", "c!"])) for _ in range(draw.randint(0, 9))]
        _, audit = cheapest_edits([role for role, _ in turns], find_faults(turns))
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in apply_edits(turns, audit)))
