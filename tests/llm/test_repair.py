"""Repairs of conversations against a search over all edits. All turns are made up for the tests."""

import hashlib
import random

import pytest

from ledgerlake.llm import repair

COLUMNS = "conv_id long, turn long, role string, text string"


def cheapest(codes: list[int]) -> tuple[int, str]:
    """Least cost and audit of all ways to repair turns with these codes."""
    best = [(10**9, "")]

    def go(at: int, last: int, cost: int, audit: str, inserted: int) -> None:
        if cost > best[0][0]:
            return
        if at == len(codes) and last in (repair.NONE, repair.ASSISTANT):
            best[0] = min(best[0], (cost, audit))
        due = repair.USER if last != repair.USER else repair.ASSISTANT
        if inserted < 2:
            go(at, due, cost + 3, audit + "I", inserted + 1)
        if at < len(codes):
            fault, role = divmod(codes[at], 4)
            go(at + 1, last, cost + 4, audit + "D", 0)
            if fault in (0, 3):
                if role == due or (role == repair.SYSTEM and last == repair.NONE):
                    go(at + 1, role, cost + fault, audit + "K", 0)
                go(at + 1, due, cost + fault + 3, audit + "R", 0)

    go(0, repair.NONE, 0, "", 0)
    return best[0]


def test_audits_are_the_least_of_the_cheapest():
    rnd = random.Random(3)
    turns = [[rnd.choice([0, 1, 2, 2, 3, 3]) + 4 * rnd.choice([0, 0, 0, 1, 2, 3]) for _ in range(rnd.randint(0, 6))] for _ in range(500)]
    audits, exits = repair.least_audits(turns, [[0, 6, 3, 0]] * len(turns))
    for codes, audit, last in zip(turns, audits, exits):
        assert audit[0].decode() + "I" * [0, 2, 1, 0][last[0]] == cheapest(codes)[1]


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Hello"), (1, 5, "assistant", " \n"),
        (2, 7, "assistant", "Yes."), (3, None, None, None), (4, 0, "user", "Why?"), (None, 0, "user", "Lost."),
    ]
    edits = repair.repair_conversations(spark.createDataFrame(rows, COLUMNS)).orderBy("conv_id", "step").collect()
    kept = {c: [(r.role, r.text) for r in edits if r.conv_id == c and r.edit != "D"] for c in (1, 2, 3, 4)}
    assert kept[1] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello")]
    assert kept[2] == [("user", ""), ("assistant", "Yes.")] and kept[3] == [] and kept[4] == [("user", "Why?"), ("assistant", "")]
    report = {r.conv_id: r for r in repair.report_repairs(repair.repair_conversations(spark.createDataFrame(rows, COLUMNS))).collect()}
    assert tuple(report[1])[1:8] == (2, 1, 1, 1, 2, 11, "KKDKD")
    assert report[2].repaired_sha256 == hashlib.sha256(b"user:\nassistant:Yes.").hexdigest()
    assert report[3].repaired_sha256 == hashlib.sha256(b"").hexdigest() and set(report) == {1, 2, 3, 4}


@pytest.mark.parametrize("bits", [2, 5])
def test_blocks_of_a_long_conversation_fit_together(spark, monkeypatch, bits):
    rnd = random.Random(bits)
    rows = [(1, i, rnd.choice(["user", "assistant", "tool", "system"]), rnd.choice([f"{i}.", f"{i}", "", "again."])) for i in range(150)]
    turns = spark.createDataFrame(rows, COLUMNS)
    whole = repair.report_repairs(repair.repair_conversations(turns)).collect()
    monkeypatch.setattr(repair, "BLOCK_BITS", bits)
    assert repair.report_repairs(repair.repair_conversations(turns)).collect() == whole


def test_no_turns(spark):
    assert repair.repair_conversations(spark.createDataFrame([], COLUMNS)).count() == 0
