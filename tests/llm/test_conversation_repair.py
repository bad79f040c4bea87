"""Conversation repair against a search through all edits. All turns here are made up, many of them broken on purpose."""

import hashlib
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.llm import conversation_repair
from rivulet.llm.conversation_repair import Repair, repair_plans, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"
GOOD = re.compile("(s?(ua)+)?")


def cheapest_plainly(rows):
    """Least (cost, letters) over all edits with at most one insertion between rows."""
    best = None
    for edits in product("DKua", repeat=len(rows)):
        if any(r == "-" and e != "D" or e == "K" and r in "?!" for r, e in zip(rows, edits)):
            continue
        for inserted in product(["", "u", "a"], repeat=len(rows) + 1):
            roles, letters, cost = inserted[0], "I" * len(inserted[0]), 3 * len("".join(inserted))
            for row, edit, more in zip(rows, edits, inserted[1:]):
                roles += ("" if edit == "D" else row.lower() if edit == "K" else edit) + more
                letters += ("R" if edit in "ua" else edit) + "I" * len(more)
                cost += (4 if edit == "D" else 3 * (edit != "K") + 3 * (row in "SUA!"))
            if GOOD.fullmatch(roles) and (best is None or (cost, letters) < best):
                best = cost, letters
    return best


@settings(max_examples=150, deadline=None)
@given(st.text("sua?-SUA!", max_size=4), st.integers(1, 3))
def test_finds_the_least_of_all_edits(rows, piece):
    size, conversation_repair.PIECE_ROWS = conversation_repair.PIECE_ROWS, piece
    try:
        repair = Repair()
        for row in rows:
            repair.add(row)
        assert repair.finish() == cheapest_plainly(rows)
    finally:
        conversation_repair.PIECE_ROWS = size


@settings(max_examples=200, deadline=None)
@given(st.text("sua?-SUA!", max_size=60), st.integers(1, 20))
def test_pieces_do_not_change_the_result(rows, piece):
    found = []
    size = conversation_repair.PIECE_ROWS
    for conversation_repair.PIECE_ROWS in (piece, 1000):
        repair = Repair()
        for row in rows:
            repair.add(row)
        found.append(repair.finish())
    conversation_repair.PIECE_ROWS = size
    assert found[0] == found[1]


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"), (1, 4, "assistant", "Because"),
    (2, None, "user", None), (2, 2, None, "Hm."), (2, 2, "user", " \t"), (2, 3, "user", "End! \n"),
    (3, 0, "assistant", ""), (None, 0, "user", "A."), (None, 1, "assistant", "B.")]


def test_faults_edits_and_turns(spark):
    table = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "1 AS copy", "'x' AS audit", "2 AS kind")
    plans = repair_plans(table)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 1, 1, 7, "KKKD"),
        2: (0, 2, 0, 0, 3, 14, "DRDR"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    turns = {}
    for r in repaired_turns(table, plans).orderBy("conv_id", "nth").collect():
        turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert turns[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert turns[None] == [("user", "A."), ("assistant", "B.")] and 3 not in turns


def test_report_lists_every_id(spark):
    table, ids = spark.createDataFrame(ROWS, SCHEMA), spark.createDataFrame([(1,), (3,), (9,), (None,), (1,)], "conv_id long")
    report = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_report(table, ids).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert set(report) == {1, 3, 9, None} and report[9] == (0, "", nothing) and report[3] == (4, "D", nothing)
    assert report[None][2] == hashlib.sha256(b"user:A.\nassistant:B.").hexdigest()


@pytest.mark.parametrize("listed", [[], [(1,)]])
def test_empty_table(spark, listed):
    report = repair_report(spark.createDataFrame([], SCHEMA), spark.createDataFrame(listed, "conv_id long"))
    assert [r.gaps for r in report.collect()] == [0] * len(listed)
