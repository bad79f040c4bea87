"""Repair conversations with the cheapest edits that make their turns alternate.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given another role, deleted or inserted. The cheapest way is
found by weighted deduction. Its items say "the first rows can be repaired so that the turns so far
end in this state". A deduction takes such an item and one edit to a new item, whose weight is the
summed cost and the joined letters of the edits. Items come off an agenda by weight. No deduction makes
anything lighter than its premises, so the first time an item comes off, its weight is final, and
the search ends when the goal does.

Equal costs are told apart by the letters, the least in ASCII order first. For this, items of equal
cost are popped by the number of rows they cover before their letters. Two repairs of the same rows at the same
cost never have letters of which one starts with the other, as any further letter would be an
insertion and cost more. So joining further letters keeps their order.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.arrow_rows import in_batches, rows_of
from rivulet.llm.tables import stored

SPACES = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# States: nothing yet, after system, after user, after assistant. A new turn can only have this role.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_COMPLETE = (_START, _ASSISTANT)
# No state is worth following if it costs this much more than another: two insertions and a deletion lead on from any.
_HOPELESS = 2 * INSERT + DELETE
PIECE_ROWS = 200
Weight = tuple[int, str]


def _after(state: int, initial: str) -> int | None:
    """The state after a turn with this initial, if it may follow."""
    if state == _START and initial == "s":
        return _SYSTEM
    role = _NEXT_ROLE[state]
    return (_USER if role == "user" else _ASSISTANT) if initial == role[0] else None


def _edits(state: int, row: str) -> Iterator[tuple[int, str, int]]:
    """(cost, letter, next state) of every edit of a row; see ``row_codes`` for its notation."""
    yield DELETE, "D", state
    if row != "-":
        extra = TRUNCATED if row.isupper() or row == "!" else 0
        kept = _after(state, row.lower())
        if kept is not None:
            yield extra, "K", kept
        yield extra + RELABEL, "R", _after(state, _NEXT_ROLE[state][0])


@lru_cache(maxsize=1 << 16)
def lightest_repairs(rows: str, known: tuple[tuple[int, Weight], ...], last: bool) -> tuple[tuple[int, Weight], ...]:
    """The lightest weights of the states after ``rows``, from those of the states before them.

    With ``last``, only the lightest complete state is returned.
    """
    agenda = [(cost, 0, letters, state) for state, (cost, letters) in known]
    heapq.heapify(agenda)
    final: dict[tuple[int, int], Weight] = {}
    while agenda:
        cost, done, letters, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, letters
        if done == len(rows) and last and state in _COMPLETE:
            return ((state, (cost, letters)),)
        inserted = _after(state, _NEXT_ROLE[state][0])
        heapq.heappush(agenda, (cost + INSERT, done, letters + "I", inserted))
        if done < len(rows):
            for more, letter, after in _edits(state, rows[done]):
                heapq.heappush(agenda, (cost + more, done + 1, letters + letter, after))
    ends = [(state, final[len(rows), state]) for state in range(4) if (len(rows), state) in final]
    least = min(cost for _, (cost, _) in ends)
    return tuple((state, weight) for state, weight in ends if weight[0] <= least + _HOPELESS)


class Repair:
    """The repair of one conversation, found while its rows come in, in pieces of ``PIECE_ROWS``."""

    def __init__(self) -> None:
        self.rows: list[str] = []
        self.decided: list[str] = []
        self.cost = 0
        self.states: tuple[tuple[int, Weight], ...] = ((_START, (0, "")),)

    def add(self, row: str) -> None:
        if len(self.rows) == PIECE_ROWS:
            self._advance(last=False)
        self.rows.append(row)

    def _advance(self, last: bool) -> None:
        self.states = lightest_repairs("".join(self.rows), self.states, last)
        self.rows = []
        # Letters and costs that all states share are settled.
        shared = os.path.commonprefix([letters for _, (_, letters) in self.states])
        least = min(cost for _, (cost, _) in self.states)
        self.decided.append(shared)
        self.cost += least
        self.states = tuple((s, (cost - least, letters[len(shared):])) for s, (cost, letters) in self.states)

    def finish(self) -> Weight:
        """The cost and the letters of the cheapest edits."""
        self._advance(last=True)
        return self.cost, "".join(self.decided) + self.states[0][1][1]


def _filled(conversations: DataFrame) -> DataFrame:
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


_ORDER = ("conv_id", "turn", "role", "text")


def _fault() -> Column:
    """The first fault of a row: blank, duplicate of an earlier one, or cut off before its end."""
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    return F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*".!?"), "truncated").otherwise("")


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Per conversation: its faults, and the cost and letters of its cheapest repair.

    ``conversations`` needs ``conv_id, turn, role, text``; other columns are dropped. The result has
    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``. Rows go by turn, nulls first, ties
    by role and text. Null roles and texts count as a space, and rows with a null id as one conversation.
    ``gaps`` counts turn numbers missing between the first and the last one. Every row counts for its
    first fault: ``blank``, ``duplicate`` (its role and text came before) or ``truncated`` (it doesn't end
    in a full stop, exclamation or question mark). ``illegal`` counts neighbours whose roles may not
    follow each other. ``audit`` has a letter for every edit: K keeps a row, R changes its role, D deletes it
    and I inserts a turn without text.

    One task repairs a conversation, since its turns follow each other, but it reads them one by
    one: memory holds the letters, not the texts.
    """
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in
                        ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
                repair, faults = Repair(), dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
                illegal = turns = 0
                first = before = previous = None
                for _, turn, initial, fault in rows:
                    faults[fault] += 1
                    if turn is not None and turn != before:
                        first, before, turns = turn if first is None else first, turn, turns + 1
                    illegal += previous is not None and previous + initial not in ("su", "ua", "au")
                    previous = initial
                    code = initial if initial in ("s", "u", "a") else "?"
                    repair.add("-" if fault in ("blank", "duplicate") else code if not fault else "!" if code == "?" else code.upper())
                cost, audit = repair.finish()
                gaps = 0 if first is None else before - first + 1 - turns
                yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit
        return in_batches(plans(), schema, lambda row: len(row[-1]))

    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    # The window needs no shuffle of its own, as rows of a conversation are together already.
    rows = _filled(conversations).repartition("conv_id").withColumn("copy", copy).sortWithinPartitions(*_ORDER, "copy")
    return rows.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), _fault().alias("fault")).mapInArrow(
        plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, nth, role, text``, numbered from 0.

    ``plans`` is the result of ``repair_plans`` for the same rows. Turns of a conversation follow each other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("nth", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
                state = nth = 0
                for letter in next(rows)[-1]:
                    role, text = _NEXT_ROLE[state], ""
                    if letter != "I":
                        _, old, text, _ = next(rows)
                        if letter == "D":
                            continue
                        role = old if letter == "K" else role
                    yield conv_id, nth, role, text
                    state, nth = _after(state, role[0]), nth + 1
        return in_batches(turns(), schema, lambda row: len(row[-1]))

    # Each conversation's letters come first, then its rows in the order in which they were planned.
    no_text = F.lit(None).cast("string")
    letters = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), no_text.alias("role"),
                           no_text.alias("text"), "audit")
    rows = _filled(conversations).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text", no_text.alias("audit"))
    together = letters.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", *_ORDER[1:])
    return together.select("conv_id", "role", "text", "audit").mapInArrow(apply, "conv_id long, nth long, role string, text string")


def turns_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, the SHA-256 of its turns as ``role:text`` lines; ``turns`` as ``repaired_turns`` returns them."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
                found = hashlib.sha256()
                for _, nth, role, text in rows:
                    found.update(f"{chr(10) if nth else ''}{role}:{text}".encode())
                yield conv_id, found.hexdigest()
        return in_batches(digests(), schema)

    return turns.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """``repair_plans`` with the digest of each repaired conversation, for every ``conv_id`` of ``ids``.

    A conversation without rows, or of which nothing is left, has the digest of the empty string;
    without rows, all counts are 0.
    """
    plans = stored(repair_plans(conversations), "repair-plans")
    digests = turns_digests(repaired_turns(conversations, plans))
    listed = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    numbers = [c for c in plans.columns if c not in ("conv_id", "audit")]
    out = listed.alias("ids")
    for table, name in ((plans, "plans"), (digests, "digests")):
        out = out.join(table.alias(name), F.col("ids.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    return out.select("ids.conv_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in numbers],
                      F.coalesce("audit", F.lit("")).alias("audit"),
                      F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
