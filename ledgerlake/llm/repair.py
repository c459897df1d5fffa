"""Repair the structure of conversations with the cheapest edits.

A conversation should be a system turn, if any, and then user and assistant in turn, the last word being
the assistant's. Each turn is kept, given the other role or deleted, and empty turns are inserted where
one is missing. Blank turns and repeated ones must go, and a turn that breaks off costs extra unless
it is deleted. The edits' initials, in order, are the conversation's audit.

First the cost of the best way on is found for every node: a place between two turns, with the role kept
last. Edits that lie on a best way are the optimal arcs, and no two arcs of a node share an initial. Of
several cheapest audits the least is wanted, so each node keeps its least arc. Nodes are then ranked by
the next 1, 2, 4, 8... initials: a node's rank for twice the length is the order of its own rank and the
rank of the node that its pointer reaches, and pointers double with every round. The rank of a first
node, taken apart into halves again, spells the audit.

A conversation may be of any length. It is worked through in blocks of at most 65,536 turns: what a block
costs between any two roles at its borders is found for all blocks at once, and only these few numbers
are added up along a conversation.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import slices, written

# The role kept last: none yet, system, user or assistant. A kept, changed or inserted turn that isn't a
# system turn has the role that is due next.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_DUE = [USER, USER, ASSISTANT, USER]
_NAMES = ["", "system", "user", "assistant"]

# Edits in the order of their initials, and what they cost. 0 stands for the end of the block.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
_LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# What it costs to end after each role: an assistant turn is missing, or a user turn too.
_ENDING = [0, 2 * INSERT_COST, INSERT_COST, 0]
_MISSING = [0, 2, 1, 0]

FAULTS = ["blank", "duplicate", "truncated"]
_WHITE = " \t\n\x0b\f\r"
BLOCK_BITS = 16


def _arcs(code: int) -> list[list[tuple[int, int, int]]]:
    """(edit, cost, role kept last) of the edits that use up a turn, for each role kept before it. The
    turn's code is its role and 4 times its fault's number, counted from 1."""
    fault, role = divmod(code, 4)
    out = []
    for last in range(4):
        arcs = [(DELETE, DELETE_COST, last)]
        if fault in (0, 3):
            extra = TRUNCATED_COST if fault else 0
            if role == _DUE[last] or (role == SYSTEM and last == NONE):
                arcs.append((KEEP, extra, role))
            arcs.append((REROLE, REROLE_COST + extra, _DUE[last]))
        out.append(arcs)
    return out


_ARCS = [_arcs(code) for code in range(16)]


def costs_to_go(codes: list[int], end: list[float]) -> list[list[float]]:
    """For each place before a turn, and the one after all, the least cost from there on by the role kept
    last. ``end`` has the costs after the last turn."""
    out = [end]
    for code in reversed(codes):
        on = out[-1]
        none, system, user, assistant = (min(cost + on[role] for _, cost, role in arcs) for arcs in _ARCS[code])
        user, assistant = min(user, assistant + INSERT_COST), min(assistant, user + INSERT_COST)
        out.append([min(none, user + INSERT_COST), min(system, user + INSERT_COST), user, assistant])
    return out[::-1]


def _table() -> tuple[np.ndarray, np.ndarray]:
    """Costs and next roles by the turn's code, the role kept last and the edit."""
    cost, role = np.full((16, 4, 5), np.inf), np.zeros((16, 4, 5), np.int64)
    for code, last in np.ndindex(16, 4):
        for edit, price, kept in [*_ARCS[code][last], (INSERT, INSERT_COST, _DUE[last])]:
            cost[code, last, edit], role[code, last, edit] = price, kept
    return cost, role


_COST, _ROLE = _table()


def least_audits(blocks: list[list[int]], ends: list[list[float]]) -> tuple[list[list[bytes]], np.ndarray]:
    """For each block of turns, and each role kept before it, the least of the cheapest audits and the role
    that it keeps last."""
    sizes = np.array([len(codes) + 1 for codes in blocks])
    first = np.append(0, np.cumsum(sizes))[:-1]
    to_go = np.array([row for codes, end in zip(blocks, ends) for row in costs_to_go(codes, end)]).ravel()
    code = np.array([c for codes in blocks for c in (*codes, 0)])
    # Node 4 * place + role. After a block's last turn nothing follows: such nodes lead to themselves.
    node = np.arange(4 * len(code))
    closed = np.zeros(len(code), bool)
    closed[first + sizes - 1] = True
    closed = closed.repeat(4)
    rank, pointer = np.zeros(len(node), np.int64), node.copy()
    for edit in (REROLE, KEEP, INSERT, DELETE):
        cost, role = (table[code, :, edit].ravel() for table in (_COST, _ROLE))
        to = np.minimum(node // 4 + (edit != INSERT), len(code) - 1) * 4 + role
        best = ~closed & np.isfinite(to_go) & (cost + to_go[to] == to_go)
        rank[best], pointer[best] = edit, to[best]
    start = (4 * first[:, None] + np.arange(4)).ravel()
    halves = []
    while not closed[pointer[start]].all():
        _, of, ranked = np.unique(rank * (rank.max() + 1) + rank[pointer], return_index=True, return_inverse=True)
        halves.append((rank[of], rank[pointer[of]]))
        rank, pointer = ranked, pointer[pointer]
    # Rank 0 always means that no initials are left.
    spelled, owner = rank[start], np.arange(len(start))
    for left, right in reversed(halves):
        spelled, owner = np.stack([left[spelled], right[spelled]], 1).ravel(), owner.repeat(2)
        spelled, owner = spelled[spelled > 0], owner[spelled > 0]
    letters = _LETTERS[spelled[spelled > 0]].tobytes()
    ends_at = np.cumsum(np.bincount(owner[spelled > 0], minlength=len(start))).tolist()
    audits = [letters[a:b] for a, b in zip([0, *ends_at], ends_at)]
    return [audits[i : i + 4] for i in range(0, len(audits), 4)], (pointer[start] % 4).reshape(-1, 4)


# --- on tables ----------------------------------------------------------------------


def in_order(turns: DataFrame) -> DataFrame:
    """The turns with their ``place``: a number that rises within each conversation, by turn (NULL first),
    role and text. A conversation of many turns is sorted in many tasks."""
    text, role = (F.coalesce(c, F.lit("")).alias(c) for c in ("text", "role"))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    spread = turns.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role", F.substring("text", 1, 64))
    placed = spread.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return written(placed.withColumn("place", F.monotonically_increasing_id()), "turns")


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role`` and the first ``fault`` of each turn, numbered as in ``FAULTS`` from 1
    on, or 0. ``turns`` come from ``in_order``."""
    trimmed = F.rtrim("text", F.lit(_WHITE))
    seen = ["conv_id", "role", "digest"]
    turns = turns.select("conv_id", "place", "role", F.sha2("text", 256).alias("digest"), (trimmed == "").alias("blank"), (~F.right(trimmed, F.lit(1)).isin(*".!?")).alias("cut"))
    firsts = turns.where("not blank").groupBy(*seen).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = turns.join(written(firsts, "first_turns"), seen, "left")
    fault = F.when(F.col("blank"), 1).when(F.col("place") > F.col("first"), 2).when(F.col("cut"), 3).otherwise(0)
    return joined.select("conv_id", "place", "role", fault.alias("fault"))


_BLOCK = ["conv_id", "block"]


def _along(step: Callable[[object, list], tuple[object, object]], name: str, kind: pa.DataType):
    """Goes through the blocks of each conversation one after the other. ``step`` takes what the block
    before handed on, None at first, and this block's numbers. It returns the block's result and what
    goes to the next one."""

    def gone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, handed = None, None
        for batch in batches:
            results = []
            for conv_id, numbers in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if conv_id != current:
                    current, handed = conv_id, None
                result, handed = step(handed, numbers)
                results.append(result)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(results, kind)], names=[*_BLOCK, name])

    return gone


def _through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each block costs from any role kept before it to any kept last in it."""
    ends = [[0 if i == j else math.inf for i in range(4)] for j in range(4)]
    for batch in batches:
        costs = []
        for codes in batch.column(2).to_pylist():
            to = [costs_to_go(codes, end)[0] for end in ends]
            costs.append([to[j][i] for i in range(4) for j in range(4)])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.float64()))], names=[*_BLOCK, "costs"])


def _end_costs(after: list[float] | None, costs: list[float]) -> tuple[list[float], list[float]]:
    end = _ENDING if after is None else after
    return end, [min(costs[4 * i + j] + end[j] for j in range(4)) for i in range(4)]


def _entered(before: int | None, exits: list[int]) -> tuple[int, int]:
    entry = NONE if before is None else before
    return entry, exits[entry]


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column(3)
        for low, high in slices(codes.offsets.to_numpy().astype(np.int64), 1 << BLOCK_BITS):
            part = batch.slice(low, high - low)
            audits, exits = least_audits(part.column(3).to_pylist(), part.column(4).to_pylist())
            columns = [*(part.column(i) for i in range(4)), pa.array(audits, pa.list_(pa.string())), pa.array(exits.tolist(), pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*_BLOCK, "first", "codes", "audits", "exits"])


_EDITS = "place long, fault int, edit string, new_role string, before array<string>, after array<string>"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The audits' edits, a row for each turn with the roles of turns inserted around it. A turn that keeps
    its role has no ``new_role``."""
    types = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string())]
    names = [c.split()[0] for c in _EDITS.split(", ")]
    for batch in batches:
        for low, high in slices(batch.column(1).offsets.to_numpy().astype(np.int64), 1 << BLOCK_BITS):
            rows = []
            for place, codes, audit, last, is_last in zip(*(c.slice(low, high - low).to_pylist() for c in batch.columns)):
                turn, before = 0, []
                for letter in audit:
                    role = None
                    if letter in "IR":
                        last = _DUE[last]
                        role = _NAMES[last]
                    if letter == "I":
                        before.append(role)
                        continue
                    if letter == "K":
                        last = codes[turn] % 4
                    rows.append([place + turn, codes[turn] // 4, letter, role, before, []])
                    turn, before = turn + 1, []
                if is_last:
                    rows[-1][5] = ["user", "assistant"][2 - _MISSING[last] :]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that put right every conversation in ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``), one row for each edit.

    ``step`` gives their order within a conversation. ``edit`` is D, I, K or R, for a turn that is deleted,
    inserted, kept or given another role, and ``cost`` its price. Without the deleted ones, ``role`` and
    ``text`` are the repaired conversation. ``turn``, ``old_role`` and ``fault`` (one of ``FAULTS``) belong to the
    original turn and are NULL for inserted ones.

    Turns follow by ``turn``, NULL first, then by role and text. A role counts by its first letter: s, u
    or a. NULL roles and texts are empty, rows without ``conv_id`` belong to no conversation and are left
    out, and other columns are ignored.
    """
    turns = in_order(turns)
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NONE)
    coded = with_faults(turns).select("conv_id", "place", F.shiftright("place", BLOCK_BITS).alias("block"), (role + 4 * F.col("fault")).alias("code"))
    # A conversation's turns lie side by side, so the first place and the codes in order say it all.
    codes = F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda t: t.code)
    blocks = written(coded.groupBy(*_BLOCK).agg(F.min("place").alias("first"), codes.alias("codes")), "turn_blocks")

    def along(df: DataFrame, order: Column, step: Callable, result: str, kind: pa.DataType, sql: str) -> DataFrame:
        ordered = df.repartition("conv_id").sortWithinPartitions("conv_id", order)
        return ordered.mapInArrow(_along(step, result, kind), f"conv_id long, block long, {result} {sql}")

    through = blocks.select(*_BLOCK, "codes").mapInArrow(_through, "conv_id long, block long, costs array<double>")
    end = along(through, F.col("block").desc(), _end_costs, "end", pa.list_(pa.float64()), "array<double>")
    audited = blocks.join(end, _BLOCK).select(*_BLOCK, "first", "codes", "end")
    audited = written(audited.mapInArrow(_audited, "conv_id long, block long, first long, codes array<int>, audits array<string>, exits array<int>"), "audits")
    entry = along(audited.select(*_BLOCK, "exits"), F.col("block").asc(), _entered, "entry", pa.int32(), "int")
    final = audited.groupBy("conv_id").agg(F.max("block").alias("final"))
    chosen = audited.join(entry, _BLOCK).join(final, "conv_id").select("first", "codes", F.get("audits", "entry").alias("audit"), "entry", (F.col("block") == F.col("final")).alias("is_last"))
    edits = chosen.mapInArrow(_edited, _EDITS)

    truncated = F.when(F.col("fault") == 3, TRUNCATED_COST).otherwise(0)
    cost = F.when(F.col("edit") == "D", DELETE_COST).when(F.col("edit") == "R", REROLE_COST + truncated).otherwise(truncated)
    fault = F.get(F.array(*map(F.lit, FAULTS)), F.col("fault") - 1)

    def step(turn, edit, price, new, text, old, found) -> Column:
        return F.struct(turn.alias("turn"), edit.alias("edit"), price.alias("cost"), new.alias("role"), text.alias("text"), old.alias("old_role"), found.alias("fault"))

    def inserted(new: Column) -> Column:
        return step(F.lit(None).cast("long"), F.lit("I"), F.lit(INSERT_COST), new, F.lit(""), F.lit(None).cast("string"), F.lit(None).cast("string"))

    own = step(F.col("turn").cast("long"), F.col("edit"), cost, F.coalesce("new_role", "role"), F.col("text"), F.col("role"), fault)
    steps = F.concat(F.transform("before", inserted), F.array(own), F.transform("after", inserted))
    # No more than two turns are ever inserted in one place.
    return turns.join(edits, "place").select("conv_id", "place", F.posexplode(steps).alias("i", "s")).select("conv_id", (F.col("place") * 8 + F.col("i")).alias("step"), "s.*")


class _Report:
    """What the edits of one conversation come to, taken one after the other."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(FAULTS, 0), 0, 0
        self.turn, self.gaps, self.role = None, 0, None
        self.audit, self.repaired, self.between = [], hashlib.sha256(), ""

    def add(self, turn: int | None, edit: str, cost: int, role: str, text: str, old_role: str | None, fault: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "D":
            self.repaired.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if turn is not None:
            if self.turn is not None:
                self.gaps += max(0, turn - self.turn - 1)
            self.turn = turn
        if self.role is not None:
            self.illegal += self.role + old_role[:1] not in ("su", "ua", "au")
        self.role = old_role[:1]

    def row(self) -> tuple:
        return self.conv_id, self.gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.repaired.hexdigest()


_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = [c.split()[0] for c in _REPORT.split(", ")], [*[pa.int64()] * 7, pa.string(), pa.string()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    report: _Report | None = None
    for batch in batches:
        rows = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if report is None or report.conv_id != conv_id:
                if report:
                    rows.append(report.row())
                report = _Report(conv_id)
            report.add(*edit)
        yield packed(rows)
    if report:
        yield packed([report.row()])


def report_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation, what ``repair_conversations`` found and did.

    ``gaps`` are turn numbers missing between the least and the greatest; ``blank``, ``duplicate`` and
    ``truncated`` count faulty turns, and ``illegal`` neighbours in the original order whose roles can't
    follow each other. ``cost`` and ``audit`` are the edits' total price and initials. ``repaired_sha256`` is the
    hash of the repaired turns as ``role:text``, with line breaks between them.
    """
    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.select("conv_id", "turn", "edit", "cost", "role", "text", "old_role", "fault").mapInArrow(_reported, _REPORT)
