"""Repairs the structure of conversations with the fewest edits.

A sound conversation has an optional system turn, then user and assistant turns in pairs, or no turn at all. Each turn is
kept (cost 0), given the role that its place needs (2) or deleted (3), and empty turns may be inserted (2). Blank and
repeated turns have to go; a turn that breaks off costs 1 when it stays.

The edits are found by iterative deepening: a depth-first search in alphabetic order of the edits' initials, cut off
where cost so far and least cost to come exceed a bound, which rises until a path gets through. The first one is then the
cheapest, and the first in alphabetic order among the cheapest. States that failed under a bound are not searched again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACES = " \t\n\x0b\x0c\r"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", ""

#: What a conversation consists of so far: nothing, a system turn, an open question, or whole pairs.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
ROLES = {"u": "user", "a": "assistant"}
FOLLOWING = {"su", "ua", "au"}
#: Rows and characters of text handed to Spark at once.
OUTPUT_ROWS, OUTPUT_CHARS = 2_000, 8_000_000


def least_costs(turns: list[tuple[str, str]]) -> list[tuple[int, int, int]]:
    """Least cost of the rest from each turn on, with nothing, an open question or whole pairs before it.

    These are lower bounds: they let a conversation end after its system turn.
    """
    found = [(0, INSERT_COST, 0)]
    for role, fault in reversed(turns):
        _, after_asked, after_paired = found[-1]
        nothing, asked, paired = (cost + DELETE_COST for cost in found[-1])
        if fault in (SOUND, TRUNCATED):
            kept = TRUNCATED_COST * (fault == TRUNCATED)
            question, answer = (kept + RELABEL_COST * (role != wanted) for wanted in "ua")
            nothing = min(nothing, question + after_asked, kept + after_paired if role == "s" else nothing)
            paired = min(paired, question + after_asked)
            asked = min(asked, answer + after_paired)
        asked, paired = min(asked, INSERT_COST + paired), min(paired, INSERT_COST + asked)
        found.append((min(nothing, INSERT_COST + asked), asked, paired))
    return found[::-1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[str, int]:
    """Initials of the edits in order (delete, insert, keep, relabel) and their cost, for (role initial, fault) pairs."""
    least = [(nothing, paired, asked, paired) for nothing, asked, paired in least_costs(turns)]

    def edits(place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """The possible edits in alphabetic order, each with its cost and where it leads."""
        wanted, then = ("a", ANSWERED) if state == ASKED else ("u", ASKED)
        role, fault = turns[place] if place < len(turns) else ("", BLANK)
        if place < len(turns):
            yield "D", DELETE_COST, place + 1, state
        yield "I", INSERT_COST, place, then
        if fault in (SOUND, TRUNCATED):
            kept = TRUNCATED_COST * (fault == TRUNCATED)
            if role == wanted:
                yield "K", kept, place + 1, then
            elif role == "s" and state == NOTHING:
                yield "K", kept, place + 1, SYSTEM
            if role != wanted:
                yield "R", kept + RELABEL_COST, place + 1, then

    bound = least[0][NOTHING]
    while turns:
        failed: dict[tuple[int, int], int] = {}
        path, stack, raised = [], [(0, NOTHING, 0, edits(0, NOTHING))], None
        while stack:
            place, state, cost, untried = stack[-1]
            edit, step, to, then = next(untried, (None, 0, 0, 0))
            if edit is None:
                failed[place, state] = cost
                stack.pop()
                del path[-1:]
                continue
            total = cost + step
            if total + least[to][then] > bound:
                raised = min(raised or total + least[to][then], total + least[to][then])
            elif failed.get((to, then), total + 1) > total:
                path.append(edit)
                if to == len(turns) and then in (NOTHING, ANSWERED):
                    return "".join(path), total
                stack.append((to, then, total, edits(to, then)))
        bound = raised
    return "", 0


class Turn(NamedTuple):
    """A row in its conversation: first all rows without text, to find the edits, then all rows again with it."""

    conversation: object
    again: bool
    turn: int | None
    role: str
    digest: bytes
    ending: str
    text: str | None


class Report:
    """Counts of a conversation's faults, and its turns as (role initial, first fault)."""

    def __init__(self, rows: Iterator[Turn]):
        self.turns: list[tuple[str, str]] = []
        self.illegal = distinct = 0
        seen, first, last, before = set(), None, None, ""
        for row in rows:
            if row.turn is not None and row.turn != last:
                first, last, distinct = row.turn if first is None else first, row.turn, distinct + 1
            fault = row.ending if row.ending == BLANK or (row.role, row.digest) not in seen else DUPLICATE
            seen.add((row.role, row.digest))
            self.illegal += bool(self.turns) and before + row.role[:1] not in FOLLOWING
            before = row.role[:1]
            self.turns.append((before, fault))
        self.gaps = last - first + 1 - distinct if distinct else 0
        self.edits, self.cost = cheapest_edits(self.turns)

    def counts(self) -> tuple[int, ...]:
        faults = [fault for _, fault in self.turns]
        return self.gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), self.illegal, self.cost


def repaired(edits: str, rows: Iterator[Turn]) -> Iterator[tuple[str, int | None, str, str]]:
    """Edit, original turn number, role and text of each turn of the repaired conversation."""
    wanted = "u"
    for edit in edits:
        row = next(rows) if edit != "I" else None
        if edit == "D":
            continue
        role = row.role if edit == "K" else ROLES[wanted]
        yield edit, row and row.turn, role, row.text if row else ""
        wanted = "a" if role[:1] == "u" else "u"


def _sorted_twice(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation's rows in order without text, then again with text, in the fields of Turn."""
    text, space = F.coalesce(F.col(text_col).cast("string"), F.lit(" ")), F.lit(SPACES)
    shown = F.rtrim(text, space)
    ending = F.when(shown == "", BLANK).when(F.right(shown, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    turns = rows.select(
        F.col(id_col).alias("conversation"),
        F.explode(F.array(F.lit(False), F.lit(True))).alias("again"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit(" ")).alias("role"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        ending.alias("ending"),
        text.alias("text"),
    ).withColumn("text", F.when(F.col("again"), F.col("text")))
    order = ["conversation", "again", F.col("turn").asc_nulls_first(), "role", "digest"]
    return turns.repartition("conversation").sortWithinPartitions(*order)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Report, Iterator[Turn]]]:
    """Each conversation's report, and its rows with text, which are read as they are used."""
    rows = (Turn(*row) for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for conversation, group in groupby(rows, key=lambda row: row.conversation):
        passes = groupby(group, key=lambda row: row.again)
        report = Report(next(passes)[1])
        yield conversation, report, next(passes)[1]


def _batches(rows: Iterator[tuple], schema: pa.Schema, chars: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; ``chars`` is the place of the text column."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[chars])
        if len(waiting) == OUTPUT_ROWS or size > OUTPUT_CHARS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema)
            waiting, size = [], 0
    if waiting:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema)


def repair_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of all repaired conversations: the id column, ``place`` from 0, ``edit``, ``turn``, ``role``, ``text``.

    ``edit`` is K for a turn kept as it is, R for one with a new role and I for an inserted one, which has no ``turn``.
    See ``report_conversations`` for odd rows. A conversation of which nothing is left has no rows.
    """
    turns = _sorted_twice(rows, id_col, turn_col, role_col, text_col)
    schema = T.StructType([turns.schema["conversation"]]).add("place", "long").add("edit", "string").add("turn", "long")
    schema = schema.add("role", "string").add("text", "string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            (conversation, place, *turn)
            for conversation, report, texts in _conversations(batches)
            for place, turn in enumerate(repaired(report.edits, texts))
        )
        return _batches(found, to_arrow_schema(schema), 5)

    return turns.mapInArrow(repair, schema).withColumnRenamed("conversation", id_col)


def report_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a digest of the repaired conversation.

    Columns: the id column, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbours whose roles can't follow each other), ``cost``, ``audit`` (initials of the edits
    in order) and ``repaired_sha256`` (of the lines ``role:text``).

    Rows count in order of turn, then role, then a digest of the text; rows without a turn come first. A null role or text
    counts as one space. Repeated rows are duplicates. Rows with a null id form one conversation. Other columns are left
    out, and an empty table gives no rows.

    Texts pass through one by one. A task keeps a few dozen bytes for each turn of the conversation it works on.
    """
    turns = _sorted_twice(rows, id_col, turn_col, role_col, text_col)
    schema = T.StructType([turns.schema["conversation"]])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, report, texts in _conversations(batches):
            digest = hashlib.sha256()
            for place, (_, _, role, text) in enumerate(repaired(report.edits, texts)):
                digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            yield conversation, *report.counts(), report.edits, digest.hexdigest()

    found = turns.mapInArrow(lambda batches: _batches(summed(batches), to_arrow_schema(schema), 7), schema)
    return found.withColumnRenamed("conversation", id_col)
