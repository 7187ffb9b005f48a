"""Repair the turns of conversations with the cheapest edits.

A well-formed conversation is an optional system turn and then user and
assistant turns in pairs, or nothing at all.  The grammar of repairs is in
Chomsky normal form: its symbols name the role before a span of turns and the
last role of it, and a rule joins the symbols of two neighbouring spans.  The
cell of a span holds the cheapest edits for each symbol, first for single
turns with insertions around them, then for spans of twice the length, and so
on to the whole conversation.  As symbols state the roles at both ends, one
split of each span finds every derivation, so long conversations cost little
more than their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Role initials that may follow each other; "" is the beginning of a conversation.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# Costs of the edits.  A truncated turn that stays costs something as well.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

BLANK, DUPLICATE, CUT_OFF, SOUND = "blank", "duplicate", "truncated", "sound"
WHITE = " \t\n\v\f\r"

Cell = dict[tuple[str, str], tuple[int, str]]
"""Cheapest (cost, edits) for each (role before, last role); equal costs go to the first edits in ASCII order."""


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Equally cheap edits of one span are never the beginning of each other, so
    the first ones of both parts are also the first ones of the whole.
    """
    out: Cell = {}
    for (before, middle), (cost, edits) in left.items():
        for (start, last), (more, rest) in right.items():
            if start == middle:
                best = (cost + more, edits + rest)
                if (before, last) not in out or best < out[before, last]:
                    out[before, last] = best
    return out


def inserted() -> Cell:
    """The cheapest insertions that lead from any role to any other, or none."""
    cell: Cell = {(role, role): (0, "") for role in FOLLOWING}
    step = cell | {(a, b): (INSERT, "I") for a in FOLLOWING for b in FOLLOWING[a] if b in ROLES}
    while (longer := joined(cell, step)) != cell:
        cell = longer
    return cell


INSERTED = inserted()


@lru_cache(maxsize=1000)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn: deleted, kept or given another role, with insertions on either side."""
    cell: Cell = {(role, role): (DELETE, "D") for role in FOLLOWING}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT_OFF else 0
        for before, allowed in FOLLOWING.items():
            for role in allowed:
                if role == initial:
                    cell[before, role] = (KEEP + extra, "K")
                elif role in ROLES:
                    cell[before, role] = (REROLE + extra, "R")
    return joined(joined(INSERTED, cell), INSERTED)


@lru_cache(maxsize=20_000)
def cheapest_edits(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits (K, R, D or I each) that make turns of these (initial, fault) well-formed."""
    cells = [turn_cell(*turn) for turn in turns] or [INSERTED]
    while len(cells) > 1:
        pairs = [joined(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs):]
    return min(cells[0]["", last] for last in ENDS if ("", last) in cells[0])


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, said before, or cut off before its end."""
    seen, out = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE)
        out.append(BLANK if not text else DUPLICATE if turn in seen else CUT_OFF if text[-1] not in ".!?" else SOUND)
        seen.add(turn)
    return out


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    out, last, rest = [], "", iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        last = role[0] if edit == "K" else next(r for r in FOLLOWING[last] if r in ROLES)
        out.append((role if edit == "K" else ROLES[last], text))
    return out


def repair(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, its rows in order."""
    turns = [(row["role"] or "", row["text"] or "") for row in rows]
    numbers = {row["turn"] for row in rows} - {None}
    marks = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, edits = cheapest_edits(tuple(zip(initials, marks)))
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: marks.count(fault) for fault in (BLANK, DUPLICATE, CUT_OFF)},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": edits,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, edits)],
    }


_COUNTS = ("gaps", BLANK, DUPLICATE, CUT_OFF, "illegal", "cost")
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows = batch.slice(at, 1000)
            found = [repair(turns) for turns in rows.column(1).to_pylist()]
            columns = [pa.array([f[name] for f in found], pa.int64()) for name in _COUNTS]
            columns += [pa.array([f["audit"] for f in found], pa.string()), pa.array([f["repaired"] for f in found], _TURNS)]
            yield pa.record_batch([rows.column(0), *columns], names=["conv_id", *_COUNTS, "audit", "repaired"])


def repair_conversations(turns: DataFrame, present: Column | None = None) -> DataFrame:
    """One row per ``conv_id``: its gaps, faults, cheapest edits and repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; rows are taken by turn (nulls
    first), then role and text.  Rows where ``present`` doesn't hold only show
    that the conversation exists; without others it is empty and costs nothing.
    A null role or text is empty; a role other than system, user and assistant
    has to be replaced or deleted; repeated rows are duplicates.  Other columns
    are not read.
    """
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.col("role").alias("role"), F.col("text").alias("text"))
    kept = row if present is None else F.when(present, row)
    rows = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(kept)).alias("turns"))
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    return rows.mapInArrow(
        _repaired, f"conv_id long, {counts}, audit string, repaired array<struct<role: string, text: string>>"
    )


def conversation_repairs(turns: DataFrame, present: Column | None = None) -> DataFrame:
    """Faults and cheapest edits of every conversation, with a digest of its repaired turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, present).select(
        "conv_id", *_COUNTS, "audit", F.sha2(lines.cast("binary"), 256).alias("repaired_sha256")
    )
