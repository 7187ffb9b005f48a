"""Fingerprints of whole texts from closed syncmers.

A run of ``SPAN`` characters is an anchor if the smallest hash among its inner
runs of ``INNER`` characters is that of its first or its last one.  This depends
on the run alone and not on what stands around it, so an edit only disturbs
the anchors it touches.  A fingerprint keeps the anchors with small
hashes and where they first stand, so it grows with the text; two fingerprints are compared by the anchors they
share at a consistent shift.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from caudal.llm.text_hashes import mixed

SPAN, INNER = 12, 5
ANCHORS = 64
"""Anchors kept of a text at least; more make the likeness more exact."""

LIMIT = 0x0FFFFFFF
"""Anchors with a hash up to this, one in 16, are all kept, so a shared passage shows in texts of any length."""

SLICE_CHARS = 60_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` code points."""
    total = np.zeros(max(0, len(points) - length + 1), dtype=np.uint64)
    for k in range(length):
        total = total * _FACTOR + points[k:k + len(total)]
    return mixed(total)


def closed_syncmers(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors among code points."""
    inner = _run_hashes(points, INNER)
    window = SPAN - INNER + 1
    if len(inner) < window:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    least, width = inner, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < window:
        least = np.minimum(least[:len(inner) - window + 1], least[window - width:])
    at = np.flatnonzero((inner[:len(least)] == least) | (inner[window - 1:] == least))
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(SPAN):
        total = total * _FACTOR + points[at + k]
    return at, mixed(total)


def _written(positions: np.ndarray, hashes: np.ndarray) -> str:
    # A repeated anchor counts where it first stands.
    hashes, first = np.unique(hashes >> np.uint64(32), return_index=True)
    kept = max(ANCHORS, int(np.searchsorted(hashes, np.uint64(LIMIT), side="right")))
    return " ".join(f"{h:08x}{p:x}" for h, p in zip(hashes[:kept].tolist(), positions[first[:kept]].tolist()))


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; a short one without anchors has its whole text as the only one."""
    out, some, size = [], [], 0
    for text in [*texts, None]:
        if some and (text is None or size + len(text) > SLICE_CHARS):
            points = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
            at, hashes = closed_syncmers(points)
            ends = np.cumsum([len(t) for t in some])
            for start, end in zip(np.append(0, ends[:-1]), ends):
                low, high = np.searchsorted(at, (start, max(start, end - SPAN + 1)))
                if high > low:
                    out.append(_written(at[low:high] - start, hashes[low:high]))
                else:
                    total = np.array([end - start], dtype=np.uint64)
                    for point in points[start:end]:
                        total = mixed(total * _FACTOR + point)
                    out.append(_written(np.zeros(1, dtype=np.int64), total) if end > start else "")
            some, size = [], 0
        if text is not None:
            some.append(text)
            size += len(text)
    return out


def _parsed(fingerprint: str) -> dict[str, int]:
    return {a[:8]: int(a[8:], 16) for a in fingerprint.split(" ")} if fingerprint else {}


def likeness(one: str, other: str) -> float:
    """Share of common anchors, 0 to 1: 1 for equal fingerprints, 0 for texts with nothing in common.

    Both sides are cut at the hash up to which each is complete.  Common anchors
    count if their shift is near the middle one, so scattered common phrases don't.
    """
    if one == other:
        return 1.0
    a, b = _parsed(one), _parsed(other)
    if not a or not b:
        return 0.0
    limit = min(max(*x, f"{LIMIT:08x}") if len(x) >= ANCHORS else "g" for x in (a, b))
    shifts = sorted(b[h] - a[h] for h in a if h in b and h <= limit)
    if not shifts:
        return 0.0
    middle, slack = shifts[len(shifts) // 2], 64 + max(*a.values(), *b.values()) // 10
    common = sum(abs(s - middle) <= slack for s in shifts)
    return 2 * common / (sum(h <= limit for h in a) + sum(h <= limit for h in b))


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns; null counts as the fingerprint of an empty text."""
    return pd.Series([likeness(a or "", b or "") for a, b in zip(one, other)], dtype="float64")


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each one to the new name.

    Equal texts have equal fingerprints.  A null text counts as empty, and an
    empty text has the empty fingerprint.  All other columns stay.
    """
    names = list(columns)
    kept = [f for f in rows.schema if f.name not in columns]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{n}` string" for n in columns.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for column in batch.columns[:len(names)]:
                texts: list[str] = []
                for at in range(0, len(column), 500):
                    texts += fingerprints([t or "" for t in column.slice(at, 500).to_pylist()])
                found.append(pa.array(texts, pa.string()))
            yield pa.record_batch([*batch.columns[len(names):], *found], names=[*(f.name for f in kept), *columns.values()])

    return rows.select(*(f"`{n}`" for n in names), *(f"`{f.name}`" for f in kept)).mapInArrow(run, schema)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint texts beside an edited version and a following text, and say how alike they are.

    Reads ``doc_id, text, edited, following``; null texts count as empty.
    ``near_edited`` and ``near_next`` are the likeness of the text to its
    edited version and to the following text.
    """
    whole = {name: F.coalesce(name, F.lit("")) for name in ("text", "edited", "following")}
    rows = versions.select(
        "doc_id", F.length(whole["text"]).cast("long").alias("n_chars"),
        F.sha2(whole["edited"].cast("binary"), 256).alias("edited_sha256"), *(c.alias(n) for n, c in whole.items()),
    )
    marked = with_fingerprints(rows, {"text": "fingerprint", "edited": "edited_fingerprint", "following": "next_fingerprint"})
    return marked.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness_of("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness_of("fingerprint", "next_fingerprint").alias("near_next"),
    )
