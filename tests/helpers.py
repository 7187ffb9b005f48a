"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def as_rows(rows) -> list[tuple]:
    """Rows as sorted tuples of normalised values (order-insensitive comparison)."""
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)
