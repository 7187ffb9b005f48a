"""Operators over daily series: running totals, streaks, drawdowns, recoveries.

They run after the ledger has been aggregated to one row per date and
series key, so a series holds at most one row per calendar day and its size
is bounded by the calendar span, not by the number of movements.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.dates import day_number


def running_total(value: str, by: list[str], order: list[Column]) -> Column:
    """Cumulative sum of value per ``by`` in ``order``, up to and including the row."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def trailing_days_total(value: str, by: list[str], date: str, days: int) -> Column:
    """Sum of value over the ``days`` calendar days ending on the row's date, per ``by``."""
    w = Window.partitionBy(*by).orderBy(day_number(F.col(date))).rangeBetween(-(days - 1), 0)
    return F.sum(value).over(w)


def negative_streaks(daily: DataFrame, date: str, value: str, by: list[str] | None = None) -> DataFrame:
    """Maximal runs of consecutive series dates whose value is below zero.

    Dates are consecutive when no other date of the series lies between
    them (calendar gaps do not break a run).  Returns ``by`` columns plus
    inicio, fin, n_dias and flujo_total.
    """
    by = by or []
    order = [F.col(date)]
    negative = F.coalesce(F.col(value) < 0, F.lit(False))
    w_all = Window.partitionBy(*by).orderBy(*order)
    w_sign = Window.partitionBy(*by, "_negativo").orderBy(*order)
    runs = (
        daily.withColumn("_negativo", negative)
        .withColumn("_isla", F.row_number().over(w_all) - F.row_number().over(w_sign))
        .where("_negativo")
    )
    return runs.groupBy(*by, "_isla").agg(
        F.min(date).alias("inicio"),
        F.max(date).alias("fin"),
        F.count(F.lit(1)).alias("n_dias"),
        F.sum(value).alias("flujo_total"),
    ).drop("_isla")


def drawdown_summary(series: DataFrame, by: list[str], date: str, balance: str) -> DataFrame:
    """Lowest balance, implied funding need and deepest fall from a previous peak.

    The peak on a date is the largest of 0 and every balance up to it.
    Dates reaching the minimum or the deepest fall are the earliest such.
    """
    w = Window.partitionBy(*by).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.greatest(F.lit(0).cast(series.schema[balance].dataType), F.max(balance).over(w))
    with_fall = series.withColumn("_caida", peak - F.col(balance))
    return with_fall.groupBy(*by).agg(
        F.min(balance).alias("saldo_minimo"),
        F.min_by(date, F.when(F.col(balance).isNotNull(), F.struct(F.col(balance), F.col(date)))).alias("fecha_minimo"),
        F.max("_caida").alias("caida_maxima"),
        F.min_by(date, F.when(F.col(balance).isNotNull(), F.struct(-F.col("_caida"), F.col(date)))).alias("fecha_caida"),
    )


def _first_reaching(levels: list[list], n: int, pos: int, target) -> int | None:
    """Smallest index >= pos whose value is >= target, using block maxima ``levels``."""
    while pos < n:
        k = len(levels) - 1
        while k >= 0 and (pos + (1 << k) > n or _reaches(levels[k][pos], target)):
            k -= 1
        if k < 0:
            return pos
        pos += 1 << k
    return None


def _reaches(value, target) -> bool:
    return value is not None and value >= target


def _block_max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return a if a >= b else b


def _recovery_dates(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each flagged date, the first later date whose balance reaches the level before it.

    ``levels[k][i]`` holds the largest balance of dates i .. i + 2**k - 1, so
    each search skips whole blocks that stay below the target: O(n log n)
    for a series of n dates.  Balances are compared as exact decimals.
    """
    pdf = pdf.sort_values("fecha").reset_index(drop=True)
    n = len(pdf)
    balance = [None if pd.isna(v) else v for v in pdf["saldo"].tolist()]
    levels = [balance]
    width = 1
    while width * 2 <= n:
        prev = levels[-1]
        levels.append([_block_max(prev[i], prev[i + width]) for i in range(len(prev) - width)])
        width *= 2
    dates = pdf["fecha"].tolist()
    rows = []
    for i in np.flatnonzero(pdf["alerta"].to_numpy(dtype=bool)):
        level = pdf["nivel"].iloc[i]
        found = _first_reaching(levels, n, int(i) + 1, level)
        rows.append((dates[i], level, dates[found] if found is not None else None))
    return pd.DataFrame(rows, columns=["fecha", "nivel_previo", "fecha_recuperacion"])


def recovery_days(series: DataFrame, by: list[str], schema_ddl: str) -> DataFrame:
    """Apply the recovery search per series (one series per ``by`` key).

    ``series`` has columns fecha, saldo (balance), nivel (level before the
    date) and alerta (flag).  Each group is one daily series, bounded by the
    calendar span.
    """
    return series.groupBy(*by).applyInPandas(_recovery_dates, schema=schema_ddl)
