"""Exact quantiles of money columns by distributed radix selection.

A per-group ``percentile`` would gather each group's values (or its value
counts) in one task; a skewed group can hold a third of all rows.  Here
equal amounts are counted once, as non-negative integers (cents plus an
offset), and later steps read only these counts.  The value at a given rank is
found digit by digit, 13 bits at a time: each round adds up, per group, the rows sharing the prefix found so far by their next
digit (a partial aggregate, at most 8192 buckets per target), and keeps the
bucket that holds the rank.  Four rounds resolve any decimal(15,2) amount,
and no step holds more than one histogram of 8192 counts per target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_OFFSET = 10**15  # |amount| < 10**13, so cents + offset lies in [0, 2 * 10**15) < 2**51
_DIGIT_BITS = 13
_SHIFTS = (39, 26, 13, 0)


def _as_units(value: str):
    return (F.col(value) * 100).cast("long") + F.lit(_OFFSET)


def counted_amounts(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """How many rows of each group hold each amount, saved for several readers.  Null values are ignored."""
    units = rows.where(F.col(value).isNotNull()).groupBy(*groups, _as_units(value).alias("_u"))
    return units.agg(F.count(F.lit(1)).alias("_veces")).checkpoint()


def values_at_ranks(units: DataFrame, groups: list[str], targets: DataFrame) -> DataFrame:
    """Value at each target rank (0-based, ascending) of its group of ``counted_amounts``.

    ``targets`` has the group columns and ``rango``; the result adds
    ``valor`` (decimal(15,2)).
    """
    state = targets.select(*groups, "rango", F.lit(0).cast("long").alias("_prefijo"), F.col("rango").alias("_resto"))
    mask = (1 << _DIGIT_BITS) - 1
    for shift in _SHIFTS:
        state = state.checkpoint()
        wanted = state.select(*groups, "_prefijo").distinct()
        level = units.select(
            *groups, "_veces",
            F.shiftright("_u", shift + _DIGIT_BITS).alias("_prefijo"),
            F.shiftright("_u", shift).bitwiseAND(F.lit(mask)).alias("_digito"),
        )
        hist = level.join(wanted, [*groups, "_prefijo"], "left_semi").groupBy(*groups, "_prefijo", "_digito").agg(
            F.sum("_veces").alias("_n")
        )
        running = F.sum("_n").over(
            Window.partitionBy(*groups, "_prefijo").orderBy("_digito").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        hist = hist.withColumn("_hasta", running).withColumn("_desde", F.col("_hasta") - F.col("_n"))
        state = (
            state.join(hist, [*groups, "_prefijo"])
            .where((F.col("_desde") <= F.col("_resto")) & (F.col("_resto") < F.col("_hasta")))
            .select(
                *groups, "rango",
                (F.shiftleft("_prefijo", _DIGIT_BITS) + F.col("_digito")).alias("_prefijo"),
                (F.col("_resto") - F.col("_desde")).alias("_resto"),
            )
        )
    return state.select(*groups, "rango", ((F.col("_prefijo") - F.lit(_OFFSET)).cast("decimal(20,0)") / 100).cast("decimal(15,2)").alias("valor"))


def exact_quantiles(rows: DataFrame, groups: list[str], value: str, probs: list[float]) -> DataFrame:
    """Linearly interpolated quantiles per group: position p * (n - 1) counted from 0.

    Returns the group columns, ``n`` and one double column ``q<100p>`` per
    probability (for example ``q25``).
    """
    units = counted_amounts(rows, groups, value)
    counts = units.groupBy(*groups).agg(F.sum("_veces").alias("n"))
    positions = counts.select(
        *groups, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).withColumn("pos", F.col("p") * (F.col("n") - 1))
    positions = positions.withColumn("lo", F.floor("pos").cast("long")).withColumn("hi", F.ceil("pos").cast("long"))
    targets = positions.select(*groups, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("rango")).distinct()
    found = values_at_ranks(units, groups, targets)
    lo = found.select(*groups, F.col("rango").alias("lo"), F.col("valor").cast("double").alias("v_lo"))
    hi = found.select(*groups, F.col("rango").alias("hi"), F.col("valor").cast("double").alias("v_hi"))
    interpolated = positions.join(lo, [*groups, "lo"]).join(hi, [*groups, "hi"]).select(
        *groups, "n", "p",
        (F.col("v_lo") * (1 - (F.col("pos") - F.col("lo"))) + F.col("v_hi") * (F.col("pos") - F.col("lo"))).alias("q"),
    )
    return interpolated.groupBy(*groups, "n").pivot("p", [float(p) for p in probs]).agg(F.first("q")).select(
        *groups, "n", *[F.col(f"`{float(p)}`").alias(f"q{round(p * 100)}") for p in probs]
    )
