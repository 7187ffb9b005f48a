"""Amount distributions and counterparty concentration: exact outlier limits,
approximate quantiles, approximate distinct counts and heavy counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.dates import month_label
from caudal.operators.quantiles import exact_quantiles
from caudal.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters

OUTLIER_FENCE = 3.0


def unusual_amounts(ledger: DataFrame, fence: float = OUTLIER_FENCE) -> DataFrame:
    """Movements whose amount lies beyond q1 - fence*IQR or q3 + fence*IQR of its product and currency.

    Quartiles are exact (linear interpolation at p * (n - 1)), computed by
    distributed radix selection; the per-group limits are a small table
    joined back to the movements.
    """
    groups = ["producto_id", "moneda"]
    rows = ledger.where(F.col("monto").isNotNull() & F.col("producto_id").isNotNull() & F.col("moneda").isNotNull())
    quartiles = exact_quantiles(rows, groups, "monto", [0.25, 0.75])
    iqr = F.col("q75") - F.col("q25")
    limits = quartiles.select(
        *groups,
        (F.col("q25") - F.lit(fence) * iqr).alias("limite_inferior"),
        (F.col("q75") + F.lit(fence) * iqr).alias("limite_superior"),
    )
    joined = rows.join(limits, groups)
    amount = F.col("monto").cast("double")
    return joined.where((amount < F.col("limite_inferior")) | (amount > F.col("limite_superior"))).select(
        "id_movimiento", "producto_id", "moneda", "monto", "limite_inferior", "limite_superior"
    )


UNUSUAL_AMOUNTS_SQL = """
WITH r AS (SELECT * FROM movimientos WHERE monto IS NOT NULL AND producto_id IS NOT NULL AND moneda IS NOT NULL),
q AS (SELECT producto_id, moneda, quantile_cont(CAST(monto AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(monto AS DOUBLE), 0.75) AS q3
      FROM r GROUP BY 1, 2)
SELECT r.id_movimiento, r.producto_id, r.moneda, r.monto, q1 - 3 * (q3 - q1) AS limite_inferior, q3 + 3 * (q3 - q1) AS limite_superior
FROM r JOIN q USING (producto_id, moneda)
WHERE CAST(r.monto AS DOUBLE) < q1 - 3 * (q3 - q1) OR CAST(r.monto AS DOUBLE) > q3 + 3 * (q3 - q1)
"""


def approx_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per product and currency."""
    rows = ledger.where(F.col("producto_id").isNotNull() & F.col("moneda").isNotNull() & F.col("monto").isNotNull())
    return approx_quantiles(rows, ["producto_id", "moneda"], "monto", [0.5, 0.9, 0.99])


def approx_distinct_counterparties(ledger: DataFrame) -> DataFrame:
    """Exact operations and approximate distinct counterparties per month and currency."""
    rows = ledger.where(F.col("fecha").isNotNull() & F.col("moneda").isNotNull()).withColumn(
        "mes", month_label(F.col("fecha"))
    )
    return approx_distinct(rows, ["mes", "moneda"], "contraparte").select(
        "mes", "moneda", F.col("n_filas").alias("n_operaciones"), F.col("n_distintos").alias("n_contrapartes")
    )


def approx_heavy_counterparties(ledger: DataFrame, min_share: float = 0.015, k: int = 1000) -> DataFrame:
    """Counterparties holding at least ``min_share`` of all movements, by Misra-Gries estimates.

    With k counters the estimates under-count by at most N / (k + 1), so a
    counterparty with 2% of rows is listed and one under 1% is not when
    ``min_share`` lies between those bounds with that margin.
    """
    total = ledger.agg(F.count(F.lit(1)).alias("_total"))
    candidates = heavy_hitters(ledger, "contraparte", k)
    joined = candidates.crossJoin(F.broadcast(total))
    return joined.where(F.col("n") >= F.lit(min_share) * F.col("_total")).select(
        "contraparte", F.col("n").alias("n_estimado"), (F.col("n") / F.col("_total")).alias("participacion")
    )
