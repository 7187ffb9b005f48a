"""Reports over the stored ledger ``movimientos``.

These read the ledger as stored: every row counts, repeated rows included,
and codes are compared exactly (case and spaces matter).  Net flow adds
'ingreso' amounts and subtracts every other row, null and unknown directions
included, so it need not equal inflow minus outflow.  Every plan aggregates
before any window, so windows run over daily series bounded by the calendar.

Each report has an equivalent SQL text (DuckDB dialect, tables as views under
their names) stating the same result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.dates import week_start
from caudal.functions.money import inflow_total, net_total, outflow_total, report_money, rounded_mean
from caudal.operators.catalog import with_product_name
from caudal.operators.series import running_total
from caudal.schema import ALERT_LABEL_SQL, PEN



def _tipo():
    return F.col("tipo_operacion")


def _monto():
    return F.col("monto")

# Signed amount and exact half-up mean in the equivalent SQL.
SQL_SIGNED = "CASE WHEN tipo_operacion = 'ingreso' THEN monto ELSE -monto END"
SQL_INFLOW = "CAST(SUM(CASE WHEN tipo_operacion = 'ingreso' THEN monto ELSE 0 END) AS DECIMAL(38,2))"
SQL_OUTFLOW = "CAST(SUM(CASE WHEN tipo_operacion = 'egreso' THEN monto ELSE 0 END) AS DECIMAL(38,2))"
SQL_NET = f"CAST(SUM({SQL_SIGNED}) AS DECIMAL(38,2))"


def sql_rounded_mean(total: str, count: str) -> str:
    """Exact total / count rounded half away from zero, in DuckDB SQL."""
    return (
        f"CASE WHEN ({count}) > 0 THEN CAST(CAST(sign({total}) * ((2 * CAST(abs({total}) * 100 AS HUGEINT) + ({count})) "
        f"// (2 * ({count}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END"
    )


def daily_net_flow(ledger: DataFrame) -> DataFrame:
    """Inflow, outflow and net flow per (fecha, moneda); null keys form groups."""
    return ledger.groupBy("fecha", "moneda").agg(
        report_money(inflow_total(_tipo(), _monto())).alias("total_ingresos"),
        report_money(outflow_total(_tipo(), _monto())).alias("total_egresos"),
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto"),
    )


DAILY_NET_FLOW_SQL = f"""
SELECT fecha, moneda, {SQL_INFLOW} AS total_ingresos, {SQL_OUTFLOW} AS total_egresos, {SQL_NET} AS flujo_neto
FROM movimientos GROUP BY fecha, moneda
"""


def liquidity_position(ledger: DataFrame) -> DataFrame:
    """Daily net flow with the running balance per currency (null dates last, null currency its own series)."""
    daily = daily_net_flow(ledger).select("fecha", "moneda", F.col("flujo_neto").alias("flujo_neto_dia"))
    balance = running_total("flujo_neto_dia", ["moneda"], [F.asc_nulls_last("fecha")])
    return daily.withColumn("saldo_acumulado", report_money(balance))


LIQUIDITY_POSITION_SQL = f"""
WITH d AS (SELECT fecha, moneda, {SQL_NET} AS flujo_neto_dia FROM movimientos GROUP BY fecha, moneda)
SELECT fecha, moneda, flujo_neto_dia,
       CAST(SUM(flujo_neto_dia) OVER (PARTITION BY moneda ORDER BY fecha NULLS LAST
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS saldo_acumulado
FROM d
"""


def product_analysis(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Operations, inflow, outflow and inflow ticket per product name and currency (catalogued ids only)."""
    joined = with_product_name(ledger, catalog, how="inner", one_name_per_id=False)
    agg = joined.groupBy("nombre_producto", "moneda").agg(
        F.count(F.lit(1)).alias("n_operaciones"),
        inflow_total(_tipo(), _monto()).alias("_ingresos"),
        report_money(outflow_total(_tipo(), _monto())).alias("total_egresos"),
    )
    return agg.select(
        "nombre_producto", "moneda", "n_operaciones",
        report_money(F.col("_ingresos")).alias("total_ingresos"),
        "total_egresos",
        rounded_mean(F.col("_ingresos"), F.col("n_operaciones")).alias("ticket_promedio_ingreso"),
    )


PRODUCT_ANALYSIS_SQL = f"""
WITH p AS (SELECT DISTINCT producto_id, nombre_producto FROM productos),
a AS (
  SELECT p.nombre_producto, m.moneda, COUNT(*) AS n_operaciones, {SQL_INFLOW} AS total_ingresos, {SQL_OUTFLOW} AS total_egresos
  FROM movimientos m JOIN p ON m.producto_id = p.producto_id
  GROUP BY p.nombre_producto, m.moneda)
SELECT nombre_producto, moneda, n_operaciones, total_ingresos, total_egresos,
       {sql_rounded_mean('total_ingresos', 'n_operaciones')} AS ticket_promedio_ingreso
FROM a
"""


def top_counterparties(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k counterparties with the largest gross volume, null counterparty included."""
    agg = ledger.groupBy("contraparte").agg(
        F.count(F.lit(1)).alias("n_operaciones"),
        F.sum(_monto()).alias("_volumen"),
        F.count(_monto()).alias("_n_montos"),
    )
    ranked = agg.orderBy(F.desc_nulls_last("_volumen"), F.asc_nulls_last("contraparte")).limit(k)
    return ranked.select(
        "contraparte", "n_operaciones",
        report_money(F.col("_volumen")).alias("volumen_total"),
        rounded_mean(F.col("_volumen"), F.col("_n_montos")).alias("monto_promedio"),
    )


TOP_COUNTERPARTIES_SQL = f"""
WITH a AS (SELECT contraparte, COUNT(*) AS n_operaciones, CAST(SUM(monto) AS DECIMAL(38,2)) AS volumen_total,
                  COUNT(monto) AS n_montos FROM movimientos GROUP BY contraparte)
SELECT contraparte, n_operaciones, volumen_total, {sql_rounded_mean('volumen_total', 'n_montos')} AS monto_promedio
FROM a ORDER BY volumen_total DESC NULLS LAST, contraparte ASC NULLS LAST LIMIT 5
"""


def weekly_product_flow(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Net flow per Monday-started week, product name and currency (catalogued ids only)."""
    joined = with_product_name(ledger, catalog, how="inner", one_name_per_id=False)
    return joined.groupBy(week_start(F.col("fecha")).alias("semana_inicio"), "nombre_producto", "moneda").agg(
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto_semana")
    )


WEEKLY_PRODUCT_FLOW_SQL = f"""
WITH p AS (SELECT DISTINCT producto_id, nombre_producto FROM productos)
SELECT CAST(date_trunc('week', m.fecha) AS DATE) AS semana_inicio, p.nombre_producto, m.moneda,
       {SQL_NET} AS flujo_neto_semana
FROM movimientos m JOIN p ON m.producto_id = p.producto_id
GROUP BY 1, 2, 3
"""


def negative_flow_days(ledger: DataFrame, currency: str = PEN) -> DataFrame:
    """Dates whose net flow in one currency is below zero, most negative first."""
    daily = ledger.where(F.col("moneda") == currency).groupBy("fecha").agg(
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto_pen")
    )
    return (
        daily.where(F.col("flujo_neto_pen") < 0)
        .withColumn("estado_liquidez", F.lit(ALERT_LABEL_SQL))
        .orderBy(F.asc("flujo_neto_pen"), F.asc_nulls_last("fecha"))
    )


NEGATIVE_FLOW_DAYS_SQL = f"""
SELECT fecha, {SQL_NET} AS flujo_neto_pen, '{ALERT_LABEL_SQL}' AS estado_liquidez
FROM movimientos WHERE moneda = 'PEN' GROUP BY fecha HAVING SUM({SQL_SIGNED}) < 0
ORDER BY flujo_neto_pen, fecha
"""
