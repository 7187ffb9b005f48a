"""Dashboard datasets over the stored ledger: monthly net by currency, liquidity,
product distribution, KPI cards and critical days, and their refresh job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.functions.dates import month_label
from caudal.functions.money import inflow_total, net_total, outflow_total, report_money, signed_amount
from caudal.operators.catalog import with_product_name
from caudal.plans.stored_reports import SQL_INFLOW, SQL_NET, SQL_OUTFLOW, SQL_SIGNED, liquidity_position
from caudal.schema import PEN, USD
from caudal.sinks.datasets import write_dataset, written_rows



def _tipo():
    return F.col("tipo_operacion")


def _monto():
    return F.col("monto")


def _operations(count: Column | None) -> Column:
    """The number of movements in a group: its rows, unless each stands for several."""
    return F.count(F.lit(1)) if count is None else count.cast("bigint")


def monthly_net_by_currency(ledger: DataFrame, currencies: tuple[str, ...] = (PEN, USD)) -> DataFrame:
    """One row per month with the net flow of each currency side by side (null when absent).

    Conditional sums in one aggregate replace a pivot: a single partial and
    final aggregation, no second pass.
    """
    signed = signed_amount(_tipo(), _monto())
    measures = [
        report_money(F.sum(F.when(F.col("moneda") == code, signed))).alias(f"flujo_neto_{code.lower()}")
        for code in currencies
    ]
    return ledger.where(F.col("fecha").isNotNull()).groupBy(month_label(F.col("fecha")).alias("mes")).agg(*measures)


MONTHLY_NET_BY_CURRENCY_SQL = f"""
SELECT strftime(fecha, '%Y-%m') AS mes,
       CAST(SUM(CASE WHEN moneda = 'PEN' THEN {SQL_SIGNED} END) AS DECIMAL(38,2)) AS flujo_neto_pen,
       CAST(SUM(CASE WHEN moneda = 'USD' THEN {SQL_SIGNED} END) AS DECIMAL(38,2)) AS flujo_neto_usd
FROM movimientos WHERE fecha IS NOT NULL GROUP BY 1
"""


def product_distribution(ledger: DataFrame, catalog: DataFrame, operations: Column | None = None) -> DataFrame:
    """Inflow and gross volume per product name and currency, unknown products kept (null name)."""
    joined = with_product_name(ledger, catalog, how="left", one_name_per_id=False)
    agg = joined.groupBy("nombre_producto", "moneda").agg(
        _operations(operations).alias("n_operaciones"),
        report_money(inflow_total(_tipo(), _monto())).alias("total_ingresos"),
        report_money(F.sum(_monto())).alias("volumen_total"),
    )
    return agg.orderBy(F.desc_nulls_last("total_ingresos"), F.asc_nulls_last("nombre_producto"), F.asc_nulls_last("moneda"))


PRODUCT_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT DISTINCT producto_id, nombre_producto FROM productos)
SELECT p.nombre_producto, m.moneda, COUNT(*) AS n_operaciones, {SQL_INFLOW} AS total_ingresos,
       CAST(SUM(monto) AS DECIMAL(38,2)) AS volumen_total
FROM movimientos m LEFT JOIN p ON m.producto_id = p.producto_id
GROUP BY 1, 2 ORDER BY total_ingresos DESC NULLS LAST, 1 NULLS LAST, 2 NULLS LAST
"""


def kpi_totals(ledger: DataFrame, operations: Column | None = None) -> DataFrame:
    """Dashboard cards: operations, inflow, outflow and net flow per currency."""
    return ledger.groupBy("moneda").agg(
        _operations(operations).alias("n_operaciones"),
        report_money(inflow_total(_tipo(), _monto())).alias("total_ingresos"),
        report_money(outflow_total(_tipo(), _monto())).alias("total_egresos"),
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto"),
    )


KPI_TOTALS_SQL = f"""
SELECT moneda, COUNT(*) AS n_operaciones, {SQL_INFLOW} AS total_ingresos, {SQL_OUTFLOW} AS total_egresos,
       {SQL_NET} AS flujo_neto
FROM movimientos GROUP BY moneda
"""


def critical_days(ledger: DataFrame, currency: str = PEN, n: int = 31) -> DataFrame:
    """The n most negative net-flow days of a currency with the balance on each.

    The balance is computed over all days of the currency before the filter.
    """
    series = liquidity_position(ledger).where((F.col("moneda") == currency) & F.col("fecha").isNotNull())
    worst = series.where(F.col("flujo_neto_dia") < 0).orderBy("flujo_neto_dia", "fecha").limit(n)
    rank = F.row_number().over(Window.orderBy("flujo_neto_dia", "fecha")).cast("int")
    return worst.select(
        rank.alias("rango"), "fecha", F.col("flujo_neto_dia").alias("flujo_neto"), "saldo_acumulado"
    )


CRITICAL_DAYS_SQL = f"""
WITH d AS (SELECT fecha, {SQL_NET} AS flujo_neto FROM movimientos WHERE moneda = 'PEN' GROUP BY fecha),
b AS (SELECT fecha, flujo_neto, CAST(SUM(flujo_neto) OVER (ORDER BY fecha NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS saldo_acumulado FROM d)
SELECT CAST(row_number() OVER (ORDER BY flujo_neto, fecha) AS INTEGER) AS rango, fecha, flujo_neto, saldo_acumulado
FROM b WHERE fecha IS NOT NULL AND flujo_neto < 0 ORDER BY flujo_neto, fecha LIMIT 31
"""


def dashboard_datasets(ledger: DataFrame, catalog: DataFrame, operations: Column | None = None) -> dict[str, DataFrame]:
    """The five dashboard datasets by name.

    ``ledger`` may also hold sums of movements of one day, currency, product and
    direction; then ``operations`` counts the movements of a group.
    """
    return {
        "flujo_mensual": monthly_net_by_currency(ledger),
        "liquidez": liquidity_position(ledger),
        "productos": product_distribution(ledger, catalog, operations),
        "kpis": kpi_totals(ledger, operations),
        "dias_criticos": critical_days(ledger),
    }


def refresh_dashboard(spark: SparkSession, ledger: DataFrame, catalog: DataFrame, out_root: str) -> DataFrame:
    """Write the five dashboard datasets under out_root, replacing the previous refresh.

    The ledger is read once per dataset; each is a small aggregate, so the
    scan (columns pruned per dataset) dominates.  Returns (nombre, filas).
    """
    counts = []
    for name, df in dashboard_datasets(ledger, catalog).items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_dataset(df, path)
        counts.append((name, written_rows(spark, path)))
    return spark.createDataFrame(counts, "nombre string, filas bigint")
