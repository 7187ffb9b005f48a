"""Report sheets over the clean ledger built from landed movement lines.

All sheets read the clean ledger of ``operators.cleaning``: movements are
deduplicated, typed and normalised, and carry ``monto_neto`` (the signed
amount) and ``nombre_producto``.  Each sheet is one aggregate over it; the
running balance is a window over the daily aggregate, one row per date and
currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.dates import month_label
from caudal.functions.money import format_money, inflow_total, outflow_total, report_money, rounded_mean
from caudal.functions.text import NA_TOKENS
from caudal.operators.series import running_total
from caudal.schema import ALERT_LABEL_REPORT, LEDGER_COLUMNS, NO_ALERTS_NOTICE, PEN, USD



def _tipo():
    return F.col("tipo_operacion")


def _monto():
    return F.col("monto")


def _flow_measures():
    return [
        report_money(inflow_total(_tipo(), _monto())).alias("total_ingresos"),
        report_money(outflow_total(_tipo(), _monto())).alias("total_egresos"),
        report_money(F.sum("monto_neto")).alias("flujo_neto"),
    ]


def daily_totals(clean: DataFrame, *by: str) -> DataFrame:
    """Flows and counts per (fecha, moneda), from which every sheet about days and months follows.

    ``filas`` counts all movements, ``n_operaciones`` those with an id.  Further
    columns to group by can be named.
    """
    return clean.groupBy(*by, "fecha", "moneda").agg(
        *_flow_measures(), F.count("id_movimiento").alias("n_operaciones"), F.count(F.lit(1)).alias("filas")
    )


def daily_flow(clean: DataFrame) -> DataFrame:
    """Inflow, outflow, net flow and operation count per (fecha, moneda)."""
    return daily_totals(clean).drop("filas")


def daily_report(clean: DataFrame) -> DataFrame:
    """Daily flow with the running balance per currency (starts at zero, never resets)."""
    return daily_report_from_flow(daily_flow(clean))


def daily_report_from_flow(daily: DataFrame) -> DataFrame:
    """Add the running balance per currency to a daily flow table."""
    return daily.withColumn(
        "saldo_acumulado", report_money(running_total("flujo_neto", ["moneda"], [F.col("fecha")]))
    )


def product_summary(clean: DataFrame) -> DataFrame:
    """Operations, inflow, outflow and mean amount per product name and currency (named products only)."""
    agg = clean.where(F.col("nombre_producto").isNotNull()).groupBy("nombre_producto", "moneda").agg(
        F.count("id_movimiento").alias("n_operaciones"),
        *_flow_measures()[:2],
        F.sum(_monto()).alias("_suma"),
        F.count(_monto()).alias("_n"),
    )
    return agg.select(
        "nombre_producto", "moneda", "n_operaciones", "total_ingresos", "total_egresos",
        rounded_mean(F.col("_suma"), F.col("_n")).alias("monto_promedio"),
    )


def counterparty_ranking(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k counterparties with the largest gross volume, ties by name."""
    agg = clean.where(F.col("contraparte").isNotNull()).groupBy("contraparte").agg(
        F.count("id_movimiento").alias("n_operaciones"),
        F.sum(_monto()).alias("_volumen"),
        F.count(_monto()).alias("_n"),
    )
    top = agg.orderBy(F.desc_nulls_last("_volumen"), F.asc("contraparte")).limit(k)
    return top.select(
        "contraparte", "n_operaciones",
        report_money(F.col("_volumen")).alias("volumen_total"),
        rounded_mean(F.col("_volumen"), F.col("_n")).alias("monto_promedio"),
    )


def liquidity_alerts(clean: DataFrame, currency: str = PEN) -> DataFrame:
    """Days of negative net flow in one currency, with the balance built over all its days."""
    return alerts_from_report(daily_report(clean), currency)


def alerts_from_report(report: DataFrame, currency: str = PEN) -> DataFrame:
    """Negative-flow days of one currency from a daily report, most negative first."""
    return (
        report.where((F.col("moneda") == currency) & (F.col("flujo_neto") < 0))
        .select("fecha", "flujo_neto", "saldo_acumulado", F.lit(ALERT_LABEL_REPORT).alias("estado"))
        .orderBy("flujo_neto", "fecha")
    )


def alerts_or_notice(alerts: DataFrame) -> DataFrame:
    """The alert rows with a null mensaje, or one notice row when there is none.

    One row is joined to all alerts, of which there is at most one a day.
    Without any, it stays alone and becomes the notice.
    """
    one = alerts.sparkSession.range(1).select()
    rows = one.join(F.broadcast(alerts), F.lit(True), "left")
    notice = F.when(F.col("estado").isNull(), F.lit(NO_ALERTS_NOTICE)).alias("mensaje")
    return rows.select(*alerts.columns, notice).orderBy("flujo_neto", "fecha")


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Inflow, outflow and net flow per calendar month and currency."""
    return monthly_from_daily(daily_totals(clean))


def monthly_from_daily(daily: DataFrame) -> DataFrame:
    """The monthly summary from the daily totals."""
    return daily.groupBy(month_label(F.col("fecha")).alias("mes"), "moneda").agg(
        *[report_money(F.sum(name)).alias(name) for name in ("total_ingresos", "total_egresos", "flujo_neto")]
    )


def ledger_detail(clean: DataFrame) -> DataFrame:
    """The eight landed data columns, cleaned, and nombre_producto; no helper columns."""
    return clean.select(*LEDGER_COLUMNS, "nombre_producto")


def fill_descriptions(clean: DataFrame) -> DataFrame:
    """The standard '<product> - <counterparty>' for movements without a description."""
    return clean.where(F.col("descripcion").isNull()).select(
        "id_movimiento",
        F.concat(F.col("nombre_producto"), F.lit(" - "), F.col("contraparte")).alias("descripcion"),
    )


def slice_ledger(clean: DataFrame, currencies=None, products=None, start=None, end=None) -> DataFrame:
    """Dashboard filter applied before any report (a later balance restarts inside the slice)."""
    cond = F.lit(True)
    if currencies is not None:
        cond = cond & F.col("moneda").isin(list(currencies))
    if products is not None:
        cond = cond & F.col("producto_id").isin(list(products))
    if start is not None:
        cond = cond & (F.col("fecha") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("fecha") <= F.lit(end).cast("date"))
    return clean.where(cond)


def executive_summary(clean: DataFrame) -> DataFrame:
    """One row: period, operation count, operating days, per-currency totals and alert days."""
    return summary_from_daily(daily_totals(clean))


def summary_from_daily(daily: DataFrame, currencies: tuple[str, str] = (PEN, USD)) -> DataFrame:
    """The executive summary from the daily totals.

    Without any movement counts and totals are 0 and dates null.
    """
    zero = F.lit(0).cast("decimal(38,2)")

    def currency_total(code: str, column: str):
        return report_money(F.coalesce(F.sum(F.when(F.col("moneda") == code, F.col(column))), zero))

    alert_days = F.count(F.when((F.col("moneda") == currencies[0]) & (F.col("flujo_neto") < 0), 1))
    # A date with a negative flow in the first currency is one alert: (fecha, moneda) is unique.
    return daily.agg(
        F.min("fecha").alias("fecha_inicio"),
        F.max("fecha").alias("fecha_fin"),
        F.coalesce(F.sum("filas"), F.lit(0)).cast("bigint").alias("total_operaciones"),
        F.count_distinct("fecha").alias("dias_operativos"),
        *[
            currency_total(code, column).alias(f"{code.lower()}_{suffix}")
            for code in currencies
            for column, suffix in (("total_ingresos", "ingresos"), ("total_egresos", "egresos"), ("flujo_neto", "flujo_neto"))
        ],
        alert_days.alias("alertas"),
    )


SUMMARY_LABELS = (
    "periodo", "total_operaciones", "dias_operativos", "pen_ingresos", "pen_egresos", "pen_flujo_neto",
    "usd_ingresos", "usd_egresos", "usd_flujo_neto", "alertas",
)


def executive_summary_text(summary: DataFrame) -> DataFrame:
    """The summary as ten display lines (orden, etiqueta, valor) with console money formatting."""
    values = {
        "periodo": F.concat(F.date_format("fecha_inicio", "yyyy-MM-dd"), F.lit(" → "), F.date_format("fecha_fin", "yyyy-MM-dd")),
        "total_operaciones": F.format_number(F.col("total_operaciones"), 0),
        "dias_operativos": F.col("dias_operativos").cast("string"),
        "alertas": F.col("alertas").cast("string"),
    }
    for label in SUMMARY_LABELS[3:9]:
        symbol = "S/ " if label.startswith("pen") else "$  "
        values[label] = format_money(F.col(label), symbol)
    lines = F.array(*[
        F.struct(F.lit(i + 1).alias("orden"), F.lit(label).alias("etiqueta"), values[label].alias("valor"))
        for i, label in enumerate(SUMMARY_LABELS)
    ])
    return summary.select(F.inline(lines)).select(F.col("orden").cast("int"), "etiqueta", "valor")


def report_sheets(clean: DataFrame, daily: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """The six report datasets by name, in report order, each with the order of its rows.

    ``daily`` holds the daily totals of ``clean``.  The full data has no order.
    """
    report = daily_report_from_flow(daily.drop("filas"))
    return {
        "flujo_diario": (report, ["fecha", "moneda"]),
        "resumen_mensual": (monthly_from_daily(daily), ["mes", "moneda"]),
        "por_producto": (product_summary(clean), [F.desc("total_ingresos"), "nombre_producto", "moneda"]),
        "top_contrapartes": (counterparty_ranking(clean), [F.desc("volumen_total"), "contraparte"]),
        "alertas_liquidez": (alerts_or_notice(alerts_from_report(report)), ["flujo_neto", "fecha"]),
        "data_completa": (ledger_detail(clean), []),
    }


# Equivalent SQL for the clean ledger (DuckDB dialect).  It states stages 1-4
# with the same NA tokens, amount pattern and white space as the operators.
SQL_NA_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
_SQL_WS = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _sql_na(col: str) -> str:
    return f"CASE WHEN {col} IN ({SQL_NA_TOKENS}) THEN NULL ELSE {col} END AS {col}"


CLEAN_MOVEMENTS_SQL = f"""
WITH l AS (
  SELECT archivo, linea, id_movimiento, producto_id, recibido, monto AS monto_crudo,
         {_sql_na('fecha')}, {_sql_na('monto')}, {_sql_na('tipo_operacion')}, {_sql_na('moneda')},
         {_sql_na('contraparte')}, {_sql_na('descripcion')}
  FROM movimientos_crudos),
r AS (SELECT *, row_number() OVER (PARTITION BY id_movimiento ORDER BY archivo, linea) AS rn,
             trim(monto, ' ' || chr(9)) AS monto_txt FROM l),
c AS (SELECT *, CASE WHEN regexp_full_match(monto_txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(monto_txt AS DECIMAL(15,2)) END AS importe FROM r),
k AS (SELECT *, CASE WHEN rn > 1 THEN 'duplicado'
                     WHEN fecha IS NULL OR monto IS NULL OR tipo_operacion IS NULL OR moneda IS NULL THEN 'incompleto'
                     WHEN importe IS NULL THEN 'monto_invalido' END AS motivo FROM c),
p AS (SELECT producto_id, min(nombre_producto) AS nombre_producto FROM productos GROUP BY producto_id)
SELECT k.id_movimiento, CAST(strptime(k.fecha, '%Y-%m-%d') AS DATE) AS fecha, k.producto_id,
       lower(regexp_replace(k.tipo_operacion, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS tipo_operacion,
       k.importe AS monto,
       upper(regexp_replace(k.moneda, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS moneda,
       k.contraparte, k.descripcion, p.nombre_producto,
       CASE WHEN lower(regexp_replace(k.tipo_operacion, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) = 'ingreso'
            THEN k.importe ELSE -k.importe END AS monto_neto
FROM k LEFT JOIN p ON k.producto_id = p.producto_id
WHERE k.motivo IS NULL
"""

CLASSIFIED_LINES_SQL = CLEAN_MOVEMENTS_SQL.split("p AS (SELECT producto_id")[0].rstrip().rstrip(",") + "\nSELECT * FROM k"

_CLEAN_INFLOW = "CAST(SUM(CASE WHEN tipo_operacion = 'ingreso' THEN monto ELSE 0 END) AS DECIMAL(38,2))"
_CLEAN_OUTFLOW = "CAST(SUM(CASE WHEN tipo_operacion = 'egreso' THEN monto ELSE 0 END) AS DECIMAL(38,2))"
_CLEAN_NET = "CAST(SUM(monto_neto) AS DECIMAL(38,2))"


def _with_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_MOVEMENTS_SQL})\n{body}"


CLEANING_AUDIT_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL})
SELECT COUNT(*) AS cargados,
       COUNT(*) FILTER (WHERE motivo IS NULL OR motivo <> 'duplicado') AS tras_duplicados,
       COUNT(*) FILTER (WHERE motivo IS NULL OR motivo = 'monto_invalido') AS tras_nulos,
       COUNT(*) FILTER (WHERE motivo IS NULL) AS conservados,
       COUNT(*) - COUNT(*) FILTER (WHERE motivo IS NULL) AS eliminados
FROM k
"""

REJECTED_MOVEMENTS_SQL = f"""
WITH k AS ({CLASSIFIED_LINES_SQL})
SELECT archivo, linea, id_movimiento, monto_crudo AS monto, motivo FROM k WHERE motivo IS NOT NULL
"""

LEDGER_DETAIL_SQL = _with_clean(
    "SELECT id_movimiento, fecha, producto_id, tipo_operacion, monto, moneda, contraparte, descripcion, nombre_producto FROM clean"
)

FILL_DESCRIPTIONS_SQL = _with_clean(
    "SELECT id_movimiento, nombre_producto || ' - ' || contraparte AS descripcion FROM clean WHERE descripcion IS NULL"
)

DAILY_FLOW_SQL = _with_clean(f"""
SELECT fecha, moneda, {_CLEAN_INFLOW} AS total_ingresos, {_CLEAN_OUTFLOW} AS total_egresos, {_CLEAN_NET} AS flujo_neto,
       COUNT(id_movimiento) AS n_operaciones
FROM clean GROUP BY fecha, moneda
""")

DAILY_REPORT_SQL = f"""
WITH d AS ({DAILY_FLOW_SQL})
SELECT *, CAST(SUM(flujo_neto) OVER (PARTITION BY moneda ORDER BY fecha
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS saldo_acumulado FROM d
"""

PRODUCT_SUMMARY_SQL = _with_clean(f"""
, a AS (SELECT nombre_producto, moneda, COUNT(id_movimiento) AS n_operaciones, {_CLEAN_INFLOW} AS total_ingresos,
       {_CLEAN_OUTFLOW} AS total_egresos, CAST(SUM(monto) AS DECIMAL(38,2)) AS s, COUNT(monto) AS n
  FROM clean WHERE nombre_producto IS NOT NULL GROUP BY nombre_producto, moneda)
SELECT nombre_producto, moneda, n_operaciones, total_ingresos, total_egresos,
       CASE WHEN n > 0 THEN CAST(CAST(sign(s) * ((2 * CAST(abs(s) * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS monto_promedio
FROM a
""")

COUNTERPARTY_RANKING_SQL = _with_clean(f"""
, a AS (SELECT contraparte, COUNT(id_movimiento) AS n_operaciones, CAST(SUM(monto) AS DECIMAL(38,2)) AS volumen_total,
       COUNT(monto) AS n FROM clean WHERE contraparte IS NOT NULL GROUP BY contraparte)
SELECT contraparte, n_operaciones, volumen_total,
       CASE WHEN n > 0 THEN CAST(CAST(sign(volumen_total) * ((2 * CAST(abs(volumen_total) * 100 AS HUGEINT) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS monto_promedio
FROM a ORDER BY volumen_total DESC NULLS LAST, contraparte LIMIT 10
""")

LIQUIDITY_ALERTS_SQL = f"""
WITH r AS ({DAILY_REPORT_SQL})
SELECT fecha, flujo_neto, saldo_acumulado, '{ALERT_LABEL_REPORT}' AS estado FROM r
WHERE moneda = 'PEN' AND flujo_neto < 0 ORDER BY flujo_neto, fecha
"""

ALERTS_OR_NOTICE_SQL = f"""
WITH a AS ({LIQUIDITY_ALERTS_SQL})
SELECT fecha, flujo_neto, saldo_acumulado, estado, CAST(NULL AS VARCHAR) AS mensaje FROM a
UNION ALL
SELECT NULL, NULL, NULL, NULL, '{NO_ALERTS_NOTICE}' WHERE NOT EXISTS (SELECT 1 FROM a)
"""

MONTHLY_SUMMARY_SQL = _with_clean(f"""
SELECT strftime(fecha, '%Y-%m') AS mes, moneda, {_CLEAN_INFLOW} AS total_ingresos, {_CLEAN_OUTFLOW} AS total_egresos,
       {_CLEAN_NET} AS flujo_neto
FROM clean GROUP BY 1, 2
""")

SLICED_DAILY_REPORT_SQL = DAILY_REPORT_SQL.replace(
    "FROM clean GROUP BY fecha, moneda",
    "FROM clean WHERE moneda IN ('PEN') AND producto_id IN (3, 4) AND fecha BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' GROUP BY fecha, moneda",
)

EXECUTIVE_SUMMARY_SQL = f"""
WITH d AS ({DAILY_FLOW_SQL.replace('COUNT(id_movimiento) AS n_operaciones', 'COUNT(id_movimiento) AS n_operaciones, COUNT(*) AS filas')})
SELECT min(fecha) AS fecha_inicio, max(fecha) AS fecha_fin, CAST(coalesce(sum(filas), 0) AS BIGINT) AS total_operaciones,
       COUNT(DISTINCT fecha) AS dias_operativos,
       CAST(coalesce(sum(total_ingresos) FILTER (WHERE moneda = 'PEN'), 0) AS DECIMAL(38,2)) AS pen_ingresos,
       CAST(coalesce(sum(total_egresos) FILTER (WHERE moneda = 'PEN'), 0) AS DECIMAL(38,2)) AS pen_egresos,
       CAST(coalesce(sum(flujo_neto) FILTER (WHERE moneda = 'PEN'), 0) AS DECIMAL(38,2)) AS pen_flujo_neto,
       CAST(coalesce(sum(total_ingresos) FILTER (WHERE moneda = 'USD'), 0) AS DECIMAL(38,2)) AS usd_ingresos,
       CAST(coalesce(sum(total_egresos) FILTER (WHERE moneda = 'USD'), 0) AS DECIMAL(38,2)) AS usd_egresos,
       CAST(coalesce(sum(flujo_neto) FILTER (WHERE moneda = 'USD'), 0) AS DECIMAL(38,2)) AS usd_flujo_neto,
       COUNT(*) FILTER (WHERE moneda = 'PEN' AND flujo_neto < 0) AS alertas
FROM d
"""
