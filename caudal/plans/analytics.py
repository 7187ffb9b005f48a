"""Liquidity analytics over the stored ledger.

Every plan first aggregates movements to a small table (per date, week,
month, product or counterparty) with partial aggregation before the
shuffle, and only then applies windows or joins.  Daily series hold at most
one row per calendar day and key, so their windows are bounded by the
calendar span whatever the number of movements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.dates import day_number, is_business_day, iso_weekday, month_label, week_start
from caudal.functions.money import (
    inflow_total, net_total, outflow_total, report_money, rounded_mean, signed_amount,
)
from caudal.operators.catalog import with_product_name
from caudal.operators.series import (
    drawdown_summary, negative_streaks, recovery_days, running_total, trailing_days_total,
)
from caudal.plans.stored_reports import (
    SQL_INFLOW, SQL_NET, SQL_OUTFLOW, SQL_SIGNED, daily_net_flow, liquidity_position, negative_flow_days,
    sql_rounded_mean,
)
from caudal.schema import CURRENCIES, DIRECTIONS, PEN


def _tipo():
    return F.col("tipo_operacion")


def _monto():
    return F.col("monto")


def net_flow_gap(ledger: DataFrame) -> DataFrame:
    """Per currency, how far net flow departs from inflow minus outflow, and why."""
    unclassified = F.col("tipo_operacion").isNull() | ~F.col("tipo_operacion").isin(*DIRECTIONS)
    agg = ledger.groupBy("moneda").agg(
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto"),
        report_money(inflow_total(_tipo(), _monto())).alias("total_ingresos"),
        report_money(outflow_total(_tipo(), _monto())).alias("total_egresos"),
        F.count(F.when(unclassified, 1)).alias("n_sin_clasificar"),
        report_money(F.coalesce(F.sum(F.when(unclassified, _monto())), F.lit(0))).alias("monto_sin_clasificar"),
    )
    return agg.select(
        "moneda", "flujo_neto", "total_ingresos", "total_egresos",
        report_money(F.col("flujo_neto") - (F.col("total_ingresos") - F.col("total_egresos"))).alias("diferencia"),
        "n_sin_clasificar", "monto_sin_clasificar",
    )


NET_FLOW_GAP_SQL = f"""
WITH a AS (SELECT moneda, {SQL_NET} AS flujo_neto, {SQL_INFLOW} AS total_ingresos, {SQL_OUTFLOW} AS total_egresos,
  COUNT(*) FILTER (WHERE tipo_operacion IS NULL OR tipo_operacion NOT IN ('ingreso', 'egreso')) AS n_sin_clasificar,
  CAST(coalesce(SUM(monto) FILTER (WHERE tipo_operacion IS NULL OR tipo_operacion NOT IN ('ingreso', 'egreso')), 0) AS DECIMAL(38,2)) AS monto_sin_clasificar
  FROM movimientos GROUP BY moneda)
SELECT moneda, flujo_neto, total_ingresos, total_egresos,
       CAST(flujo_neto - (total_ingresos - total_egresos) AS DECIMAL(38,2)) AS diferencia, n_sin_clasificar, monto_sin_clasificar
FROM a
"""


def monthly_product_flow(ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Net flow and operations per month, product name and currency (catalogued ids only)."""
    joined = with_product_name(ledger.where(F.col("fecha").isNotNull()), catalog, how="inner", one_name_per_id=False)
    return joined.groupBy(month_label(F.col("fecha")).alias("mes"), "nombre_producto", "moneda").agg(
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto"),
        F.count(F.lit(1)).alias("n_operaciones"),
    )


MONTHLY_PRODUCT_FLOW_SQL = f"""
WITH p AS (SELECT DISTINCT producto_id, nombre_producto FROM productos)
SELECT strftime(m.fecha, '%Y-%m') AS mes, p.nombre_producto, m.moneda, {SQL_NET} AS flujo_neto, COUNT(*) AS n_operaciones
FROM movimientos m JOIN p ON m.producto_id = p.producto_id WHERE m.fecha IS NOT NULL GROUP BY 1, 2, 3
"""


def top_counterparties_by_month(ledger: DataFrame, k: int = 5) -> DataFrame:
    """For every month, the k counterparties with the largest gross volume.

    ``row_number() <= k`` lets Spark cut each month to k rows per partition
    before the shuffle by month, so a month never gathers all its
    counterparties in one task.
    """
    rows = ledger.where(F.col("fecha").isNotNull() & F.col("contraparte").isNotNull())
    agg = rows.groupBy(month_label(F.col("fecha")).alias("mes"), "contraparte").agg(
        F.sum(_monto()).alias("_volumen"), F.count(F.lit(1)).alias("n_operaciones")
    )
    rank = F.row_number().over(Window.partitionBy("mes").orderBy(F.desc_nulls_last("_volumen"), F.asc("contraparte")))
    top = agg.withColumn("rango", rank.cast("int")).where(F.col("rango") <= k)
    return top.select("mes", "rango", "contraparte", report_money(F.col("_volumen")).alias("volumen_total"), "n_operaciones")


TOP_COUNTERPARTIES_BY_MONTH_SQL = """
WITH a AS (SELECT strftime(fecha, '%Y-%m') AS mes, contraparte, CAST(SUM(monto) AS DECIMAL(38,2)) AS volumen_total,
                  COUNT(*) AS n_operaciones
           FROM movimientos WHERE fecha IS NOT NULL AND contraparte IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY mes ORDER BY volumen_total DESC NULLS LAST, contraparte) AS INTEGER) AS rango FROM a)
SELECT mes, rango, contraparte, volumen_total, n_operaciones FROM r WHERE rango <= 5
"""


def product_liquidity_position(ledger: DataFrame) -> DataFrame:
    """Running balance per product id and currency, day by day."""
    rows = ledger.where(F.col("fecha").isNotNull() & F.col("producto_id").isNotNull() & F.col("moneda").isNotNull())
    daily = rows.groupBy("producto_id", "moneda", "fecha").agg(
        F.coalesce(net_total(_tipo(), _monto()), F.lit(0)).alias("_flujo")
    )
    return daily.select(
        "producto_id", "moneda", "fecha",
        report_money(F.col("_flujo")).alias("flujo_neto_dia"),
        report_money(running_total("_flujo", ["producto_id", "moneda"], [F.col("fecha")])).alias("saldo_acumulado"),
    )


PRODUCT_LIQUIDITY_POSITION_SQL = f"""
WITH d AS (SELECT producto_id, moneda, fecha, CAST(coalesce(SUM({SQL_SIGNED}), 0) AS DECIMAL(38,2)) AS flujo_neto_dia
           FROM movimientos WHERE fecha IS NOT NULL AND producto_id IS NOT NULL AND moneda IS NOT NULL GROUP BY 1, 2, 3)
SELECT producto_id, moneda, fecha, flujo_neto_dia,
       CAST(SUM(flujo_neto_dia) OVER (PARTITION BY producto_id, moneda ORDER BY fecha
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS saldo_acumulado
FROM d
"""


def negative_flow_weeks(ledger: DataFrame) -> DataFrame:
    """Weeks with negative net flow per currency, with their count of negative days."""
    rows = ledger.where(F.col("fecha").isNotNull() & F.col("moneda").isNotNull())
    daily = rows.groupBy("fecha", "moneda").agg(net_total(_tipo(), _monto()).alias("_dia"))
    weekly = daily.groupBy(week_start(F.col("fecha")).alias("semana_inicio"), "moneda").agg(
        F.sum("_dia").alias("_semana"), F.count(F.when(F.col("_dia") < 0, 1)).alias("dias_negativos")
    )
    return weekly.where(F.col("_semana") < 0).select(
        "semana_inicio", "moneda", report_money(F.col("_semana")).alias("flujo_neto_semana"), "dias_negativos"
    )


NEGATIVE_FLOW_WEEKS_SQL = f"""
WITH d AS (SELECT fecha, moneda, SUM({SQL_SIGNED}) AS dia FROM movimientos
           WHERE fecha IS NOT NULL AND moneda IS NOT NULL GROUP BY 1, 2),
w AS (SELECT CAST(date_trunc('week', fecha) AS DATE) AS semana_inicio, moneda, SUM(dia) AS s,
             COUNT(*) FILTER (WHERE dia < 0) AS dias_negativos FROM d GROUP BY 1, 2)
SELECT semana_inicio, moneda, CAST(s AS DECIMAL(38,2)) AS flujo_neto_semana, dias_negativos FROM w WHERE s < 0
"""


def _pen_daily(ledger: DataFrame, currency: str = PEN) -> DataFrame:
    return daily_net_flow(ledger).where((F.col("moneda") == currency) & F.col("fecha").isNotNull())


def negative_flow_streaks(ledger: DataFrame, currency: str = PEN) -> DataFrame:
    """Runs of consecutive operating days with negative net flow in one currency."""
    streaks = negative_streaks(_pen_daily(ledger, currency), "fecha", "flujo_neto")
    return streaks.select("inicio", "fin", "n_dias", report_money(F.col("flujo_total")).alias("flujo_total"))


NEGATIVE_FLOW_STREAKS_SQL = f"""
WITH d AS (SELECT fecha, SUM({SQL_SIGNED}) AS f FROM movimientos WHERE moneda = 'PEN' AND fecha IS NOT NULL GROUP BY fecha),
g AS (SELECT fecha, f, coalesce(f < 0, false) AS neg,
             row_number() OVER (ORDER BY fecha) - row_number() OVER (PARTITION BY coalesce(f < 0, false) ORDER BY fecha) AS isla FROM d)
SELECT min(fecha) AS inicio, max(fecha) AS fin, COUNT(*) AS n_dias, CAST(SUM(f) AS DECIMAL(38,2)) AS flujo_total
FROM g WHERE neg GROUP BY isla
"""


def liquidity_drawdown(ledger: DataFrame, currencies=CURRENCIES) -> DataFrame:
    """Per currency: lowest balance and its date, funding need, deepest fall from a peak and its date."""
    series = liquidity_position(ledger).where(F.col("moneda").isin(*currencies) & F.col("fecha").isNotNull())
    summary = drawdown_summary(series, ["moneda"], "fecha", "saldo_acumulado")
    zero = F.lit(0).cast("decimal(38,2)")
    return summary.select(
        "moneda",
        report_money(F.col("saldo_minimo")).alias("saldo_minimo"),
        "fecha_minimo",
        report_money(F.greatest(zero, -F.col("saldo_minimo"))).alias("necesidad_fondeo"),
        report_money(F.col("caida_maxima")).alias("caida_maxima"),
        "fecha_caida",
    )


LIQUIDITY_DRAWDOWN_SQL = f"""
WITH d AS (SELECT fecha, moneda, SUM({SQL_SIGNED}) AS f FROM movimientos GROUP BY fecha, moneda),
b AS (SELECT fecha, moneda, SUM(f) OVER (PARTITION BY moneda ORDER BY fecha NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS saldo FROM d),
s AS (SELECT * FROM b WHERE moneda IN ('PEN', 'USD') AND fecha IS NOT NULL),
c AS (SELECT *, greatest(0, max(saldo) OVER (PARTITION BY moneda ORDER BY fecha
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - saldo AS caida FROM s)
SELECT moneda, CAST(min(saldo) AS DECIMAL(38,2)) AS saldo_minimo, arg_min(fecha, (saldo, fecha)) AS fecha_minimo,
       CAST(greatest(0, -min(saldo)) AS DECIMAL(38,2)) AS necesidad_fondeo,
       CAST(max(caida) AS DECIMAL(38,2)) AS caida_maxima, arg_min(fecha, (-caida, fecha)) AS fecha_caida
FROM c GROUP BY moneda
"""


def counterparty_share(ledger: DataFrame) -> DataFrame:
    """Each counterparty's share of the gross volume in its currency.

    Currency totals come from a second aggregate of the per-counterparty
    table and are joined back, instead of a window over all counterparties
    of a currency in one task.
    """
    rows = ledger.where(F.col("moneda").isNotNull() & F.col("contraparte").isNotNull() & _monto().isNotNull())
    volumes = rows.groupBy("moneda", "contraparte").agg(F.sum(_monto()).alias("_volumen"))
    totals = volumes.groupBy("moneda").agg(F.sum("_volumen").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("_volumen").cast("double") / F.col("_total").cast("double"))
    return volumes.join(totals, "moneda").select(
        "moneda", "contraparte", report_money(F.col("_volumen")).alias("volumen"), share.alias("participacion")
    )


COUNTERPARTY_SHARE_SQL = """
WITH v AS (SELECT moneda, contraparte, SUM(monto) AS volumen FROM movimientos
           WHERE moneda IS NOT NULL AND contraparte IS NOT NULL AND monto IS NOT NULL GROUP BY 1, 2),
t AS (SELECT moneda, SUM(volumen) AS total FROM v GROUP BY moneda)
SELECT v.moneda, v.contraparte, CAST(v.volumen AS DECIMAL(38,2)) AS volumen,
       CASE WHEN t.total <> 0 THEN CAST(v.volumen AS DOUBLE) / CAST(t.total AS DOUBLE) END AS participacion
FROM v JOIN t ON v.moneda = t.moneda
"""


def rolling_30d_net_flow(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Trailing net flow over ``days`` calendar days per currency, on every date with movements."""
    daily = daily_net_flow(ledger).where(F.col("fecha").isNotNull() & F.col("moneda").isNotNull())
    return daily.select(
        "fecha", "moneda", F.col("flujo_neto").alias("flujo_neto_dia"),
        report_money(trailing_days_total("flujo_neto", ["moneda"], "fecha", days)).alias("flujo_30d"),
    )


ROLLING_30D_NET_FLOW_SQL = f"""
WITH d AS (SELECT fecha, moneda, {SQL_NET} AS f FROM movimientos WHERE fecha IS NOT NULL AND moneda IS NOT NULL GROUP BY 1, 2)
SELECT fecha, moneda, f AS flujo_neto_dia,
       CAST(SUM(f) OVER (PARTITION BY moneda ORDER BY fecha RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS flujo_30d
FROM d
"""


def year_over_year_monthly_flow(ledger: DataFrame) -> DataFrame:
    """Monthly net flow per currency beside the same month one year earlier."""
    rows = ledger.where(F.col("fecha").isNotNull() & F.col("moneda").isNotNull())
    monthly = rows.groupBy(F.trunc("fecha", "month").alias("_mes"), "moneda").agg(
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto")
    )
    previous = monthly.select(
        F.add_months("_mes", 12).alias("_mes"), "moneda", F.col("flujo_neto").alias("flujo_neto_anterior")
    )
    joined = monthly.join(previous, ["_mes", "moneda"], "left")
    return joined.select(
        month_label(F.col("_mes")).alias("mes"), "moneda", "flujo_neto", "flujo_neto_anterior",
        report_money(F.col("flujo_neto") - F.col("flujo_neto_anterior")).alias("variacion"),
    )


YEAR_OVER_YEAR_MONTHLY_FLOW_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, moneda, {SQL_NET} AS flujo_neto
           FROM movimientos WHERE fecha IS NOT NULL AND moneda IS NOT NULL GROUP BY 1, 2)
SELECT strftime(a.mes, '%Y-%m') AS mes, a.moneda, a.flujo_neto, b.flujo_neto AS flujo_neto_anterior,
       CAST(a.flujo_neto - b.flujo_neto AS DECIMAL(38,2)) AS variacion
FROM m a LEFT JOIN m b ON b.moneda = a.moneda AND b.mes = CAST(a.mes - INTERVAL 1 YEAR AS DATE)
"""


def weekday_flow_profile(ledger: DataFrame) -> DataFrame:
    """Average daily net flow per weekday (1 Monday .. 7 Sunday) and currency."""
    daily = daily_net_flow(ledger).where(
        F.col("fecha").isNotNull() & F.col("moneda").isNotNull() & F.col("flujo_neto").isNotNull()
    )
    agg = daily.groupBy(iso_weekday(F.col("fecha")).alias("dia_semana"), "moneda").agg(
        F.count(F.lit(1)).alias("n_dias"), F.sum("flujo_neto").alias("_total")
    )
    return agg.select(
        "dia_semana", "moneda", "n_dias", report_money(F.col("_total")).alias("flujo_total"),
        rounded_mean(F.col("_total"), F.col("n_dias")).alias("flujo_promedio"),
    )


WEEKDAY_FLOW_PROFILE_SQL = f"""
WITH d AS (SELECT fecha, moneda, {SQL_NET} AS f FROM movimientos GROUP BY fecha, moneda),
a AS (SELECT CAST(isodow(fecha) AS INTEGER) AS dia_semana, moneda, COUNT(*) AS n_dias, CAST(SUM(f) AS DECIMAL(38,2)) AS flujo_total
      FROM d WHERE fecha IS NOT NULL AND moneda IS NOT NULL AND f IS NOT NULL GROUP BY 1, 2)
SELECT dia_semana, moneda, n_dias, flujo_total, {sql_rounded_mean('flujo_total', 'n_dias')} AS flujo_promedio FROM a
"""


def balance_recovery_days(ledger: DataFrame, currency: str = PEN) -> DataFrame:
    """For each negative-flow day, the first later date whose balance regains the level before it.

    The daily balance series of the currency (one row per date) is searched
    per currency in one grouped pandas step with block maxima; the series
    length is bounded by the calendar span.
    """
    series = liquidity_position(ledger).where((F.col("moneda") == currency) & F.col("fecha").isNotNull())
    alerts = negative_flow_days(ledger, currency).where(F.col("fecha").isNotNull()).select(
        "fecha", F.lit(True).alias("alerta")
    )
    previous = F.lag("saldo_acumulado").over(Window.partitionBy("moneda").orderBy("fecha"))
    zero = F.lit(0).cast("decimal(38,2)")
    prepared = (
        series.withColumn("nivel", F.coalesce(previous, zero))
        .join(alerts, "fecha", "left")
        .select("moneda", "fecha", F.col("saldo_acumulado").alias("saldo"), "nivel",
                F.coalesce(F.col("alerta"), F.lit(False)).alias("alerta"))
    )
    found = recovery_days(
        prepared, ["moneda"], "fecha date, nivel_previo decimal(38,2), fecha_recuperacion date"
    )
    return found.select(
        "fecha", "nivel_previo", "fecha_recuperacion",
        F.datediff("fecha_recuperacion", "fecha").cast("int").alias("dias"),
    )


BALANCE_RECOVERY_DAYS_SQL = f"""
WITH d AS (SELECT fecha, SUM({SQL_SIGNED}) AS f FROM movimientos WHERE moneda = 'PEN' GROUP BY fecha),
b AS (SELECT fecha, f, SUM(f) OVER (ORDER BY fecha NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS saldo FROM d),
s AS (SELECT fecha, f, saldo, coalesce(lag(saldo) OVER (ORDER BY fecha), 0) AS nivel FROM b WHERE fecha IS NOT NULL)
SELECT a.fecha, CAST(a.nivel AS DECIMAL(38,2)) AS nivel_previo, min(r.fecha) AS fecha_recuperacion,
       CAST(datediff('day', a.fecha, min(r.fecha)) AS INTEGER) AS dias
FROM s a LEFT JOIN s r ON r.fecha > a.fecha AND r.saldo >= a.nivel
WHERE a.f < 0 GROUP BY a.fecha, a.nivel
"""


def counterparty_net_position(ledger: DataFrame) -> DataFrame:
    """What each counterparty paid in and took out, and the balance, per currency."""
    rows = ledger.where(F.col("contraparte").isNotNull() & F.col("moneda").isNotNull())
    return rows.groupBy("contraparte", "moneda").agg(
        F.count(F.lit(1)).alias("n_operaciones"),
        report_money(inflow_total(_tipo(), _monto())).alias("total_ingresos"),
        report_money(outflow_total(_tipo(), _monto())).alias("total_egresos"),
        report_money(net_total(_tipo(), _monto())).alias("flujo_neto"),
        F.max("fecha").alias("ultima_fecha"),
    )


COUNTERPARTY_NET_POSITION_SQL = f"""
SELECT contraparte, moneda, COUNT(*) AS n_operaciones, {SQL_INFLOW} AS total_ingresos, {SQL_OUTFLOW} AS total_egresos,
       {SQL_NET} AS flujo_neto, max(fecha) AS ultima_fecha
FROM movimientos WHERE contraparte IS NOT NULL AND moneda IS NOT NULL GROUP BY 1, 2
"""


def business_days(ledger: DataFrame) -> DataFrame:
    """Monday-to-Friday dates over the ledger's date span, flagged when they have movements.

    The span is one row (min, max); the calendar is generated from it and
    joined with the distinct movement dates, both bounded by the span.
    """
    dates = ledger.where(F.col("fecha").isNotNull()).select("fecha").distinct()
    span = dates.agg(F.min("fecha").alias("_desde"), F.max("fecha").alias("_hasta"))
    calendar = span.select(F.explode(F.sequence("_desde", "_hasta")).alias("fecha")).where(
        is_business_day(F.col("fecha"))
    )
    flagged = calendar.join(dates.withColumn("con_movimientos", F.lit(True)), "fecha", "left")
    return flagged.select(
        "fecha", month_label(F.col("fecha")).alias("mes"), week_start(F.col("fecha")).alias("semana_inicio"),
        iso_weekday(F.col("fecha")).alias("dia_semana"),
        F.coalesce(F.col("con_movimientos"), F.lit(False)).alias("con_movimientos"),
    )


BUSINESS_DAYS_SQL = """
WITH s AS (SELECT min(fecha) AS a, max(fecha) AS b FROM movimientos),
c AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS fecha FROM s WHERE a IS NOT NULL),
d AS (SELECT DISTINCT fecha FROM movimientos WHERE fecha IS NOT NULL)
SELECT c.fecha, strftime(c.fecha, '%Y-%m') AS mes, CAST(date_trunc('week', c.fecha) AS DATE) AS semana_inicio,
       CAST(isodow(c.fecha) AS INTEGER) AS dia_semana, d.fecha IS NOT NULL AS con_movimientos
FROM c LEFT JOIN d ON c.fecha = d.fecha WHERE isodow(c.fecha) <= 5
"""


def idle_business_days(ledger: DataFrame, currencies=CURRENCIES) -> DataFrame:
    """Business days on which a currency has no stored movement."""
    days = business_days(ledger).select("fecha")
    codes = ledger.sparkSession.createDataFrame([(c,) for c in currencies], "moneda string")
    expected = days.crossJoin(F.broadcast(codes))
    present = ledger.where(F.col("fecha").isNotNull() & F.col("moneda").isin(*currencies)).select("fecha", "moneda").distinct()
    return expected.join(present, ["fecha", "moneda"], "left_anti")


IDLE_BUSINESS_DAYS_SQL = """
WITH s AS (SELECT min(fecha) AS a, max(fecha) AS b FROM movimientos),
c AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS fecha FROM s WHERE a IS NOT NULL),
e AS (SELECT fecha, moneda FROM c, (VALUES ('PEN'), ('USD')) v(moneda) WHERE isodow(fecha) <= 5)
SELECT fecha, moneda FROM e
WHERE NOT EXISTS (SELECT 1 FROM movimientos m WHERE m.fecha = e.fecha AND m.moneda = e.moneda)
"""


def net_flow_trend(ledger: DataFrame, origin: str = "2019-01-01", currencies=CURRENCIES) -> DataFrame:
    """Least-squares line of daily net flow against days since ``origin``, per currency.

    Two passes over the daily series: means first, then centred sums, which
    keeps the slope and r2 accurate for large day numbers.
    """
    daily = daily_net_flow(ledger).where(
        F.col("moneda").isin(*currencies) & F.col("fecha").isNotNull() & F.col("flujo_neto").isNotNull()
    ).select("moneda", F.datediff("fecha", F.lit(origin).cast("date")).cast("double").alias("x"),
             F.col("flujo_neto").cast("double").alias("y"))
    means = daily.groupBy("moneda").agg(F.count(F.lit(1)).alias("n_dias"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
                                         (F.min("y") < F.max("y")).alias("_varia"))
    centred = daily.join(means, "moneda").select(
        "moneda", "n_dias", "_mx", "_my", "_varia", (F.col("x") - F.col("_mx")).alias("dx"), (F.col("y") - F.col("_my")).alias("dy")
    )
    sums = centred.groupBy("moneda", "n_dias", "_mx", "_my", "_varia").agg(
        F.sum(F.col("dx") * F.col("dx")).alias("sxx"),
        F.sum(F.col("dx") * F.col("dy")).alias("sxy"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    enough = (F.col("n_dias") >= 2) & (F.col("sxx") > 0)
    slope = F.when(enough, F.col("sxy") / F.col("sxx"))
    r2 = F.when(enough & F.col("_varia"), F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy")))
    return sums.select(
        "moneda", "n_dias", slope.alias("pendiente"),
        F.when(enough, F.col("_my") - slope * F.col("_mx")).alias("intercepto"),
        r2.alias("r2"),
    )


def net_flow_forecast(ledger: DataFrame, horizon_days: int = 28, currencies=CURRENCIES) -> DataFrame:
    """Forecast daily net flow and balance for the next ``horizon_days`` per currency.

    Method: the expected flow of a future date is the mean net flow of the
    same weekday over the whole history (calendar days without movements count
    as zero flow), plus the fitted linear trend of all daily flows.  The projected balance starts from the
    last running balance and adds the forecasts.  All inputs are daily
    aggregates, so the work after the first aggregation is bounded by the
    calendar.
    """
    position = liquidity_position(ledger).where(F.col("moneda").isin(*currencies) & F.col("fecha").isNotNull())
    last = position.groupBy("moneda").agg(
        F.min("fecha").alias("_primera"), F.max("fecha").alias("_ultima"), F.max_by("saldo_acumulado", "fecha").alias("_saldo_final")
    )
    # Every calendar day of the history, with zero flow on days without movements.
    calendar = last.select(
        "moneda", "_ultima", F.explode(F.sequence("_primera", "_ultima")).alias("fecha")
    )
    history = calendar.join(position.select("moneda", "fecha", "flujo_neto_dia"), ["moneda", "fecha"], "left").select(
        "moneda", "fecha", F.coalesce(F.col("flujo_neto_dia").cast("double"), F.lit(0.0)).alias("y"),
        F.datediff("fecha", "_ultima").cast("double").alias("x"),
    )
    fit = history.groupBy("moneda").agg(
        F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
        F.covar_pop("x", "y").alias("_cxy"), F.var_pop("x").alias("_vx"),
    ).select("moneda", F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).otherwise(0.0).alias("_pendiente"), "_mx")
    detrended = history.join(fit, "moneda").select(
        "moneda", iso_weekday(F.col("fecha")).alias("dia_semana"),
        (F.col("y") - F.col("_pendiente") * (F.col("x") - F.col("_mx"))).alias("_y")
    )
    profile = detrended.groupBy("moneda", "dia_semana").agg(F.avg("_y").alias("_base"))
    future = last.select(
        "moneda", "_ultima", "_saldo_final",
        F.explode(F.sequence(F.date_add("_ultima", 1), F.date_add("_ultima", horizon_days))).alias("fecha"),
    ).withColumn("dia_semana", iso_weekday(F.col("fecha")))
    forecast = future.join(profile, ["moneda", "dia_semana"], "left").join(fit, "moneda").select(
        "moneda", "fecha", "dia_semana", "_saldo_final",
        F.round(F.coalesce(F.col("_base"), F.lit(0.0))
                + F.col("_pendiente") * (F.datediff("fecha", "_ultima") - F.col("_mx")), 2).alias("flujo_pronosticado"),
    )
    cumulative = F.sum("flujo_pronosticado").over(
        Window.partitionBy("moneda").orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return forecast.select(
        "moneda", "fecha", "dia_semana", "flujo_pronosticado",
        F.round(F.col("_saldo_final").cast("double") + cumulative, 2).alias("saldo_proyectado"),
    )


def monthly_liquidity_by_product(ledger: DataFrame) -> DataFrame:
    """Month-end balance per product id and currency, without gaps up to the latest month of all of them."""
    position = product_liquidity_position(ledger)
    month = F.trunc("fecha", "month").alias("_mes")
    ends = position.groupBy("producto_id", "moneda", month).agg(F.max_by("saldo_acumulado", "fecha").alias("_saldo"))
    latest = ends.agg(F.max("_mes").alias("_ultimo"))
    first = ends.groupBy("producto_id", "moneda").agg(F.min("_mes").alias("_primero")).crossJoin(latest)
    months = first.select(
        "producto_id", "moneda", F.explode(F.sequence("_primero", "_ultimo", F.expr("interval 1 month"))).alias("_mes")
    )
    upto = Window.partitionBy("producto_id", "moneda").orderBy("_mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = months.join(ends, ["producto_id", "moneda", "_mes"], "left")
    return filled.select(
        "producto_id", "moneda", month_label(F.col("_mes")).alias("mes"),
        F.last("_saldo", ignorenulls=True).over(upto).alias("saldo_fin_mes"),
    )


MONTHLY_LIQUIDITY_BY_PRODUCT_SQL = f"""
WITH p AS ({PRODUCT_LIQUIDITY_POSITION_SQL}),
k AS (SELECT producto_id, moneda, min(fecha) AS a FROM p GROUP BY 1, 2),
m AS (SELECT producto_id, moneda, CAST(unnest(generate_series(date_trunc('month', a), (SELECT max(fecha) FROM p), INTERVAL 1 MONTH)) AS DATE) AS d FROM k)
SELECT m.producto_id, m.moneda, strftime(d, '%Y-%m') AS mes, arg_max(saldo_acumulado, fecha) AS saldo_fin_mes
FROM m JOIN p ON p.producto_id = m.producto_id AND p.moneda = m.moneda AND p.fecha < d + INTERVAL 1 MONTH GROUP BY 1, 2, 3
"""


def counterparty_concentration(ledger: DataFrame) -> DataFrame:
    """Herfindahl index of counterparty volume per month and currency: 1 is a single counterparty."""
    rows = ledger.dropna(subset=["fecha", "moneda", "contraparte", "monto"])
    volumes = rows.groupBy(month_label(F.col("fecha")).alias("mes"), "moneda", "contraparte").agg(F.sum("monto").alias("_volumen"))
    size, total = F.col("_volumen").cast("double"), F.sum("_volumen")
    return volumes.groupBy("mes", "moneda").agg(
        F.count("*").alias("n_contrapartes"), report_money(total).alias("volumen_total"),
        F.when(total != 0, F.sum(size * size) / (total.cast("double") * total.cast("double"))).alias("indice_herfindahl"),
    )


COUNTERPARTY_CONCENTRATION_SQL = """
WITH v AS (SELECT strftime(fecha, '%Y-%m') AS mes, moneda, contraparte, SUM(monto) AS v FROM movimientos
           WHERE fecha IS NOT NULL AND moneda IS NOT NULL AND contraparte IS NOT NULL AND monto IS NOT NULL GROUP BY 1, 2, 3)
SELECT mes, moneda, COUNT(*) AS n_contrapartes, CAST(SUM(v) AS DECIMAL(38,2)) AS volumen_total,
       CASE WHEN SUM(v) <> 0 THEN SUM(CAST(v AS DOUBLE) * CAST(v AS DOUBLE)) / (CAST(SUM(v) AS DOUBLE) * CAST(SUM(v) AS DOUBLE)) END AS indice_herfindahl
FROM v GROUP BY 1, 2
"""
