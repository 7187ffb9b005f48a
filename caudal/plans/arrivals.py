"""Reports as they stood on past days.

Movements arrive with the landed files, often after the day that they belong
to.  All rows that arrive on a day for one date and currency are first added
up to one change.  Past reports are then running sums over these changes,
whose number the calendar bounds, so the ledger is read once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.dates import utc_date
from caudal.functions.money import report_money
from caudal.plans.landed_reports import daily_totals
from caudal.schema import PEN, USD

TOTALS = ("total_ingresos", "total_egresos", "flujo_neto")


def report_dates(lines: DataFrame) -> DataFrame:
    """Every UTC date on which landed files arrived, as fecha_reporte."""
    return lines.select(utc_date(F.col("recibido")).alias("fecha_reporte")).distinct()


def arriving_changes(clean: DataFrame) -> DataFrame:
    """Flows and counts per (fecha_reporte, fecha, moneda) of the movements that arrived that day.

    ``clean`` is the clean ledger with the column ``recibido`` of its lines.
    """
    arrived = clean.withColumn("fecha_reporte", utc_date(F.col("recibido")))
    return daily_totals(arrived, "fecha_reporte")


def executive_summary_backfill(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """The executive summary as it stood on every date on which files arrived.

    A late movement changes the summaries from its arrival on.  It can add an
    alert day or take one back; both count as changes of that day's number.
    """
    changes = arriving_changes(clean)
    so_far = Window.partitionBy("fecha", "moneda").orderBy("fecha_reporte")
    net = F.sum("flujo_neto").over(so_far)
    alert = F.when(F.col("moneda") == PEN, (net < 0).cast("int")).otherwise(0)
    first = F.row_number().over(Window.partitionBy("fecha").orderBy("fecha_reporte", "moneda")) == 1
    marked = changes.withColumn("_alerta", alert).withColumn("_dia_nuevo", first.cast("int"))
    turned = F.col("_alerta") - F.coalesce(F.lag("_alerta").over(so_far), F.lit(0))

    def of(code: str, name: str) -> Column:
        return F.sum(F.when(F.col("moneda") == code, F.col(name)))

    totals = {f"{code.lower()}_{name.removeprefix('total_')}": of(code, name) for code in (PEN, USD) for name in TOTALS}
    per_day = marked.withColumn("_cambio", turned).groupBy("fecha_reporte").agg(
        F.min("fecha").alias("fecha_inicio"), F.max("fecha").alias("fecha_fin"),
        F.sum("filas").alias("total_operaciones"), F.sum("_dia_nuevo").alias("dias_operativos"),
        *[total.alias(name) for name, total in totals.items()], F.sum("_cambio").alias("alertas"),
    )
    # One row for each day with arrivals.
    until = Window.orderBy("fecha_reporte").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(name: str) -> Column:
        total = F.coalesce(F.sum(name).over(until), F.lit(0))
        return (report_money(total) if name in totals else total.cast("bigint")).alias(name)

    return report_dates(lines).join(per_day, "fecha_reporte", "left").select(
        "fecha_reporte", F.min("fecha_inicio").over(until).alias("fecha_inicio"), F.max("fecha_fin").over(until).alias("fecha_fin"),
        *map(running, ("total_operaciones", "dias_operativos", *totals, "alertas")),
    )


def report_restatements(clean: DataFrame, lines: DataFrame) -> DataFrame:
    """Every reported day that later arrivals changed, with its net flow and alert before and after."""
    dates = report_dates(lines)
    before = dates.select("fecha_reporte", F.lag("fecha_reporte").over(Window.orderBy("fecha_reporte")).alias("_anterior"))
    earlier = Window.partitionBy("fecha", "moneda").orderBy("fecha_reporte").rowsBetween(Window.unboundedPreceding, -1)
    previous = report_money(F.coalesce(F.sum("flujo_neto").over(earlier), F.lit(0)))
    flows = arriving_changes(clean).withColumn("flujo_neto_previo", previous)
    flows = flows.withColumn("flujo_neto", report_money(F.col("flujo_neto_previo") + F.col("flujo_neto")))

    def alert(flow: str) -> Column:
        return F.coalesce((F.col("moneda") == PEN) & (F.col(flow) < 0), F.lit(False))

    return flows.join(before, "fecha_reporte").where(F.col("_anterior") >= F.col("fecha")).select(
        "fecha_reporte", "fecha", "moneda", F.col("filas").alias("n_nuevas"), "flujo_neto_previo", "flujo_neto",
        alert("flujo_neto_previo").alias("alerta_previa"), alert("flujo_neto").alias("alerta"),
    )
