"""Past summaries, the CSV report run and reports on single movements, with results worked out by hand.

All movements are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

from caudal.operators.cleaning import classify_lines, clean_ledger
from caudal.plans import arrivals, ingestion, landed_reports, report_run
from caudal.schema import LANDED_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from caudal.sources import landed as landed_source
from caudal.sources import tables
from tests.fixtures import CATALOG, DIRTY_LINES, catalog, landed
from tests.helpers import as_rows

DAY = dt.date(2024, 5, 1)


def line(key, date, direction, amount, currency, arrived, number=2):
    file = f"entrada/mov_{arrived}.csv"
    return key, date, 1, direction, amount, currency, "Alfa", None, file, number, dt.datetime.fromisoformat(f"{arrived}T10:00:00")


ARRIVING = [
    line(1, "2024-05-01", "egreso", "10.00", "PEN", "2024-05-01"),
    line(2, "2024-05-01", "x", "", "PEN", "2024-05-02"),
    line(3, "2024-05-01", "ingreso", "15.00", "PEN", "2024-05-03"), line(4, "2024-05-03", "egreso", "1.00", "USD", "2024-05-03", 3),
    line(1, "2024-05-01", "egreso", "99.00", "PEN", "2024-05-04"), line(5, "2024-04-30", "egreso", "2.00", "PEN", "2024-05-04", 3),
]


def test_past_summaries_and_restatements(spark):
    lines = spark.createDataFrame(ARRIVING, LANDED_SCHEMA)
    clean = clean_ledger(classify_lines(lines), catalog(spark), keep=("recibido",))
    rows = arrivals.executive_summary_backfill(clean, lines).orderBy("fecha_reporte").collect()
    zero = D("0.00")
    assert [tuple(r) for r in rows] == [
        (DAY, DAY, DAY, 1, 1, zero, D("10.00"), D("-10.00"), zero, zero, zero, 1),
        (dt.date(2024, 5, 2), DAY, DAY, 1, 1, zero, D("10.00"), D("-10.00"), zero, zero, zero, 1),
        (dt.date(2024, 5, 3), DAY, dt.date(2024, 5, 3), 3, 2, D("15.00"), D("10.00"), D("5.00"), zero, D("1.00"), D("-1.00"), 0),
        (dt.date(2024, 5, 4), dt.date(2024, 4, 30), dt.date(2024, 5, 3), 4, 3, D("15.00"), D("12.00"), D("3.00"), zero, D("1.00"), D("-1.00"), 1),
    ]
    assert tuple(rows[-1])[1:] == tuple(landed_reports.executive_summary(clean).first())
    assert as_rows(arrivals.report_restatements(clean, lines).collect()) == as_rows([
        (dt.date(2024, 5, 3), DAY, "PEN", 1, D("-10.00"), D("5.00"), True, False),
        (dt.date(2024, 5, 4), dt.date(2024, 4, 30), "PEN", 1, zero, D("-2.00"), False, True),
    ])


def write_csv(path, header, rows):
    path.write_text("\n".join([",".join(header), *[",".join("" if v is None else str(v) for v in row) for row in rows]]) + "\n")
    return str(path)


def test_report_run_from_csv_files(spark, tmp_path):
    files = write_csv(tmp_path / "m.csv", LEDGER_COLUMNS, DIRTY_LINES), write_csv(tmp_path / "p.csv", ("producto_id", "nombre_producto"), CATALOG)
    root = str(tmp_path / "reportes")
    clean = clean_ledger(classify_lines(landed(spark, DIRTY_LINES)), catalog(spark))
    for _ in range(2):  # the second run replaces the first
        detail = report_run.csv_treasury_report(spark, *files, root, "2024-02-06")
        assert as_rows(detail.collect()) == as_rows(landed_reports.ledger_detail(clean).collect())

    def column(sheet, *names):
        return [tuple(r) for r in spark.read.parquet(f"{root}/2024-02-06/{sheet}").select(*names).collect()]

    days, months = column("flujo_diario", "fecha", "moneda"), column("resumen_mensual", "mes", "moneda")
    assert len(days) == 6 and days == sorted(days) and len(months) == 4 and months == sorted(months)
    for sheet, name, down in (("por_producto", "total_ingresos", True), ("top_contrapartes", "volumen_total", True), ("alertas_liquidez", "flujo_neto", False)):
        values = column(sheet, name)
        assert len(values) > 1 and values == sorted(values, reverse=down), sheet
    assert column("_auditoria_limpieza", "cargados", "conservados") == [(14, 8)]
    bad = write_csv(tmp_path / "bad.csv", LEDGER_COLUMNS, [(1, "2024-13-01", *DIRTY_LINES[0][2:])])
    with pytest.raises(Exception, match="Not a date"):
        report_run.csv_treasury_report(spark, bad, files[1], root, "2024-02-07")
    assert not os.path.exists(f"{root}/2024-02-07")


def small_ledger(spark, seed, count):
    """Movements of few payers and amounts, so that many agree; some repeat, lack a field or are worth nothing."""
    draw = random.Random(seed)
    rows = [(
        draw.randrange(1, count), DAY + dt.timedelta(draw.randrange(40)), draw.choice([1, 1, 1, 2, None]), draw.choice(["ingreso", "egreso"] * 5 + ["x", None]),
        D(draw.choice(["0.01", "5.00", "5.00", "7.30", "0.00", "-5.00"])), draw.choice(["PEN"] * 9 + [None]), draw.choice(["Straße 1", " STRASSE  1", "Alfa", None]), None,
    ) for _ in range(count)]
    rows += rows[:9]
    return rows, spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_new_ids_lie_above_all_in_use(spark):
    lines = landed(spark, [(None, *DIRTY_LINES[0][1:]), (50, *DIRTY_LINES[1][1:]), (None, *DIRTY_LINES[2][1:])])
    stored = spark.createDataFrame([(70, DAY, 1, "ingreso", D("1.00"), "PEN", None, None)], LEDGER_SCHEMA)
    rows = ingestion.assign_ids(lines, stored).orderBy("linea").collect()
    assert [r.linea for r in rows] == [2, 4] and 70 < rows[0].id_movimiento < rows[1].id_movimiento


def test_only_exact_missing_value_spellings_become_null(spark):
    rows = [(1, "NaN", 1, "N/A", " NA", "null", "na", "<NA>")]
    found = landed_source.read_movements(landed(spark, rows)).first()
    assert (found.fecha, found.tipo_operacion, found.monto, found.moneda, found.contraparte, found.descripcion) == (None, None, " NA", None, "na", None)


def test_created_tables_take_movements(spark, tmp_path):
    tables.create_tables(spark, str(tmp_path), "tesoreria_prueba")
    tables.create_tables(spark, str(tmp_path), "tesoreria_prueba")
    tables.catalog_from_mapping(spark, {2: "Dos", 1: "Uno"}).write.insertInto("tesoreria_prueba.productos")
    assert [tuple(r) for r in spark.table("tesoreria_prueba.productos").orderBy("producto_id").collect()] == [(1, "Uno"), (2, "Dos")]
    assert spark.table("tesoreria_prueba.movimientos").columns == list(LEDGER_COLUMNS)
