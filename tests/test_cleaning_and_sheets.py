"""Cleaning stages and report sheets on a small dirty file with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from caudal.operators.cleaning import classify_lines, clean_ledger, cleaning_audit, rejected_lines
from caudal.plans import landed_reports as sheets
from tests.fixtures import DIRTY_LINES, catalog, landed


@pytest.fixture(scope="module")
def clean(spark):
    classified = classify_lines(landed(spark, DIRTY_LINES))
    return clean_ledger(classified, catalog(spark)).cache()


def test_cleaning_keeps_expected_ids(clean):
    assert sorted(r.id_movimiento for r in clean.collect()) == [1, 2, 3, 4, 8, 9, 10, 11]


def test_first_line_decides_even_when_invalid(clean):
    row = clean.where("id_movimiento = 2").first()
    assert (row.tipo_operacion, row.moneda, row.monto) == ("egreso", "PEN", D("400.00"))
    assert clean.where("id_movimiento = 5").count() == 0


def test_audit_counts(spark):
    audit = cleaning_audit(classify_lines(landed(spark, DIRTY_LINES))).first()
    assert tuple(audit) == (14, 12, 9, 8, 6)


def test_rejected_reasons(spark):
    rejected = rejected_lines(classify_lines(landed(spark, DIRTY_LINES)))
    reasons = {(r.id_movimiento, r.monto): r.motivo for r in rejected.collect()}
    assert reasons == {
        (2, "999.00"): "duplicado",
        (5, "70.00"): "duplicado",
        (5, ""): "incompleto",
        (7, "10.00"): "incompleto",
        (12, "20.00"): "incompleto",
        (6, "abc"): "monto_invalido",
    }


def test_daily_report(clean):
    rows = sheets.daily_report(clean).orderBy("moneda", "fecha").collect()
    got = [(str(r.fecha), r.moneda, r.total_ingresos, r.total_egresos, r.flujo_neto, r.n_operaciones, r.saldo_acumulado)
           for r in rows]
    assert got == [
        ("2024-01-29", "PEN", D("1000.00"), D("400.00"), D("600.00"), 2, D("600.00")),
        ("2024-01-30", "PEN", D("0.00"), D("900.00"), D("-900.00"), 1, D("-300.00")),
        ("2024-02-01", "PEN", D("300.00"), D("300.00"), D("0.00"), 2, D("-300.00")),
        ("2024-02-05", "PEN", D("0.00"), D("0.00"), D("-50.00"), 1, D("-350.00")),
        ("2024-01-30", "USD", D("250.50"), D("0.00"), D("250.50"), 1, D("250.50")),
        ("2024-02-05", "USD", D("0.00"), D("99.75"), D("-99.75"), 1, D("150.75")),
    ]


def test_alerts_order_and_balance(clean):
    rows = sheets.liquidity_alerts(clean).collect()
    assert [(str(r.fecha), r.flujo_neto, r.saldo_acumulado) for r in rows] == [
        ("2024-01-30", D("-900.00"), D("-300.00")),
        ("2024-02-05", D("-50.00"), D("-350.00")),
    ]
    assert {r.estado for r in rows} == {"⚠ FLUJO NEGATIVO"}


def test_notice_when_no_alerts(clean):
    out = sheets.alerts_or_notice(sheets.liquidity_alerts(clean.where("moneda = 'USD'"))).collect()
    assert len(out) == 1 and out[0].mensaje == "Sin alertas en el período" and out[0].fecha is None


def test_product_summary_rounds_half_up(clean):
    rows = {(r.nombre_producto, r.moneda): r for r in sheets.product_summary(clean).collect()}
    assert rows[("Repo", "USD")].monto_promedio == D("175.13")
    assert rows[("Overnight", "PEN")].total_egresos == D("1300.00")
    assert all(name is not None for name, _ in rows)


def test_counterparty_ranking_drops_null(clean):
    rows = sheets.counterparty_ranking(clean).collect()
    assert [(r.contraparte, r.n_operaciones, r.volumen_total, r.monto_promedio) for r in rows] == [
        ("Alfa", 2, D("1900.00"), D("950.00")),
        ("Beta", 3, D("750.25"), D("250.08")),
        ("Gamma", 2, D("350.00"), D("175.00")),
    ]


def test_monthly_summary(clean):
    rows = sheets.monthly_summary(clean).orderBy("mes", "moneda").collect()
    assert [(r.mes, r.moneda, r.flujo_neto) for r in rows] == [
        ("2024-01", "PEN", D("-300.00")), ("2024-01", "USD", D("250.50")),
        ("2024-02", "PEN", D("-50.00")), ("2024-02", "USD", D("-99.75")),
    ]


def test_executive_summary(clean):
    s = sheets.executive_summary(clean).first()
    assert (s.fecha_inicio, s.fecha_fin) == (dt.date(2024, 1, 29), dt.date(2024, 2, 5))
    assert (s.total_operaciones, s.dias_operativos, s.alertas) == (8, 4, 2)
    assert (s.pen_ingresos, s.pen_egresos, s.pen_flujo_neto) == (D("1300.00"), D("1600.00"), D("-350.00"))
    assert (s.usd_ingresos, s.usd_egresos, s.usd_flujo_neto) == (D("250.50"), D("99.75"), D("150.75"))


def test_executive_summary_on_empty_ledger(clean):
    s = sheets.executive_summary(clean.limit(0)).first()
    assert s.fecha_inicio is None and s.total_operaciones == 0 and s.pen_ingresos == D("0.00") and s.alertas == 0


def test_summary_text_formatting(clean):
    text = {r.etiqueta: r.valor for r in sheets.executive_summary_text(sheets.executive_summary(clean)).collect()}
    assert text["periodo"] == "2024-01-29 → 2024-02-05"
    assert text["pen_flujo_neto"] == "S/ " + "-350.00".rjust(18)
    assert text["usd_ingresos"] == "$  " + "250.50".rjust(18)
    assert text["total_operaciones"] == "8"


def test_bad_date_fails_even_without_date_columns(spark):
    lines = DIRTY_LINES + [(13, "2024-02-30", 1, "ingreso", "5.00", "PEN", "Alfa", "impossible date")]
    clean = clean_ledger(classify_lines(landed(spark, lines)), catalog(spark))
    with pytest.raises(Exception, match="2024-02-30"):
        sheets.counterparty_ranking(clean).collect()


def test_padded_codes_are_stripped(spark):
    lines = [
        (1, "2024-03-01", 1, "ingreso\t", "1.00", "usd ", "A", None),
        (2, "2024-03-01", 1, "　Egreso", " 2.005 ", "\tPen", "A", None),
    ]
    rows = {r.id_movimiento: r for r in clean_ledger(classify_lines(landed(spark, lines)), catalog(spark)).collect()}
    assert (rows[1].tipo_operacion, rows[1].moneda) == ("ingreso", "USD")
    assert (rows[2].tipo_operacion, rows[2].moneda, rows[2].monto) == ("egreso", "PEN", D("2.01"))


def test_null_ids_form_one_key(spark):
    lines = [(None, "2024-03-01", 1, "ingreso", "1.00", "PEN", "A", None),
             (None, "2024-03-02", 1, "ingreso", "2.00", "PEN", "A", None)]
    rows = clean_ledger(classify_lines(landed(spark, lines)), catalog(spark)).collect()
    assert [(r.id_movimiento, str(r.fecha)) for r in rows] == [(None, "2024-03-01")]


def test_week_crosses_year_end(spark):
    from caudal.functions.dates import week_start
    got = spark.range(1).select(week_start(F.lit("2023-01-01").cast("date")).alias("w")).first().w
    assert got == dt.date(2022, 12, 26)


def test_dropped_lines_with_bad_dates_do_not_fail(spark):
    # Invented lines: the later copies and the bad-amount line carry impossible dates.
    lines = [(None, "2024-03-01", 1, "ingreso", "1.00", "PEN", "A", None),
             (None, "2024-02-30", 1, "ingreso", "2.00", "PEN", "A", None),
             (5, "2024-03-01", 1, "ingreso", "1.00", "PEN", "A", None),
             (5, "2024-13-30", 1, "ingreso", "2.00", "PEN", "A", None),
             (6, "2024-99-01", 1, "ingreso", "abc", "PEN", "A", None)]
    clean = clean_ledger(classify_lines(landed(spark, lines)), catalog(spark))
    assert [r.flujo_neto for r in sheets.daily_report(clean).collect()] == [D("2.00")]
    assert sheets.counterparty_ranking(clean).first().n_operaciones == 1
