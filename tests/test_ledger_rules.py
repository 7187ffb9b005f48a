"""Rules with results worked out by hand: parsing, balances, trends, branches, interrupted loads, outputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from caudal.functions.money import parse_amount
from caudal.operators.cleaning import classify_lines, clean_ledger
from caudal.plans import analytics, distribution
from caudal.schema import LEDGER_SCHEMA
from caudal.session import OUTPUT_ROOT_CONF, job_folder, output_root
from caudal.streaming.landed_stream import StreamDailyFlow
from tests.fixtures import catalog, landed

JAN = [dt.date(2024, 1, day) for day in range(1, 6)]


def ledger(spark, rows):
    """Stored rows from (date, direction, amount, counterparty), in soles and product 1."""
    return spark.createDataFrame(
        [(i, day, 1, way, None if amount is None else D(amount), "PEN", who, None) for i, (day, way, amount, who) in enumerate(rows)],
        LEDGER_SCHEMA,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_an_impossible_date_fails_whatever_the_ansi_setting(spark, ansi):
    lines = landed(spark, [(1, "2024-02-30", 1, "ingreso", "5.00", "PEN", "A", None)])
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="Not a date"):
            clean_ledger(classify_lines(lines), catalog(spark)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_amounts_lose_only_spaces_and_tabs(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), (" 12\t",), ("1e1",)], "t string")
    assert [r[0] for r in texts.select(parse_amount(F.col("t"))).collect()] == [D("12.00"), None, D("12.00"), D("10.00")]


def test_drawdown_dates_skip_days_without_a_balance(spark):
    rows = [(JAN[0], "ingreso", None, "A"), (JAN[2], "egreso", "5", "A"), (JAN[3], "ingreso", "9", "A")]
    found = analytics.liquidity_drawdown(ledger(spark, rows)).where("moneda = 'PEN'").first()
    assert (found.saldo_minimo, found.fecha_minimo, found.fecha_caida) == (D("-5.00"), JAN[2], JAN[2])


def test_trend_of_equal_days_has_no_r2(spark):
    found = analytics.net_flow_trend(ledger(spark, [(day, "ingreso", "0.10", "A") for day in JAN[:3]])).first()
    assert found.r2 is None and found.n_dias == 3


def test_forecast_learns_from_the_whole_history(spark):
    start = dt.date(2020, 1, 1)
    old = [(start + dt.timedelta(days=k), "ingreso", "1000", "A") for k in range(60)]
    end = [(dt.date(2022, 1, 1), "ingreso", "1", "A")]
    with_old = analytics.net_flow_forecast(ledger(spark, old + end), horizon_days=1).first()
    without = analytics.net_flow_forecast(ledger(spark, [(start, "ingreso", "1000", "A"), *end]), horizon_days=1).first()
    assert with_old.flujo_pronosticado != without.flujo_pronosticado


def test_concentration_and_month_ends(spark):
    rows = [(JAN[0], "ingreso", "30", "A"), (JAN[1], "egreso", "10", "B"), (dt.date(2024, 3, 1), "ingreso", "5", "A")]
    found = {r.mes: r for r in analytics.counterparty_concentration(ledger(spark, rows)).collect()}
    assert found["2024-01"].indice_herfindahl == pytest.approx(0.75**2 + 0.25**2) and found["2024-03"].indice_herfindahl == 1
    ends = {r.mes: r.saldo_fin_mes for r in analytics.monthly_liquidity_by_product(ledger(spark, rows)).collect()}
    assert ends == {"2024-01": D("20.00"), "2024-02": D("20.00"), "2024-03": D("25.00")}


def test_small_groups_of_counterparties_are_counted_exactly(spark):
    rows = [(JAN[0], "ingreso", "1", f"name {k % 10}") for k in range(50)]
    assert distribution.approx_distinct_counterparties(ledger(spark, rows)).first().n_contrapartes == 10


def test_an_unreadable_snapshot_fails_the_batch(spark, tmp_path):
    job = StreamDailyFlow(spark, str(tmp_path / "entrada"), str(tmp_path / "s"), catalog(spark))
    clean = clean_ledger(classify_lines(landed(spark, [(1, "2024-01-01", 1, "ingreso", "1.00", "PEN", "A", None)])), catalog(spark))
    job.advance(clean, 0, {})
    job.advance(clean, 1, {})
    assert job.result().first().n_operaciones == 2
    (tmp_path / "s" / "resultados" / job.results.state()["flujo_diario"]["1"] / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        job.advance(clean, 2, {})


def test_outputs_lie_beside_the_folders_of_applications(spark):
    before = spark.conf.get(OUTPUT_ROOT_CONF)
    spark.conf.unset(OUTPUT_ROOT_CONF)
    try:
        own = spark.sparkContext.getCheckpointDir().rstrip("/")
        assert output_root(spark) == own.rpartition("/")[0] + "/caudal"
        assert job_folder(spark, "x", "s3://bucket/data") == job_folder(spark, "x", "s3://bucket/data")
    finally:
        spark.conf.set(OUTPUT_ROOT_CONF, before)
