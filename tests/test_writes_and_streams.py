"""Jobs that write: round trips, replacement, all-or-nothing loads and streams that restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caudal.operators.cleaning import classify_lines, clean_ledger
from caudal.plans import ingestion, landed_reports, report_run
from caudal.schema import LEDGER_SCHEMA
from caudal.streaming import landed_stream
from tests.fixtures import DIRTY_LINES, catalog, landed


def _stored(spark, rows):
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


STORED = [
    (1, dt.date(2024, 1, 2), 1, "ingreso", D("10.00"), "PEN", "Padded ", 'Has "quotes", and commas'),
    (2, dt.date(2024, 1, 1), 2, "egreso", D("-5.50"), "USD", " lead", "line\nbreak"),
    (2, dt.date(2024, 1, 1), 2, "egreso", D("-5.50"), "USD", " lead", "line\nbreak"),
    (3, None, None, None, None, None, None, None),
]


def test_csv_export_round_trip(spark, tmp_path):
    back = ingestion.export_csv(_stored(spark, STORED), str(tmp_path / "csv")).collect()
    got = sorted(tuple(r) for r in back if r.id_movimiento != "3")
    assert got == [
        ("1", "2024-01-02", "1", "ingreso", "10.00", "PEN", "Padded ", 'Has "quotes", and commas'),
        ("2", "2024-01-01", "2", "egreso", "-5.50", "USD", " lead", "line\nbreak"),
        ("2", "2024-01-01", "2", "egreso", "-5.50", "USD", " lead", "line\nbreak"),
    ]
    assert [r for r in back if r.id_movimiento == "3"][0].fecha is None
    header = open(sorted((tmp_path / "csv").glob("part-*.csv"))[0], encoding="utf-8").readline().strip()
    assert header == "id_movimiento,fecha,producto_id,tipo_operacion,monto,moneda,contraparte,descripcion"


def test_csv_export_is_in_date_order(spark, tmp_path):
    rows = [(k, dt.date(2024, 1, 1) + dt.timedelta(days=k * 7 % 90), 1, "ingreso", D("1.00"), "PEN", None, None) for k in range(90)]
    ingestion.export_csv(_stored(spark, [*rows, STORED[3]]).repartition(5), str(tmp_path / "csv"))
    lines = [line for part in sorted((tmp_path / "csv").glob("part-*.csv")) for line in part.read_text().splitlines()[1:]]
    dates = [line.split(",")[1] for line in lines]
    assert dates == [*sorted(date for date in dates if date), ""]


def test_partition_by_month_replaces(spark, tmp_path):
    out = str(tmp_path / "por_mes")
    first = dict(ingestion.partition_by_month(_stored(spark, STORED), out).collect())
    assert first == {"2024-01": 3, None: 1}
    again = dict(ingestion.partition_by_month(_stored(spark, STORED[:1]), out).collect())
    assert again == {"2024-01": 1}


def test_treasury_report_writes_and_replaces(spark, tmp_path):
    root = str(tmp_path / "reportes")
    counts = dict(report_run.treasury_report(spark, landed(spark, DIRTY_LINES), catalog(spark), root, "2024-02-06").collect())
    assert counts == {"flujo_diario": 6, "resumen_mensual": 4, "por_producto": 5, "top_contrapartes": 3,
                      "alertas_liquidez": 2, "data_completa": 8}
    again = dict(report_run.treasury_report(spark, landed(spark, DIRTY_LINES[:2]), catalog(spark), root, "2024-02-06").collect())
    assert again["data_completa"] == 2 and again["alertas_liquidez"] == 1
    notice = spark.read.parquet(f"{root}/2024-02-06/alertas_liquidez").first()
    assert notice.mensaje == "Sin alertas en el período"


def test_treasury_report_writes_nothing_on_bad_date(spark, tmp_path):
    root = str(tmp_path / "reportes")
    lines = DIRTY_LINES + [(13, "2024-13-01", 1, "ingreso", "5.00", "PEN", "Alfa", "bad month")]
    with pytest.raises(Exception):
        report_run.treasury_report(spark, landed(spark, lines), catalog(spark), root, "2024-02-06")
    assert not os.path.exists(os.path.join(root, "2024-02-06"))


def _land(folder, name, lines, arrived, seq):
    # Invented landed lines, one file per call, with its arrival time as modification time.
    schema = pa.schema([("id_movimiento", pa.int64()), ("fecha", pa.string()), ("producto_id", pa.int32()),
                        ("tipo_operacion", pa.string()), ("monto", pa.string()), ("moneda", pa.string()),
                        ("contraparte", pa.string()), ("descripcion", pa.string()), ("archivo", pa.string()),
                        ("linea", pa.int64()), ("recibido", pa.timestamp("us", tz="UTC"))])
    cols = list(zip(*[(*line, name, i + 2, arrived) for i, line in enumerate(lines)]))
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, schema)], schema=schema)
    target = os.path.join(folder, f"{seq:04d}.parquet")
    pq.write_table(table, target)
    stamp = arrived.timestamp()
    os.utime(target, (stamp, stamp))


FILES = [
    [(1, "2024-01-02", 1, "ingreso", "100.00", "PEN", "A", None), (2, "2024-01-02", 1, "egreso", "bad", "PEN", "A", None)],
    [(2, "2024-01-03", 1, "egreso", "40.00", "PEN", "A", None), (3, "2024-01-03", 2, "egreso", "300.00", "PEN", "B", None)],
    [(4, "2023-12-01", 1, "ingreso", "500.00", "PEN", "C", None), (1, "2024-01-04", 1, "egreso", "9.00", "PEN", "A", None),
     (None, "2024-01-04", 1, "egreso", "1.00", "USD", "A", None)],
]


def _stream_case(spark, tmp_path, job_cls, **extra):
    landing = tmp_path / "entrada"
    landing.mkdir()
    base = dt.datetime(2024, 1, 5, 9, tzinfo=dt.timezone.utc)
    _land(str(landing), "f0.csv", FILES[0], base, 0)
    job = job_cls(spark, str(landing), str(tmp_path / "estado"), catalog(spark), max_files_per_trigger=1, **extra)
    job.run()
    for seq in (1, 2):
        _land(str(landing), f"f{seq}.csv", FILES[seq], base + dt.timedelta(hours=seq), seq)
    job.run()
    lines = [(*l, f"f{i}.csv", j + 2, base + dt.timedelta(hours=i)) for i, f in enumerate(FILES) for j, l in enumerate(f)]
    from caudal.schema import LANDED_SCHEMA
    batch_clean = clean_ledger(classify_lines(spark.createDataFrame(lines, LANDED_SCHEMA)), catalog(spark))
    return job, batch_clean


def test_stream_running_balance_equals_batch_after_restart(spark, tmp_path):
    job, clean = _stream_case(spark, tmp_path, landed_stream.StreamRunningBalance)
    want = sorted(landed_reports.daily_report(clean).collect())
    assert sorted(job.result().collect()) == want
    stored = job.results.state()
    assert sorted(job.results.read_parts(stored["reporte_diario"], landed_reports.daily_report(clean).schema).collect()) == want
    assert len(stored["flujo_diario"]) <= 2  # earlier snapshots are dropped


def test_stream_alerts_withdrawn_by_later_files(spark, tmp_path):
    job, clean = _stream_case(spark, tmp_path, landed_stream.StreamLiquidityAlerts)
    assert sorted(job.result().collect()) == sorted(landed_reports.liquidity_alerts(clean).collect())


def test_stream_late_rows_quarantined(spark, tmp_path):
    job, clean = _stream_case(spark, tmp_path, landed_stream.StreamLateQuarantine)
    assert [r.id_movimiento for r in job.quarantine().collect()] == [4]
    on_time = clean.where("id_movimiento IS NULL OR id_movimiento <> 4")
    assert sorted(job.result().collect()) == sorted(landed_reports.daily_flow(on_time).collect())
