"""CSV files go through the same cleaning as landed lines; the files are made up for the tests."""

from __future__ import annotations

import pytest

from caudal.operators.cleaning import classify_lines, clean_ledger
from caudal.plans import landed_reports
from caudal.schema import LEDGER_COLUMNS
from caudal.sources.csv_files import read_catalog_csv, read_movement_csv
from tests.fixtures import CATALOG, DIRTY_LINES, catalog, landed
from tests.helpers import as_rows


def _write(path, header, rows):
    lines = [",".join("NA" if v is None else str(v) for v in row) for row in rows]
    path.write_text("\n".join([",".join(header), *lines]) + "\n", encoding="utf-8")
    return str(path)


def test_daily_report_from_csv_equals_that_from_landed_lines(spark, tmp_path):
    movements = read_movement_csv(spark, _write(tmp_path / "mov.csv", LEDGER_COLUMNS, DIRTY_LINES))
    products = read_catalog_csv(spark, _write(tmp_path / "prod.csv", ("producto_id", "nombre_producto"), CATALOG))
    got = landed_reports.daily_report(clean_ledger(classify_lines(movements), products)).collect()
    want = landed_reports.daily_report(clean_ledger(classify_lines(landed(spark, DIRTY_LINES)), catalog(spark))).collect()
    assert want and as_rows(got) == as_rows(want)


def test_csv_columns_are_found_by_name_and_bad_ids_fail(spark, tmp_path):
    turned = [row[::-1] for row in DIRTY_LINES]
    movements = read_movement_csv(spark, _write(tmp_path / "turned.csv", LEDGER_COLUMNS[::-1], turned))
    assert [r.id_movimiento for r in movements.orderBy("linea").collect()] == [row[0] for row in DIRTY_LINES]
    bad = read_movement_csv(spark, _write(tmp_path / "bad.csv", LEDGER_COLUMNS, [("x1", *DIRTY_LINES[0][1:])]))
    with pytest.raises(Exception, match="id_movimiento is not a whole number: x1"):
        bad.collect()
