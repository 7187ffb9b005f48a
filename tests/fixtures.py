"""Small inputs built by the tests.

The movement lines below are invented for the tests; they mimic landed CSV
lines with padded codes, repeated ids, missing values and a bad amount.
"""

from __future__ import annotations

import datetime as dt

from caudal.schema import CATALOG_SCHEMA, LANDED_SCHEMA

CATALOG = [
    (1, "Depósito a Plazo"),
    (2, "Overnight"),
    (3, "Cuenta Corriente"),
    (4, "Repo"),
    (5, "Línea de Crédito"),
]

# (id, fecha, producto_id, tipo, monto, moneda, contraparte, descripcion)
DIRTY_LINES = [
    (1, "2024-01-29", 1, "ingreso", "1000.00", "PEN", "Alfa", "plain row"),
    (2, "2024-01-29", 2, " EGRESO ", "400.00", " pen ", "Beta", "needs normalising"),
    (2, "2024-01-29", 2, "egreso", "999.00", "PEN", "Beta", "later duplicate"),
    (3, "2024-01-30", 2, "egreso", "900.00", "PEN", "Alfa", "negative day"),
    (4, "2024-01-30", 4, "ingreso", "250.50", "USD", "Beta", "second currency"),
    (5, "2024-01-31", 1, "ingreso", "", "PEN", "Alfa", "null amount"),
    (5, "2024-01-31", 1, "ingreso", "70.00", "PEN", "Alfa", "valid duplicate of an invalid row"),
    (6, "2024-01-31", 3, "egreso", "abc", "PEN", "Alfa", "unparseable amount"),
    (7, "", 3, "egreso", "10.00", "PEN", "Alfa", "null date"),
    (8, "2024-02-01", 9, "ingreso", "300.00", "PEN", "Gamma", "orphan product"),
    (9, "2024-02-01", 3, "egreso", "300.00", "PEN", None, "null counterparty and zero-net day"),
    (10, "2024-02-05", 5, "traspaso", "50.00", "PEN", "Gamma", "unknown direction"),
    (11, "2024-02-05", 4, "egreso", "99.75", "USD", "Beta", "negative USD day and rounding tie"),
    (12, "2024-02-05", 1, "ingreso", "20.00", "NA", "Alfa", "NA token as currency"),
]


def landed(spark, lines, file_name: str = "entrada/mov_20240206T090000_0000.csv", arrived=None):
    """Landed lines of one file, numbered from line 2 (line 1 is the header)."""
    arrived = arrived or dt.datetime(2024, 2, 6, 9, 0, 0)
    rows = [(*line, file_name, i + 2, arrived) for i, line in enumerate(lines)]
    ordered = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10]) for r in rows]
    return spark.createDataFrame(ordered, LANDED_SCHEMA)


def catalog(spark, rows=CATALOG):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
