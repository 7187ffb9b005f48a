"""Column names, types and fixed labels of the ledger data model.

Column names stay in Spanish because they are the data interface shared with
the files and tables the treasury exchanges; function names are English.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
"""Stored amount type: at most 13 integer digits and cents."""

REPORT_MONEY = T.DecimalType(38, 2)
"""Type of every reported money total."""

# Direction and currency codes of a well-formed movement.
INFLOW = "ingreso"
OUTFLOW = "egreso"
DIRECTIONS = (INFLOW, OUTFLOW)
PEN = "PEN"
USD = "USD"
CURRENCIES = (PEN, USD)

# Declared text widths of the stored tables (characters).
TEXT_WIDTHS = {
    "movimientos": {"tipo_operacion": 10, "moneda": 3, "contraparte": 50, "descripcion": 100},
    "productos": {"nombre_producto": 50},
}

# Labels written into report rows.
ALERT_LABEL_REPORT = "⚠ FLUJO NEGATIVO"
ALERT_LABEL_SQL = "⚠ ALERTA: Flujo negativo"
NO_ALERTS_NOTICE = "Sin alertas en el período"

LEDGER_COLUMNS = (
    "id_movimiento",
    "fecha",
    "producto_id",
    "tipo_operacion",
    "monto",
    "moneda",
    "contraparte",
    "descripcion",
)
"""The eight data columns of a movement, in file order."""

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("id_movimiento", T.LongType()),
        T.StructField("fecha", T.DateType()),
        T.StructField("producto_id", T.IntegerType()),
        T.StructField("tipo_operacion", T.StringType()),
        T.StructField("monto", MONEY),
        T.StructField("moneda", T.StringType()),
        T.StructField("contraparte", T.StringType()),
        T.StructField("descripcion", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("producto_id", T.IntegerType()),
        T.StructField("nombre_producto", T.StringType()),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("id_movimiento", T.LongType()),
        T.StructField("fecha", T.StringType()),
        T.StructField("producto_id", T.IntegerType()),
        T.StructField("tipo_operacion", T.StringType()),
        T.StructField("monto", T.StringType()),
        T.StructField("moneda", T.StringType()),
        T.StructField("contraparte", T.StringType()),
        T.StructField("descripcion", T.StringType()),
        T.StructField("archivo", T.StringType()),
        T.StructField("linea", T.LongType()),
        T.StructField("recibido", T.TimestampType()),
    ]
)
"""Landed movement lines: text fields exactly as received plus file, line and arrival time."""

LANDED_ORDER = ("archivo", "linea")
"""Input order of landed lines: file names sort by arrival, then line number."""
