"""What landed lines need before they enter the stored ledger (ids, rules, types), and copies of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.dates import month_label, try_parse_iso_date
from caudal.functions.money import parse_amount
from caudal.functions.text import null_if_empty
from caudal.operators.cleaning import classify_lines, last_valid_per_id
from caudal.operators.shares import shared_by_key
from caudal.schema import CURRENCIES, DIRECTIONS, LANDED_ORDER, LEDGER_COLUMNS, LEDGER_SCHEMA, TEXT_WIDTHS
from caudal.sinks.datasets import read_csv_text, write_csv

_SPACE = "[ ]"
_TEXT = ("fecha", "tipo_operacion", "monto", "moneda", "contraparte", "descripcion")


# ----------------------------------------------------------------------------
# Ids
# ----------------------------------------------------------------------------

def assign_ids(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """New unique ids, above every id in use, for landed lines without one.

    Lines are range-sorted by input order and numbered with
    ``monotonically_increasing_id`` (increasing with partition and row, with
    gaps), then shifted above the largest existing id.  The result is
    checkpointed so that every later read sees the same ids.
    """
    in_use = ledger.select("id_movimiento").unionByName(lines.select("id_movimiento"))
    top = in_use.agg(F.coalesce(F.max("id_movimiento"), F.lit(0)).alias("_tope"))
    missing = lines.where(F.col("id_movimiento").isNull()).select(*LANDED_ORDER).orderBy(*LANDED_ORDER)
    numbered = missing.withColumn("_n", F.monotonically_increasing_id())
    ids = numbered.crossJoin(F.broadcast(top)).select(
        *LANDED_ORDER, (F.col("_tope") + 1 + F.col("_n")).alias("id_movimiento")
    )
    return ids.checkpoint()


# ----------------------------------------------------------------------------
# Load rules of the stored tables
# ----------------------------------------------------------------------------

def _typed_for_load(lines: DataFrame) -> DataFrame:
    """Landed lines with empty fields as null (other NA tokens stay text)."""
    return lines.select(
        *[c for c in lines.columns if c not in _TEXT],
        *[null_if_empty(F.col(c)).alias(c) for c in _TEXT],
    )


def load_findings(lines: DataFrame, ledger: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every broken rule of every landed line: (archivo, linea, id_movimiento, regla).

    Rules: id_nulo, id_repetido (the id is on several landed lines),
    id_existente (already stored), fecha_invalida, monto_invalido,
    producto_inexistente, tipo_invalido, moneda_invalida, texto_largo.
    """
    keyed = F.col("id_movimiento").isNotNull()
    # Lines without an id match none; a number by line keeps them from meeting in one task.
    typed = _typed_for_load(lines).withColumn("_parte", F.when(keyed, 0).otherwise(F.xxhash64(*LANDED_ORDER)))
    ids = shared_by_key(lines.where(keyed).select("id_movimiento"), "id_movimiento")
    repeated = ids.groupBy("id_movimiento").agg(F.count(F.lit(1)).alias("_copias"))
    stored = ledger.where(F.col("id_movimiento").isNotNull()).select("id_movimiento").distinct().withColumn("_guardado", F.lit(True))
    id_info = repeated.join(stored, "id_movimiento", "left").withColumn("_parte", F.lit(0).cast("long"))
    products = catalog.where(F.col("producto_id").isNotNull()).select("producto_id").distinct().withColumn("_producto", F.lit(True))
    checked = typed.join(id_info, ["id_movimiento", "_parte"], "left").join(products, "producto_id", "left")
    widths = TEXT_WIDTHS["movimientos"]
    rules = [
        F.when(~keyed, F.lit("id_nulo")),
        F.when(keyed & (F.col("_copias") > 1), F.lit("id_repetido")),
        F.when(keyed & F.coalesce(F.col("_guardado"), F.lit(False)), F.lit("id_existente")),
        F.when(try_parse_iso_date(F.col("fecha")).isNull(), F.lit("fecha_invalida")),
        F.when(parse_amount(F.col("monto"), _SPACE).isNull(), F.lit("monto_invalido")),
        F.when(F.col("producto_id").isNotNull() & F.col("_producto").isNull(), F.lit("producto_inexistente")),
        F.when(F.col("tipo_operacion").isNotNull() & ~F.col("tipo_operacion").isin(*DIRECTIONS), F.lit("tipo_invalido")),
        F.when(F.col("moneda").isNotNull() & ~F.col("moneda").isin(*CURRENCIES), F.lit("moneda_invalida")),
        F.when((F.char_length("contraparte") > widths["contraparte"]) | (F.char_length("descripcion") > widths["descripcion"]),
               F.lit("texto_largo")),
    ]
    broken = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return checked.select(*LANDED_ORDER, "id_movimiento", F.explode(broken).alias("regla"))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Landed lines typed as stored rows (empty fields null, amount rounded to cents)."""
    typed = _typed_for_load(lines)
    return typed.select(
        "id_movimiento",
        try_parse_iso_date(F.col("fecha")).alias("fecha"),
        "producto_id",
        "tipo_operacion",
        parse_amount(F.col("monto"), _SPACE).alias("monto"),
        "moneda",
        "contraparte",
        "descripcion",
    )


# ----------------------------------------------------------------------------
# Upsert, partitioned rewrite and CSV export of the stored ledger
# ----------------------------------------------------------------------------

def upsert_batch(landed: DataFrame) -> DataFrame:
    """The batch of an upsert: the last valid landed line of each non-null id, typed."""
    keyed = landed.where(F.col("id_movimiento").isNotNull())
    return last_valid_per_id(classify_lines(shared_by_key(keyed, "id_movimiento")))


def partition_by_month(ledger: DataFrame, out_path: str) -> DataFrame:
    """Write the ledger partitioned by mes ('yyyy-MM' of fecha), replacing an earlier copy.

    Rows with a null fecha go to the null partition.  Returns (mes, filas),
    read back from the written dataset.
    """
    spark = ledger.sparkSession
    ledger.withColumn("mes", month_label(F.col("fecha"))).write.mode("overwrite").partitionBy("mes").parquet(out_path)
    schema = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("mes", T.StringType())])
    written = spark.read.schema(schema).parquet(out_path)
    return written.groupBy("mes").agg(F.count(F.lit(1)).alias("filas"))


def export_csv(ledger: DataFrame, out_path: str) -> DataFrame:
    """Write the ledger as headered CSV text in date order and return it read back as text."""
    text = ledger.select(
        F.col("id_movimiento").cast("string").alias("id_movimiento"),
        F.date_format("fecha", "yyyy-MM-dd").alias("fecha"),
        F.col("producto_id").cast("string").alias("producto_id"),
        "tipo_operacion",
        F.col("monto").cast("string").alias("monto"),
        "moneda", "contraparte", "descripcion",
        F.col("fecha").alias("_orden_fecha"),
        F.col("id_movimiento").alias("_orden_id"),
    )
    ordered = text.orderBy(F.asc_nulls_last("_orden_fecha"), F.asc_nulls_last("_orden_id")).drop("_orden_fecha", "_orden_id")
    write_csv(ordered, out_path)
    return read_csv_text(ledger.sparkSession, out_path, list(LEDGER_COLUMNS))


EXPORT_MOVEMENTS_CSV_SQL = """
SELECT CAST(id_movimiento AS VARCHAR) AS id_movimiento, strftime(fecha, '%Y-%m-%d') AS fecha,
       CAST(producto_id AS VARCHAR) AS producto_id, tipo_operacion, CAST(monto AS VARCHAR) AS monto, moneda,
       contraparte, descripcion
FROM movimientos
"""

PARTITION_LEDGER_BY_MONTH_SQL = """
SELECT strftime(fecha, '%Y-%m') AS mes, COUNT(*) AS filas FROM movimientos GROUP BY 1
"""
