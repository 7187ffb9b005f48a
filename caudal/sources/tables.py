"""Read the Parquet tables of a ledger folder.

A ledger folder holds ``movimientos`` (the stored, typed ledger),
``productos`` (the product catalogue) and ``movimientos_crudos`` (landed CSV
lines as received), one Parquet dataset each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.schema import CATALOG_SCHEMA, LANDED_SCHEMA, LEDGER_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of the folder."""
    return spark.read.parquet(table_path(data_dir, name))


def stored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ledger ``movimientos`` with its eight typed columns."""
    return read_table(spark, data_dir, "movimientos").select(*LEDGER_COLUMNS)


def read_ledger_at(spark: SparkSession, path: str) -> DataFrame:
    """A stored ledger kept at an explicit path."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalogue ``productos``."""
    return read_table(spark, data_dir, "productos").select(*CATALOG_SCHEMA.fieldNames())


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed movement lines ``movimientos_crudos`` exactly as received."""
    return read_table(spark, data_dir, "movimientos_crudos").select(*LANDED_SCHEMA.fieldNames())


def catalog_from_mapping(spark: SparkSession, mapping: dict[int, str]) -> DataFrame:
    """Build a catalogue DataFrame from an id-to-name mapping."""
    return spark.createDataFrame(sorted(mapping.items()), CATALOG_SCHEMA)


LEDGER_DDL = (
    "id_movimiento BIGINT, fecha DATE, producto_id INT, tipo_operacion VARCHAR(10), monto DECIMAL(15,2), "
    "moneda VARCHAR(3), contraparte VARCHAR(50), descripcion VARCHAR(100)"
)
CATALOG_DDL = "producto_id INT, nombre_producto VARCHAR(50)"


def create_tables(spark: SparkSession, root: str, database: str = "tesoreria") -> None:
    """Register the two stored tables as Parquet tables at root/<name>, if absent.

    Keys, not-null, domain and foreign-key rules are not enforced by Parquet
    tables; ``operators.validation`` and the load jobs check them instead.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, ddl in (("productos", CATALOG_DDL), ("movimientos", LEDGER_DDL)):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{root.rstrip('/')}/{name}'"
        )
