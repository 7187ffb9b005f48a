"""CSV files of movements and products as the branches and the treasury exchange them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import null_if_na_token
from caudal.schema import LANDED_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _whole_number(name: str, kind: str) -> Column:
    """A numeric field; a missing-value spelling is null, any other text fails the job."""
    text = null_if_na_token(F.col(name))
    wrong = F.raise_error(F.concat(F.lit(f"{name} is not a whole number: "), text)).cast(kind)
    return F.coalesce(text.try_cast(kind), F.when(text.isNotNull(), wrong))


def read_csv_fields(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV files with every field as text, exactly as written."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def read_movement_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered movement CSV files as landed lines, ready for the cleaning.

    Fields are matched to columns through the header.  ``archivo`` is the file
    path, ``linea`` rises with the position in the file (one task reads a
    file, so the order holds, but numbers have gaps) and ``recibido`` is the
    time the file was last written.
    """
    raw = read_csv_fields(spark, path)
    made = {
        "id_movimiento": _whole_number("id_movimiento", "bigint"),
        "producto_id": _whole_number("producto_id", "int"),
        "archivo": F.col("_metadata.file_path"),
        "linea": F.monotonically_increasing_id(),
        "recibido": F.col("_metadata.file_modification_time"),
    }
    return raw.select(*(made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue from CSV (producto_id, nombre_producto)."""
    raw = read_csv_fields(spark, path)
    return raw.select(
        _whole_number("producto_id", "int").alias("producto_id"),
        null_if_na_token(F.col("nombre_producto")).alias("nombre_producto"),
    )
