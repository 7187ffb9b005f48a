"""Product catalogue joins.

The joins carry no hint: Spark broadcasts the catalogue while it is below its
size threshold, and shuffles both sides beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def names_by_id(catalog: DataFrame) -> DataFrame:
    """One row per producto_id with its smallest name (null when it has none)."""
    return catalog.groupBy("producto_id").agg(F.min("nombre_producto").alias("nombre_producto"))


def distinct_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with exact repeats counted once; an id with several names keeps each."""
    return catalog.select("producto_id", "nombre_producto").distinct()


def with_product_name(df: DataFrame, catalog: DataFrame, how: str = "left", one_name_per_id: bool = True) -> DataFrame:
    """Attach nombre_producto by producto_id.

    ``how='left'`` keeps every movement (null name when the id is unknown);
    ``how='inner'`` keeps only movements of catalogued ids.  With
    ``one_name_per_id`` an id takes its smallest name; otherwise an id with
    several names matches each of them.
    """
    names = names_by_id(catalog) if one_name_per_id else distinct_catalog(catalog)
    names = names.where(F.col("producto_id").isNotNull())
    return df.join(names, on="producto_id", how=how)
