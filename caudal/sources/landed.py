"""Landed movement lines: missing-value spellings become null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.text import null_if_na_token

TEXT_FIELDS = ("fecha", "tipo_operacion", "monto", "moneda", "contraparte", "descripcion")
"""Landed text fields that may carry a missing-value spelling."""

READ_COLUMNS = (
    "archivo",
    "linea",
    "id_movimiento",
    "fecha",
    "producto_id",
    "tipo_operacion",
    "monto",
    "moneda",
    "contraparte",
    "descripcion",
    "recibido",
)


def read_movements(lines: DataFrame) -> DataFrame:
    """Landed lines with every field exactly equal to an NA token turned into null.

    Matching is exact (no trimming or case folding); nothing else changes.
    ``archivo`` is the file path and never a token.
    """
    exprs = []
    for name in READ_COLUMNS:
        col = F.col(name)
        exprs.append(null_if_na_token(col).alias(name) if name in TEXT_FIELDS else col)
    return lines.select(*exprs)
