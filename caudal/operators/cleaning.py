"""Cleaning of landed movement lines into the clean ledger.

Stages, in order, over lines in input order (archivo, linea):

1. keep the first line of each id_movimiento (all null ids form one key),
   even if that line is dropped later;
2. drop lines with a null fecha, monto, tipo_operacion or moneda;
3. drop lines whose amount is not a decimal number or overflows
   decimal(15,2) after rounding to cents;
4. parse fecha as an ISO date; an unparseable date fails the job.

Every line is classified once with the stage that removes it (``motivo``),
so the clean ledger, the quarantine list and the audit counts come from one
plan and always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.dates import parse_iso_date
from caudal.functions.money import parse_amount, signed_amount
from caudal.functions.text import null_if_na_token, strip_unicode
from caudal.operators.catalog import with_product_name
from caudal.schema import LANDED_ORDER, LEDGER_COLUMNS

DUPLICATE = "duplicado"
INCOMPLETE = "incompleto"
BAD_AMOUNT = "monto_invalido"
REQUIRED = ("fecha", "monto", "tipo_operacion", "moneda")


UNKEYED_PARTS = 64
"""Parts that the rows without a key are ranked in, so that no task gets them all."""


def mark_first(lines: DataFrame, key: str = "id_movimiento", order=LANDED_ORDER, flag: str = "es_primera") -> DataFrame:
    """Add a boolean ``flag``: the row is the first of its key in ``order``.

    All rows are ranked in one pass.  Those with a null key form one key, but
    are spread over several window partitions; the first of them all comes from
    a scan of only the key and the order of these rows.
    """
    position = F.struct(*order)
    first_unkeyed = lines.where(F.col(key).isNull()).agg(F.min(position)).scalar()
    part = F.when(position == first_unkeyed, 0).otherwise(1 + F.pmod(F.xxhash64(*order), F.lit(UNKEYED_PARTS)))
    parted = lines.withColumn("_parte", F.when(F.col(key).isNotNull(), 0).otherwise(part))
    rank = F.row_number().over(Window.partitionBy(key, "_parte").orderBy(*order))
    return parted.withColumn(flag, (rank == 1) & (F.col("_parte") == 0)).drop("_parte")


def classify_lines(raw_lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Landed lines with NA tokens nulled, the parsed amount and the removal stage.

    Output columns: the landed columns with NA tokens as null, ``monto_crudo``
    (the amount text as landed), ``importe`` (decimal(15,2) or null) and
    ``motivo`` (null for a kept line, else 'duplicado', 'incompleto' or
    'monto_invalido', the earliest stage that drops it).  With
    ``deduplicate=False`` every line is taken as the first of its id (the
    caller has already kept one line per id, as the streaming jobs do).
    """
    nulled = {c: null_if_na_token(F.col(c)) for c in REQUIRED + ("contraparte", "descripcion")}
    missing = F.lit(False)
    for c in REQUIRED:
        missing = missing | nulled[c].isNull()
    lines = raw_lines.select(
        *[c for c in raw_lines.columns if c not in nulled],
        F.col("monto").alias("monto_crudo"),
        *[col.alias(c) for c, col in nulled.items()],
        parse_amount(nulled["monto"]).alias("importe"),
        missing.alias("_incompleto"),
    )
    marked = mark_first(lines) if deduplicate else lines.withColumn("es_primera", F.lit(True))
    motivo = (
        F.when(~F.col("es_primera"), F.lit(DUPLICATE))
        .when(F.col("_incompleto"), F.lit(INCOMPLETE))
        .when(F.col("importe").isNull(), F.lit(BAD_AMOUNT))
    )
    return marked.select(*[c for c in marked.columns if c not in ("es_primera", "_incompleto")], motivo.alias("motivo"))


def normalized_direction(col: Column) -> Column:
    return F.lower(strip_unicode(col))


def normalized_currency(col: Column) -> Column:
    return F.upper(strip_unicode(col))


def typed_movements(kept: DataFrame, keep: tuple = (), gate: Column | None = None) -> DataFrame:
    """Kept lines typed and normalised into the eight ledger columns.

    A date that cannot be parsed fails the job.  The
    filter on the parsed date keeps the parse in every plan, even when a
    report reads no date column.  The parse sits behind ``gate`` (by default
    "the line was kept", ``motivo`` is null): a predicate on a column
    computed after the deduplication cannot be pushed below it, so lines
    dropped by an earlier stage are never parsed.
    """
    gate = F.col("motivo").isNull() if gate is None else gate
    typed = kept.select(
        F.col("id_movimiento"),
        F.when(gate, parse_iso_date(F.col("fecha"))).alias("fecha"),
        F.col("producto_id"),
        normalized_direction(F.col("tipo_operacion")).alias("tipo_operacion"),
        F.col("importe").alias("monto"),
        normalized_currency(F.col("moneda")).alias("moneda"),
        F.col("contraparte"),
        F.col("descripcion"),
        *[F.col(c) for c in keep],
    )
    return typed.where(F.col("fecha").isNotNull())


def clean_ledger(classified: DataFrame, catalog: DataFrame, keep: tuple = ()) -> DataFrame:
    """The clean ledger: kept lines, typed, with nombre_producto and monto_neto.

    ``keep`` names landed columns (such as archivo or recibido) to carry along.
    """
    ledger = typed_movements(classified.where(F.col("motivo").isNull()), keep)
    ledger = with_product_name(ledger, catalog, how="left")
    return ledger.select(
        *LEDGER_COLUMNS,
        "nombre_producto",
        signed_amount(F.col("tipo_operacion"), F.col("monto")).alias("monto_neto"),
        *keep,
    )


def cleaning_audit(classified: DataFrame) -> DataFrame:
    """One row of line counts: loaded, after each stage, kept and removed."""
    motivo = F.col("motivo")
    counts = classified.agg(
        F.count(F.lit(1)).alias("cargados"),
        F.count(F.when(motivo.isNull() | (motivo != DUPLICATE), 1)).alias("tras_duplicados"),
        F.count(F.when(motivo.isNull() | (motivo == BAD_AMOUNT), 1)).alias("tras_nulos"),
        F.count(F.when(motivo.isNull(), 1)).alias("conservados"),
    )
    return counts.select(
        "cargados", "tras_duplicados", "tras_nulos", "conservados",
        (F.col("cargados") - F.col("conservados")).alias("eliminados"),
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Every removed line with the earliest stage that removed it."""
    return classified.where(F.col("motivo").isNotNull()).select(
        "archivo", "linea", "id_movimiento", F.col("monto_crudo").alias("monto"), "motivo"
    )


def last_valid_per_id(classified: DataFrame) -> DataFrame:
    """Of the lines that pass stages 2 and 3, the last of each non-null id in input order.

    This is the batch of an upsert: the latest landed version of a movement
    replaces older ones.  Lines are typed as in the clean ledger.
    """
    valid = classified.where(F.col("id_movimiento").isNotNull() & F.col("importe").isNotNull())
    for c in REQUIRED:
        valid = valid.where(F.col(c).isNotNull())
    rank = F.row_number().over(Window.partitionBy("id_movimiento").orderBy(*[F.desc(c) for c in LANDED_ORDER]))
    latest = valid.withColumn("_rn", rank).where("_rn = 1")
    return typed_movements(latest, gate=F.col("_rn") == 1)
