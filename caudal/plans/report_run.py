"""The treasury report run: movements and catalogue in, six datasets out."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.dates import parse_iso_date
from caudal.operators.cleaning import classify_lines, clean_ledger, cleaning_audit
from caudal.plans.landed_reports import daily_totals, report_sheets, summary_from_daily
from caudal.sinks.datasets import kept_table, write_dataset, write_sorted, written_rows
from caudal.sources.csv_files import read_catalog_csv, read_movement_csv


def treasury_report(spark: SparkSession, landed: DataFrame, catalog: DataFrame, out_root: str,
                    run_date: str | None = None) -> DataFrame:
    """Clean the landed lines and write the report datasets under out_root/run_date.

    The lines are classified once and kept as a table.  Every date of a kept
    line is parsed on the way, so a bad date fails the run with nothing
    written.  The sheets about days and months come from one table of daily
    totals.  Each dataset replaces the one of an earlier run of the same date,
    and its rows stand in the order of the report.  The executive summary and
    cleaning audit are written beside them as ``_resumen_ejecutivo`` and
    ``_auditoria_limpieza``.  Returns (hoja, filas).
    """
    run_date = run_date or dt.date.today().isoformat()
    parsed = F.when(F.col("motivo").isNull(), parse_iso_date(F.col("fecha")))
    classified = kept_table(classify_lines(landed).withColumn("fecha_valor", parsed), "clasificadas")
    clean = clean_ledger(classified, catalog)
    daily = kept_table(daily_totals(clean), "totales_diarios")
    run_dir = f"{out_root.rstrip('/')}/{run_date}"

    def write(sheet: tuple[str, tuple[DataFrame, list]]) -> tuple[str, int]:
        name, (df, order) = sheet
        if order:
            write_sorted(df, f"{run_dir}/{name}", order)
        else:
            write_dataset(df, f"{run_dir}/{name}")
        return name, written_rows(spark, f"{run_dir}/{name}")

    sheets = report_sheets(clean, daily)
    extra = {"_resumen_ejecutivo": (summary_from_daily(daily), []), "_auditoria_limpieza": (cleaning_audit(classified), [])}
    # The datasets don't depend on each other, and most are too small to fill a cluster.
    with ThreadPoolExecutor(len(sheets) + len(extra)) as pool:
        counts = list(pool.map(write, {**sheets, **extra}.items()))[:len(sheets)]
    return spark.createDataFrame(counts, "hoja string, filas bigint")


def csv_treasury_report(spark: SparkSession, movements_path: str, catalog_path: str, out_root: str,
                        run_date: str | None = None) -> DataFrame:
    """The whole report run over CSV files of movements and products; returns its full-data sheet.

    Files of movements are taken in the order of their paths, lines in the
    order of the file.
    """
    run_date = run_date or dt.date.today().isoformat()
    lines, catalog = read_movement_csv(spark, movements_path), read_catalog_csv(spark, catalog_path)
    treasury_report(spark, lines, catalog, out_root, run_date)
    return spark.read.parquet(f"{out_root.rstrip('/')}/{run_date}/data_completa")
