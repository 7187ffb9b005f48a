"""Landed movement files as a stream: first line per id, then per-batch results.

Pipeline:

1. ``readStream`` of the landing folder (Parquet files of landed lines),
   files taken in arrival order (modification time), a bounded number per
   micro-batch.
2. A streaming aggregation by ``id_movimiento`` keeps the first line of each id
   and when its lines arrived.  An id whose lines all came with the current
   micro-batch is new and its first line goes on; later lines of an id are
   dropped, also after a restart.  Lines without an id are one id; each task
   hands on only the first of its own.  The state lies in the query's
   checkpoint, kept by RocksDB.
3. ``foreachBatch`` cleans the first lines (the later stages of the batch
   cleaning) and maintains the outputs of the job.

Results are stored in ``StoredTables`` under the number of their micro-batch.
A batch that runs again after a stop replaces what it had written, so every
line counts exactly once.  Running results are the last snapshot plus the
batch's change, added up per (fecha, moneda), which stays bounded by the
calendar.  Balances and alerts are computed from the new snapshot, so a late
line updates every later balance and can withdraw an alert.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.dates import utc_date
from caudal.operators.cleaning import classify_lines, clean_ledger
from caudal.operators.shares import shared_by_key
from caudal.plans import landed_reports
from caudal.plans.ledger_store import append_movements, appended_movements
from caudal.schema import LANDED_ORDER, LANDED_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA
from caudal.sinks.datasets import dataset_exists
from caudal.sinks.versions import StoredTables, WHOLE

LATE_AFTER_DAYS = 7
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
STATE_TASKS = "spark.sql.shuffle.partitions"
STATE_ROWS = 500_000
"""Rows that one task takes into its state at the first start, about."""

DAILY, REPORT, ALERTS, LATE, CONFLICTS = "flujo_diario", "reporte_diario", "alertas", "cuarentena", "conflictos"
TOTAL_TYPES = {"total_ingresos": "decimal(38,2)", "total_egresos": "decimal(38,2)", "flujo_neto": "decimal(38,2)", "n_operaciones": "bigint"}
DAILY_SCHEMA = "fecha date, moneda string, " + ", ".join(f"{name} {kind}" for name, kind in TOTAL_TYPES.items())
LATE_SCHEMA = T.StructType([
    *LEDGER_SCHEMA.fields, T.StructField("archivo", T.StringType()), T.StructField("linea", T.LongType()), T.StructField("dias_retraso", T.IntegerType()),
])


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    """Stream of landed lines, files in arrival order, at most N files per micro-batch."""
    return (
        spark.readStream.schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def first_lines(stream: DataFrame) -> DataFrame:
    """Ids with lines in the current micro-batch: the first line of each, and whether it is new.

    Rows without ``archivo`` are ids of stored movements (``guardado``).  Rows are
    dealt out first, since a task sorts all of its own, and a file can hold many.
    """
    landed = F.col("archivo").isNotNull()
    others = [name for name in stream.columns if name not in LANDED_ORDER]
    # The current time is that of the micro-batch, also when it runs again.
    arrived = F.when(landed, F.col("_ahora"))
    spread = F.when(F.col("id_movimiento").isNull(), F.xxhash64(*LANDED_ORDER))
    return stream.repartition("id_movimiento", spread).withColumn("_ahora", F.current_timestamp()).groupBy(F.col("id_movimiento").alias("_id")).agg(
        F.min(F.when(landed, F.struct(*LANDED_ORDER, *others))).alias("primera"),
        (F.min(arrived) == F.max(arrived)).alias("nueva"),
        F.max(~landed).alias("guardado"),
    )


class LandedStreamJob:
    """One streaming job over landed files; subclasses say what each batch maintains."""

    def __init__(self, spark: SparkSession, landing_dir: str, work_dir: str, catalog: DataFrame,
                 max_files_per_trigger: int = 8):
        self.spark = spark
        self.landing_dir = landing_dir
        self.work_dir = work_dir.rstrip("/")
        self.catalog = catalog.select("producto_id", "nombre_producto")
        self.max_files_per_trigger = max_files_per_trigger
        self.results = StoredTables(spark, self.path("resultados"))

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def lines(self) -> DataFrame:
        """The lines that the stream reads."""
        return landed_file_stream(self.spark, self.landing_dir, self.max_files_per_trigger)

    def rows_at_start(self) -> int:
        """Rows that wait for the first start."""
        if not dataset_exists(self.spark, self.landing_dir):
            return 0
        return self.spark.read.schema(LANDED_SCHEMA).parquet(self.landing_dir).count()

    def state_tasks(self) -> int:
        """Tasks among which the state is dealt: more for more rows.  The checkpoint keeps the number of the first start."""
        usual = int(self.spark.conf.get(STATE_TASKS))
        return usual if dataset_exists(self.spark, self.path("_checkpoint")) else max(usual, self.rows_at_start() // STATE_ROWS + 1)

    def handle(self, clean: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self) -> DataFrame:
        raise NotImplementedError

    def _process(self, ids: DataFrame, batch_id: int) -> None:
        new = ids.where("nueva").select("primera.*", "guardado").persist()
        clean = clean_ledger(classify_lines(new, deduplicate=False), self.catalog, keep=(*LANDED_ORDER, "recibido", "guardado"))
        self.handle(clean, batch_id)
        new.unpersist()
        self.results.tidy()

    def _add(self, table: str, rows: DataFrame, batch_id: int) -> dict[str, dict[str, str]]:
        """A table with the rows of one more batch, for ``publish``."""
        return {table: {**self.results.state().get(table, {}), str(batch_id): self.results.write(table, rows)[WHOLE]}}

    def run(self, available_now: bool = True, timeout_s: float | None = None) -> None:
        """Process the files present now (or keep running until timeout) and stop."""
        writer = (
            first_lines(self.lines()).writeStream.outputMode("update").foreachBatch(lambda df, batch_id: self._process(df, batch_id))
            .option("checkpointLocation", self.path("_checkpoint"))
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        settings = dict([STATE_STORE, (STATE_TASKS, str(self.state_tasks()))])
        before = {name: self.spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                self.spark.conf.set(name, value)
            query = writer.start()
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value) if value else self.spark.conf.unset(name)
        if available_now:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
            query.stop()


class StreamDailyFlow(LandedStreamJob):
    """Daily flow per date and currency, kept up to date per batch."""

    def derived(self, daily: DataFrame) -> dict[str, DataFrame]:
        """Further tables that follow from the daily flow."""
        return {}

    def handle(self, clean: DataFrame, batch_id: int) -> None:
        self.advance(clean, batch_id, {})

    def advance(self, clean: DataFrame, batch_id: int, others: dict[str, dict[str, str]]) -> None:
        """Add the batch to the last snapshot before it, and publish the new one with everything derived from it."""
        version, snapshots = self.results.version(), self.results.state().get(DAILY, {})
        earlier = max((int(part) for part in snapshots if int(part) < batch_id), default=None)
        last = {} if earlier is None else {str(earlier): snapshots[str(earlier)]}
        both = self.results.read_parts(last, DAILY_SCHEMA).unionByName(landed_reports.daily_flow(clean))
        sums = [F.sum(name).cast(kind).alias(name) for name, kind in TOTAL_TYPES.items()]
        new = {str(batch_id): self.results.write(DAILY, both.groupBy("fecha", "moneda").agg(*sums))[WHOLE]}
        daily = self.results.read_parts(new, DAILY_SCHEMA)
        derived = {name: self.results.write(name, df) for name, df in self.derived(daily).items()}
        self.results.publish({DAILY: {**last, **new}, **derived, **others}, version)

    def daily(self) -> DataFrame:
        snapshots = self.results.state().get(DAILY, {})
        newest = max(snapshots, key=int, default=None)
        return self.results.read_parts({} if newest is None else {newest: snapshots[newest]}, DAILY_SCHEMA)

    def result(self) -> DataFrame:
        return self.daily()


class StreamRunningBalance(StreamDailyFlow):
    """Daily report with running balances; a late line moves every later balance."""

    def derived(self, daily):
        return {REPORT: landed_reports.daily_report_from_flow(daily)}

    def result(self) -> DataFrame:
        return landed_reports.daily_report_from_flow(self.daily())


class StreamLiquidityAlerts(StreamDailyFlow):
    """Soles negative-flow alerts, added and withdrawn as late lines arrive."""

    def derived(self, daily):
        return {ALERTS: landed_reports.alerts_from_report(landed_reports.daily_report_from_flow(daily))}

    def result(self) -> DataFrame:
        return landed_reports.alerts_from_report(landed_reports.daily_report_from_flow(self.daily()))


class StreamLateQuarantine(StreamDailyFlow):
    """Daily flow of on-time rows; rows more than a week late go to quarantine with their delay."""

    def handle(self, clean, batch_id):
        delay = F.datediff(utc_date(F.col("recibido")), F.col("fecha"))
        late = clean.where(delay > LATE_AFTER_DAYS)
        late = late.select(*LEDGER_COLUMNS, *LANDED_ORDER, delay.cast("int").alias("dias_retraso"))
        self.advance(clean.where(~(delay > LATE_AFTER_DAYS)), batch_id, self._add(LATE, late, batch_id))

    def quarantine(self) -> DataFrame:
        return self.results.read(LATE, LATE_SCHEMA)


class StreamIngestMovements(LandedStreamJob):
    """Append cleaned rows with new ids to the stored ledger; re-sent and null ids go to conflicts.

    The ids that the ledger held before the stream started enter its state with
    the first micro-batch, so later ones don't read the ledger.
    """

    def __init__(self, *args, ledger: StoredTables, **kwargs):
        super().__init__(*args, **kwargs)
        self.ledger = ledger
        self.name = "flujo" + hashlib.sha1(self.work_dir.encode()).hexdigest()[:8] + "-"

    def lines(self) -> DataFrame:
        seed = self.path("ids_guardados")
        if not dataset_exists(self.spark, f"{seed}/_SUCCESS"):
            ids = shared_by_key(self.ledger.read("movimientos", LEDGER_SCHEMA).select("id_movimiento"), "id_movimiento").distinct()
            empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA.fields[1:]]
            ids.select("id_movimiento", *empty).write.mode("overwrite").parquet(seed)
        # Without a limit all stored ids are in the first micro-batch.
        return super().lines().unionByName(self.spark.readStream.schema(LANDED_SCHEMA).parquet(seed))

    def rows_at_start(self) -> int:
        return super().rows_at_start() + self.ledger.read("movimientos", LEDGER_SCHEMA).count()

    def handle(self, clean, batch_id):
        rows = clean.withColumn("_conflicto", F.col("id_movimiento").isNull() | F.col("guardado"))
        append_movements(self.ledger, rows.where("not _conflicto"), f"{self.name}{batch_id}")
        conflicts = rows.where("_conflicto").select(*LEDGER_COLUMNS)
        self.results.publish(self._add(CONFLICTS, conflicts, batch_id), self.results.version())

    def result(self) -> DataFrame:
        return appended_movements(self.ledger, self.name)

    def conflicts(self) -> DataFrame:
        return self.results.read(CONFLICTS, LEDGER_SCHEMA)


STREAM_LATE_QUARANTINE_SQL = (
    "WITH clean AS ("
    + landed_reports.CLEAN_MOVEMENTS_SQL.replace(
        "k.contraparte, k.descripcion, p.nombre_producto,",
        "k.contraparte, k.descripcion, p.nombre_producto, k.recibido,",
    )
    + """)
SELECT fecha, moneda,
       CAST(SUM(CASE WHEN tipo_operacion = 'ingreso' THEN monto ELSE 0 END) AS DECIMAL(38,2)) AS total_ingresos,
       CAST(SUM(CASE WHEN tipo_operacion = 'egreso' THEN monto ELSE 0 END) AS DECIMAL(38,2)) AS total_egresos,
       CAST(SUM(monto_neto) AS DECIMAL(38,2)) AS flujo_neto, COUNT(id_movimiento) AS n_operaciones
FROM clean WHERE NOT coalesce(datediff('day', fecha, CAST(timezone('UTC', recibido) AS DATE)) > 7, false)
GROUP BY fecha, moneda
"""
)
"""Final result of the late-quarantine stream: daily flow of the clean rows that are not late."""
