"""Spark session settings and the shared working folder.

Jobs that write (reports, dashboards, the stored ledger, streaming state)
put their files under the folder the cluster names in ``spark.checkpoint.dir``
unless a caller passes explicit paths, so that every executor sees them.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "spark.caudal.output.root"
"""Optional session setting: root folder for job outputs (default: under the checkpoint dir)."""

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "caudal", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on (UTC, ANSI, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when none is configured."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return found


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: spark.caudal.output.root, else caudal in the shared checkpoint folder.

    Spark adds a folder of its own for each application to the checkpoint
    folder; outputs lie beside it, so that a later application replaces them.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rpartition("/")[0] + "/caudal"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of a job over one input folder; a rerun replaces its contents."""
    address = data_dir if ":" in data_dir.partition("/")[0] else os.path.abspath(data_dir)
    tag = hashlib.sha1(address.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"
