"""Spark session settings and the shared working folder.

Pipelines write raw, staging and final layers and stream checkpoints. On a
cluster those must live on storage every executor can reach, so the library
reads the folder the cluster names in ``spark.checkpoint.dir`` and never picks
a machine-local temporary path on its own.
"""

from __future__ import annotations

import uuid
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

# Settings the jobs rely on. Timestamps in the feeds are instants (UTC) and
# wall-clock values (NTZ); pinning the session zone keeps hour and month
# boundaries in UTC. Parquet rebase modes keep 0001-01-01 and 1899-12-31
# readable and writable without a Julian/Gregorian shift.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "dealersync") -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a folder under ``spark.sql.warehouse.dir`` is
    registered instead. Executors of a cluster cannot see each other's disks,
    so a warehouse on a local disk is refused there.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        scheme = urlsplit(warehouse).scheme
        if scheme in ("", "file") and not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"the warehouse {warehouse} is on a local disk, which the executors of a "
                "cluster do not share; set spark.checkpoint.dir to shared storage")
        folder = warehouse.rstrip("/") + "/_runs"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"
