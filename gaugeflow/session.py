"""Session helpers.

All instants are handled as UTC ``timestamp`` values; local clock times are
``timestamp_ntz`` values plus an explicit zone argument. The jobs therefore run
the session in UTC, which makes casts between the two types exact.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Run the session in UTC so instant and local-time casts are exact."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def get_session(master: str = "local[*]", partitions: int = 8, app: str = "gaugeflow") -> SparkSession:
    """A local session for development and tests; clusters pass their own."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is unset (local runs and tests) a fresh folder is made
    and registered, so lineage cuts work the same way everywhere.
    """
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    current = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not current and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="gaugeflow-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    sc.setCheckpointDir(current)
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the copy.

    Used at stage boundaries of long chains (grids, baselines, peaks): it cuts
    the lineage, so a lost executor recomputes from the checkpoint, and keeps
    the query plan small for the optimizer.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
