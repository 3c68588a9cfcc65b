"""Writers: ordered per-sensor CSV exports, run summaries, evolving appends,
stand-in document files, and publishing a repaired table."""

from __future__ import annotations

import os
import re
import uuid

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from gaugeflow.functions.clock import BERLIN, format_local_with_offset
from gaugeflow.session import checkpoint_dir
from gaugeflow.sources.tables import current_version, version_names


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for job outputs."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def export_sensor_csv(rows: DataFrame, path: str) -> None:
    """One headed CSV file per sensor, rows in ``line_no`` order.

    ``rows`` is (sensor, line_no, time, percent); each sensor's rows go to one
    task and are sorted there, so the file is ordered by instant.
    """
    (rows.repartition("sensor").sortWithinPartitions("sensor", "line_no")
     .write.mode("overwrite").partitionBy("sensor").option("header", True).csv(path))


def write_slot_summary(slots: DataFrame, path: str, tz: str = BERLIN) -> None:
    """Each sensor's last usable slot as one JSON object with local offsets."""
    slots.select(
        "sensor", format_local_with_offset("start", tz).alias("start"),
        format_local_with_offset("end", tz).alias("end"), "peak_cm",
    ).coalesce(1).write.mode("overwrite").json(path)


class SchemaChangeError(ValueError):
    """An append whose columns are not the stored columns plus new ones at the end."""


def append_evolving(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table whose schema may only grow at the end.

    If the stored columns are a prefix of the new ones, old rows read back with
    NULL in the added columns (schema merge on read). Any other change raises
    instead of appending misaligned rows.
    """
    stored = read_if_there(df.sparkSession, path)
    old, new = stored.columns if stored else [], df.columns
    if new[:len(old)] != old:
        raise SchemaChangeError(f"stored columns {old} are not a prefix of {new}")
    df.write.mode("append").parquet(path)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` with the columns of all its files, or None where nothing was written yet."""
    try:
        return read_evolving(spark, path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def _address(path: str) -> str:
    """A path or address as pyarrow takes it, which wants two more slashes than Spark in that of a local file."""
    return "file://" + path[len("file:"):] if re.match("file:/(?!/)", path) else path


def empty_files(spark: SparkSession, path: str) -> DataFrame:
    """(path): the files without content in a folder of document folders, which tasks look through, one for each folder."""
    store, root = FileSystem.from_uri(_address(path))
    folders = [f.path for f in store.get_file_info(FileSelector(root)) if f.type == FileType.Directory]
    target = _address(path)

    def search(batches):
        store, _ = FileSystem.from_uri(target)
        for pdf in batches:
            for folder in pdf["path"]:
                inside = store.get_file_info(FileSelector(folder, recursive=True))
                yield pd.DataFrame({"path": [f.path for f in inside if f.type == FileType.File and f.size == 0]}, dtype=object)

    named = spark.createDataFrame([(f,) for f in folders], "path string")
    return named.repartition(max(len(folders), 1)).mapInPandas(search, "path string")


def land_documents(payloads: DataFrame, path: str) -> int:
    """Write each document with a body as ``<kind>/<payload_id>.<html|json>``
    (UTF-8) under ``path``, a folder or the address of one in a shared store;
    returns the number of files written."""
    docs = payloads.where(F.col("body").isNotNull()).select("payload_id", "kind", "body")
    target = _address(path)

    def write(batches):
        store, root = FileSystem.from_uri(target)
        for pdf in batches:
            for kind in pdf["kind"].unique():
                store.create_dir(f"{root}/{kind}")
            for pid, kind, body in zip(pdf["payload_id"], pdf["kind"], pdf["body"]):
                ext = "json" if body.lstrip().startswith(("[", "{")) else "html"
                with store.open_output_stream(f"{root}/{kind}/{pid}.{ext}") as file:
                    file.write(body.encode())
            yield pd.DataFrame({"n": [len(pdf)]})

    out = docs.mapInPandas(write, StructType([StructField("n", LongType())]))
    return int(out.agg(F.sum("n")).first()[0] or 0)


def publish(repaired: DataFrame, changes: int, target: str, mode: str = "side") -> dict:
    """Publish a repaired table that differs from the one at ``target`` in ``changes`` cells and rows.

    ``dry_run`` writes nothing and reports counts; ``side`` (the default)
    writes ``<target>.repaired``; ``in_place`` writes a new version of the table
    and then makes it the current one, which :func:`read_published` reads. The
    version before stays as a backup. A reader at any moment, also after a crash
    at any step, finds one whole version. One writer is assumed. Nothing is
    written without changes.
    """
    if mode not in ("dry_run", "side", "in_place"):
        raise ValueError(f"unknown publish mode {mode!r}")
    report = {"mode": mode, "target": target, "changes": int(changes), "written": None, "backup": None}
    if changes == 0 or mode == "dry_run":
        return report
    if mode == "side":
        repaired.write.mode("overwrite").parquet(f"{target}.repaired")
        return report | {"written": f"{target}.repaired"}
    spark, tag = repaired.sparkSession, uuid.uuid4().hex[:12]
    before = current_version(spark, target)
    repaired.write.parquet(f"{target}.v-{tag}")
    _make_current(spark, target, tag)
    return report | {"written": f"{target}.v-{tag}", "backup": before}


def _make_current(spark: SparkSession, target: str, tag: str) -> None:
    """List a version of the table after all others, see :func:`gaugeflow.sources.tables.current_version`."""
    number = max((int(n.split("-")[0]) for n in version_names(spark, target)), default=0) + 1
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}.versions/{number:012d}-{tag}")
    file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, False).close()


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table that :func:`publish` may have replaced."""
    return spark.read.parquet(current_version(spark, target))
