"""Reading the landed Parquet tables and guarding broadcast sides."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Small lookup tables: read as they are.
DIMENSIONS = {"gauges", "catchment", "curves", "column_map", "annotations"}


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the table at ``path`` now.

    A table that was replaced has a folder ``<path>.versions`` of empty files, one for each version. Their names begin
    with a rising number and end with the tag of the version's folder, ``<path>.v-<tag>``. A file appears at once, so
    readers find either the version before or the one after, each whole.
    """
    newest = max(version_names(spark, path), default=None)
    return f"{path}.v-{newest.split('-', 1)[1]}" if newest else path


def version_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files that list the versions of a table; none for one that was never replaced."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.versions")
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in store.listStatus(folder)] if store.exists(folder) else []


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current version of table ``name`` in folder ``root`` (``<root>/<name>.parquet``).

    A fact table in a single split would be parsed and pre-aggregated by one
    core, so its rows are dealt out to all. That moves one split's data at most,
    whatever the size of the cluster; all other tables keep their splits.
    """
    df = spark.read.parquet(current_version(spark, os.path.join(root, f"{name}.parquet")))
    if name in DIMENSIONS or df.rdd.getNumPartitions() > 1:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def row_bound(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` when its row count is proven to be within ``max_rows``.

    Beyond the bound the plain DataFrame is returned and the planner picks a
    shuffle join, so the join stays correct at any size.
    """
    return F.broadcast(df) if row_bound(df, max_rows) else df
