"""Session helpers: building a session and finding a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Folders of the tables that materialize() wrote and that are still in use.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()

# Settings every starcast session wants: ANSI arithmetic, UTC timestamps,
# adaptive execution (coalescing, skew splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the starcast defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job scratch.

    The setting is read from the session.  Only when it is unset and the
    session runs in local mode is a fresh local folder taken; on a cluster an
    unset checkpoint folder is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    local = tempfile.mkdtemp(prefix="starcast-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's files."""
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet under the checkpoint folder and read it back.

    Used where one intermediate table feeds several branches of a plan: the
    branches then scan the written table (with column pruning and filter
    pushdown) instead of each recomputing it, and the lineage is cut, so a
    lost executor does not force the recomputation either.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that materialize() wrote, once no later step reads them.

    Takes the very DataFrames that materialize() returned; any other is left alone.
    """
    for table in tables:
        if path := _written.pop(table, None):
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
