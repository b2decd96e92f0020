"""Session settings and the shared work folder of a run.

Jobs that materialise tables (Silver, dimension snapshots, facts, stream
checkpoints) write below the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Only when the session names none (a laptop or a
test) does :func:`workspace` pick a local folder and register it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects; a cluster may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "lakeshop", **conf) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registering one if unset.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as it is; only a session without one gets a local folder, which
    suits a laptop or a test.  On a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="lakeshop-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Later reads see exactly the same rows even when the plan holds
    nondeterministic or expensive parts, and a lost executor is recovered
    from the checkpoint rather than by recomputing the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}lakeshop/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed from Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop file system."""
    if is_local(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
