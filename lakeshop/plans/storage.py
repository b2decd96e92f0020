"""Table storage on any Hadoop file system: Parquet tables, snapshots, stages.

Parquet tables cannot be updated in place, and a path cannot be overwritten
while it is being read.  A dimension is therefore kept as numbered
snapshots: each merge writes the next one and readers take the newest
snapshot that finished (has a ``_SUCCESS`` marker).  Writers are assumed to
be one at a time; there is no transaction across tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in ``path`` (hidden files excluded)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
                  if not n.startswith((".", "_")))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def join(*parts: str) -> str:
    out = parts[0].rstrip("/")
    for p in parts[1:]:
        out += "/" + p.strip("/")
    return out


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  overwrite: str = "dynamic", mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet.

    With ``overwrite='dynamic'`` only the partitions present in ``df`` are
    replaced; ``'static'`` replaces the whole table.
    """
    w = df.write.mode(mode).option("partitionOverwriteMode", overwrite)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; a missing path reads as an empty table of ``schema``."""
    if schema is not None and not exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (partitioned) Parquet table as ``schema``: those columns, those types.

    Partition columns come back from folder names by type inference; casting
    them here keeps results typed whatever the session's inference settings.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class SnapshotTable:
    """A table kept as numbered, immutable snapshots."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def finished(self) -> list[int]:
        """Numbers of the snapshots that can be read."""
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("snapshot=") and exists(self.spark, join(self.root, name, "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def latest_id(self) -> int:
        ids = self.finished()
        return ids[-1] if ids else 0

    def latest_path(self) -> str | None:
        """The folder of the newest snapshot, if there is one."""
        sid = self.latest_id()
        return join(self.root, f"snapshot={sid:08d}") if sid else None

    def read(self, snapshot: int | None = None) -> DataFrame:
        sid = self.latest_id() if snapshot is None else snapshot
        if sid == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(join(self.root, f"snapshot={sid:08d}"))

    def write(self, df: DataFrame, source: str | None = None) -> int:
        """Write the next snapshot; ``source`` records what it was built from.

        The record is written first, beside the snapshot folder: it only
        counts once the snapshot it names has finished.
        """
        sid = self.latest_id() + 1
        if source is not None:
            write_text(self.spark, join(self.root, f"source={sid:08d}"), source)
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            join(self.root, f"snapshot={sid:08d}"))
        return sid

    def rewrite(self, snapshot: int, df: DataFrame) -> None:
        """Replace the rows of an older snapshot.

        It cannot be read until this is done, so the newest is never rewritten.
        """
        if snapshot >= self.latest_id():
            raise ValueError(f"snapshot {snapshot} is in use")
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            join(self.root, f"snapshot={snapshot:08d}"))

    def latest_source(self) -> str | None:
        """What the newest finished snapshot was built from, if it recorded it."""
        sid = self.latest_id()
        return read_text(self.spark, join(self.root, f"source={sid:08d}")) if sid else None


class StageTable:
    """Pending changes of a dimension, emptied once they are merged."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, self.schema)

    def truncate(self) -> None:
        self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(self.path)

    def fingerprint(self) -> str:
        """The stage's current data files, naming exactly what a merge consumes."""
        return "\n".join(list_files(self.spark, self.path))
