"""The table store: named Parquet tables under one root folder.

The stored tables of the access jobs (``static_data``, ``dynamic_data`` and the
tables derived from them) live here. On a cluster the root is a shared folder
(the session's ``spark.accesslens.store``, else a folder under
``spark.sql.warehouse.dir``), so every executor reads and writes the same data.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_CONF = "spark.accesslens.store"
# Rises only when stored tables or stream progress change their layout.
STORE_FORMAT = 2


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The session's checkpoint folder; ``fallback`` is set only when none is configured.

    A cluster must name its own, which all machines share, in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    sc.setCheckpointDir(configured or fallback)
    return sc.getCheckpointDir()


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` for Hadoop's file API, with the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def files_under(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files below ``folder``; none if there is no such folder."""
    path, files = _hadoop_path(spark, folder)
    found: list[str] = []
    if files.exists(path):
        listed = files.listFiles(path, True)
        while listed.hasNext():
            found.append(listed.next().getPath().toString())
    return found


def mark_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, which shows that something is complete."""
    marker, files = _hadoop_path(spark, path)
    files.create(marker, False).close()


def _write_apart(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_folder(spark: SparkSession) -> str:
    return _join(TableStore.for_session(spark).checkpoint_dir(), f"staged-{uuid.uuid4().hex}")


def stage(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the checkpoint folder, and read from there.

    Cuts the lineage as a checkpoint does, but takes less space, tells the
    optimizer its size and leaves nothing of the old plan in the driver, which
    counts in loops. It stays as long as the session's other checkpoints.
    """
    return _write_apart(df, _new_folder(df.sparkSession))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """As :func:`stage`, for the length of a ``with`` block; the files are deleted after it."""
    path = _new_folder(df.sparkSession)
    try:
        yield _write_apart(df, path)
    finally:
        folder, files = _hadoop_path(df.sparkSession, path)
        files.delete(folder, True)


class TableStore:
    """Named Parquet tables under ``root``; writes replace a table as a whole.

    A table has two folders that take turns. A write goes to the one not in use
    and counts once it is complete, when an empty file named by its number
    appears under ``_writes``. A write that fails leaves the table as it was, and
    a table may be computed from its own present rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession) -> "TableStore":
        """The store named by the session, else ``<warehouse>/accesslens``."""
        root = spark.conf.get(STORE_CONF, None)
        if not root:
            root = _join(spark.conf.get("spark.sql.warehouse.dir"), "accesslens")
        return cls(spark, root)

    @classmethod
    def for_inputs(cls, spark: SparkSession, input_folder: str, job: str | None = None) -> "TableStore":
        """A store of its own for the run of ``job`` over ``input_folder``.

        Runs over different inputs or of different jobs never share stored
        tables or stream progress, so they can run side by side. New library
        code goes on with what older code stored, unless the layout changed.
        """
        base = cls.for_session(spark).root
        folder = os.path.abspath(input_folder) if "://" not in input_folder else input_folder
        tag = hashlib.sha1(folder.encode()).hexdigest()[:10]
        name = os.path.basename(folder.rstrip("/")) or "input"
        root = _join(base, "runs", f"format-{STORE_FORMAT}", f"{name}-{tag}")
        return cls(spark, _join(root, job) if job else root)

    def path(self, table: str) -> str:
        return _join(self.root, table)

    def checkpoint_dir(self) -> str:
        return ensure_checkpoint_dir(self.spark, self.path("_checkpoints"))

    def _writes(self, table: str) -> int:
        """How often the table has been written completely."""
        folder, files = _hadoop_path(self.spark, _join(self.path(table), "_writes"))
        if not files.exists(folder):
            return 0
        return max((int(f.getPath().getName()) for f in files.listStatus(folder)), default=0)

    def _folder(self, table: str, write: int) -> str:
        return _join(self.path(table), "even" if write % 2 == 0 else "odd")

    def exists(self, table: str) -> bool:
        return self._writes(table) > 0

    def overwrite(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Replace ``table`` with ``df``, which may read the table's present rows."""
        write = self._writes(table) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._folder(table, write))
        mark_file(self.spark, _join(self.path(table), "_writes", str(write)))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(self._folder(table, self._writes(table)))
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        return df
