"""A Parquet table that is replaced all-or-nothing.

The table is a folder of immutable version folders plus a small ``_CURRENT``
file naming the live one.  A refresh writes a complete new version, checks
it, and only then rewrites ``_CURRENT`` through a rename, so readers and a
failed or stopped run always see one whole version, old or new.  File
operations go through Hadoop's ``FileSystem``, so the same code works on
local disks, HDFS and object stores the cluster mounts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTER = "_CURRENT"


class _FS:
    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._gateway = spark.sparkContext._gateway
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def p(self, path: str):
        return self._path(path)

    def is_local(self) -> bool:
        """Whether paths are those of a disk or of shared storage mounted as a folder."""
        return self.fs.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self.fs.exists(self.p(path))

    def read_text(self, path: str) -> str:
        stream = self.fs.open(self.p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine() or ""
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self.p(path), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def replace(self, src: str, dst: str) -> None:
        """Rename ``src`` over ``dst`` in one step; an existing ``dst`` is overwritten."""
        fs_api = self._jvm.org.apache.hadoop.fs
        ctx = fs_api.FileContext.getFileContext(self.fs.getUri(), self.fs.getConf())
        options = self._gateway.new_array(fs_api.Options.Rename, 1)
        options[0] = fs_api.Options.Rename.OVERWRITE
        ctx.rename(self.p(src), self.p(dst), options)

    def write_atomic(self, path: str, text: str) -> None:
        """Replace the one-line file ``path`` with ``text`` in one rename."""
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        self.write_text(tmp, text)
        self.replace(tmp, path)

    def list_names(self, folder: str) -> list[str]:
        return [st.getPath().getName() for st in self.fs.listStatus(self.p(folder))]

    def delete_tree(self, path: str) -> None:
        self.fs.delete(self.p(path), True)


def hadoop_fs(spark: SparkSession, root: str) -> _FS:
    """File operations on the file system holding ``root``."""
    return _FS(spark, root)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _FS(spark, path).exists(path)


class VersionedTable:
    """A table at ``root`` whose content is swapped whole by ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def _pointer(self) -> str:
        return f"{self.root}/{POINTER}"

    def exists(self) -> bool:
        return self._fs.exists(self._pointer())

    def current_version(self) -> str | None:
        return self._fs.read_text(self._pointer()).strip() if self.exists() else None

    def schema(self) -> T.StructType:
        return self.read().schema

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no table at {self.root}")
        return self.spark.read.parquet(f"{self.root}/{version}")

    def ensure(self, schema: T.StructType, initial: DataFrame | None = None) -> None:
        """Create the table with ``schema`` (and ``initial`` rows) if absent; keep an existing one."""
        if self.exists():
            return
        rows = initial if initial is not None else self.spark.createDataFrame([], schema)
        self.publish(self.stage(rows.select(schema.fieldNames())))

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet live version; return its name."""
        version = f"v-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        return version

    def read_version(self, version: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{version}")

    def publish(self, version: str) -> None:
        """Make ``version`` the live content in one rename."""
        self._fs.write_atomic(self._pointer(), version)

    def discard(self, version: str) -> None:
        """Remove a version this run staged and did not publish."""
        if version != self.current_version():
            self._fs.delete_tree(f"{self.root}/{version}")
