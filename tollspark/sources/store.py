"""Writing tables as new versions and appends, on plain Parquet.

Parquet folders cannot be updated in place, so every change writes a new
folder and readers pick the newest one that finished. A folder counts as
finished when Spark's committer has written its ``_SUCCESS`` marker, which
happens only after every task succeeded; a failed job therefore leaves
nothing that a reader would take. Paths go through Hadoop's FileSystem API
so the same code works on HDFS, object stores and local disks.

Layout of a table folder::

    <table>/v=000001/          a full version of the table
    <table>/v=000002/          the next full version (maintenance rewrites)
    <table>/append=<v>-<name>-<tag>/   rows appended on top of version v

Appends are named by their writer (a job run or a streaming batch id), so a
replayed write finds its own committed folder and skips instead of adding
the rows twice. Every attempt writes a folder of its own; an attempt that
died leaves an unfinished folder that readers ignore, and nothing is ever
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DONE = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    fs, hpath = _fs(spark, path.rstrip("/") + "/" + _DONE)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


class VersionedTable:
    """A table folder of full versions plus named appends (see module doc)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[str]:
        return [c for c in _children(self.spark, self.path)
                if c.startswith("v=") and committed(self.spark, f"{self.path}/{c}")]

    def appends(self) -> list[str]:
        return [c for c in _children(self.spark, self.path)
                if c.startswith("append=") and committed(self.spark, f"{self.path}/{c}")]

    def exists(self) -> bool:
        return bool(self.versions() or self.appends())

    def current_paths(self) -> list[str]:
        """Folders making up the table now: newest version and its appends."""
        versions = self.versions()
        newest = versions[-1] if versions else None
        paths = [f"{self.path}/{newest}"] if newest else []
        # An append belongs to the version it was written on; a newer full
        # version already contains older appends.
        base = int(newest[2:]) if newest else 0
        for a in self.appends():
            if int(a.split("=", 1)[1].split("-", 1)[0]) >= base:
                paths.append(f"{self.path}/{a}")
        return paths

    def read(self) -> DataFrame:
        paths = self.current_paths()
        if not paths:
            raise FileNotFoundError(f"table {self.path} has no committed data")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def write_version(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next full version and return it read back."""
        # Numbered after every version folder, finished or not, so a folder
        # left by a failed attempt is never written into again.
        started = [c for c in _children(self.spark, self.path) if c.startswith("v=")]
        number = max(int(c[2:]) for c in started) + 1 if started else 1
        target = f"{self.path}/v={number:06d}"
        df.write.mode("errorifexists").parquet(target)
        return self.read()

    def append(self, df: DataFrame, name: str) -> str | None:
        """Append ``df`` under ``name``; returns the folder written, or None
        when an append of that name already exists.

        The append is tied to the newest version, so a later full rewrite
        supersedes it. The write is all-or-nothing: until the committer
        finishes, readers do not see the folder.
        """
        versions = self.versions()
        base = int(versions[-1][2:]) if versions else 0
        if self.find_append(name) is not None:
            return None
        prefix = f"append={base:06d}-{name}-"
        target = f"{self.path}/{prefix}{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(target)
        return target

    def find_append(self, name: str) -> str | None:
        """Folder of the committed append named ``name`` on the newest version."""
        versions = self.versions()
        base = int(versions[-1][2:]) if versions else 0
        # Each folder ends in a tag of its own after the name.
        found = [a for a in self.appends() if a.rpartition("-")[0] == f"append={base:06d}-{name}"]
        return f"{self.path}/{found[0]}" if found else None

    def read_path(self, path: str) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)


def write_json_documents(df: DataFrame, path: str, column: str) -> str:
    """Write one JSON document per row (the text of ``column``) as text files."""
    df.select(column).write.mode("errorifexists").text(path)
    return path
