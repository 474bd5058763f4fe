"""Stored tables: existence checks, versioned folders and CSV copies.

Paths may be any Hadoop URI (local, HDFS, object stores); listings go
through the Hadoop FileSystem of the Spark session.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUCCESS = "_SUCCESS"
_VERSION = re.compile(r"^version=(\d+)$")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a finished Spark job carries a _SUCCESS marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def create_exclusively(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content, or return False if it exists.

    Of several writers exactly one succeeds on local disks (by a hard link) and
    on file systems whose rename is atomic, like HDFS. Object stores without
    such a rename need one writer at a time.
    """
    fs, p = hadoop_fs(spark, path)
    fs.mkdirs(p.getParent())
    if fs.exists(p):
        return False
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text_marker(spark, draft, text)
    if fs.getScheme() != "file":
        return bool(fs.rename(hadoop_fs(spark, draft)[1], p))
    try:
        os.link(*[hadoop_fs(spark, f)[1].toUri().getPath() for f in (draft, path)])
    except FileExistsError:
        return False
    return True


def write_text_marker(spark: SparkSession, path: str, text: str = "") -> None:
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or of all files in a folder."""
    fs, p = hadoop_fs(spark, path)
    return fs.getContentSummary(p).getLength()


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class VersionedTable:
    """A table stored as numbered, immutable versions under one root.

    Each write goes to a new ``version=N`` folder; a version counts only once
    its job has committed (the _SUCCESS marker), so readers never see a
    partial write. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        found = []
        for name in list_dirs(self.spark, self.root):
            m = _VERSION.match(name)
            if m and is_complete(self.spark, f"{self.root}/{name}"):
                found.append(int(m.group(1)))
        return sorted(found)

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:08d}"

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def write(
        self, df: DataFrame, partition_by: list[str] | None = None, kind: str = "parquet", options: dict | None = None
    ) -> int:
        """Write ``df`` completely as the next version and return its number."""
        version = self._next()
        w = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.format(kind).save(self.path(version))
        return version

    def _next(self) -> int:
        taken = [int(m.group(1)) for n in list_dirs(self.spark, self.root) if (m := _VERSION.match(n))]
        return (max(taken) + 1) if taken else 1

    def write_texts(self, texts: DataFrame, keys: list[str]) -> int:
        """Write each row's ``text`` to a CSV file of its own, in folders named by
        ``keys``, as the next version. Python creates a small file much faster than
        Spark's writer, which serves where Python can't open the place."""
        version = self._next()
        path = self.path(version)
        try:
            FileSystem.from_uri(path)
        except (OSError, ValueError, NotImplementedError):
            lines = texts.withColumn("text", F.regexp_replace("text", "\n$", ""))
            lines.write.mode("errorifexists").partitionBy(*keys).option("compression", "none").text(path)
            return version

        def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, place = FileSystem.from_uri(path)
            for batch in batches:
                for row in batch.to_pylist():
                    folder = "/".join([place, *[f"{key}={row[key]}" for key in keys]])
                    store.create_dir(folder)
                    with store.open_output_stream(f"{folder}/table.csv") as file:  # a repeated task writes the same
                        file.write(row["text"].encode())
                yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})

        cores = self.spark.sparkContext.defaultParallelism  # creating files takes longer than reading their texts
        texts.select(*keys, "text").repartition(cores, *keys).mapInArrow(save, "files long").agg(F.sum("files")).collect()
        write_text_marker(self.spark, f"{path}/_SUCCESS")
        return version

    def read(self, schema: T.StructType, version: int | None = None) -> DataFrame | None:
        """The newest complete version (or ``version``), or None when absent."""
        v = self.latest_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.schema(schema).parquet(self.path(v))


class SharedTable:
    """A table that several writers change, each from its newest version.

    A change is written to a new folder first. It counts once the writer has
    created the entry of the next version; a writer that finds the entry taken
    applies its change again to the version that came first. So nothing is lost,
    and readers see whole versions only.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def newest(self) -> int:
        """Number of the newest version, 0 without any."""
        return max((int(n) for n in list_files(self.spark, f"{self.root}/versions") if n.isdigit()), default=0)

    def read(self, version: int | None = None) -> DataFrame:
        """The newest version (or ``version``). Without any it is what a
        ``VersionedTable`` stored in the same place, or else an empty table."""
        version = self.newest() if version is None else version
        if not version:
            earlier = VersionedTable(self.spark, self.root).read(self.schema)
            return empty_frame(self.spark, self.schema) if earlier is None else earlier
        folder = read_text_marker(self.spark, f"{self.root}/versions/{version:08d}")
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/{folder}")

    def change(self, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Store ``change(newest version)`` as the next version and return it."""
        while True:
            before, folder = self.newest(), uuid.uuid4().hex
            change(self.read(before)).select(*self.schema.names).write.parquet(f"{self.root}/data/{folder}")
            if create_exclusively(self.spark, f"{self.root}/versions/{before + 1:08d}", folder):
                return self.read(before + 1)


# Text layout of CSV copies: a header row, quotes doubled (RFC 4180), null
# written as \N so that it stays apart from an empty string (""), and
# leading or trailing blanks kept as they are.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a headed CSV copy of ``df`` to the new folder ``path`` that reads
    back unchanged: nulls, empty strings, commas, quotes, accents and blanks."""
    w = df.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV with a declared schema; a missing path gives an
    empty table with the same columns. Other read errors propagate."""
    if not path_exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)


def read_text_marker(spark: SparkSession, path: str) -> str:
    """The text of a small marker file (read directly: Spark's readers skip
    files whose names start with an underscore)."""
    fs, p = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_attempt(root: str) -> str:
    """A fresh folder under ``root`` for one attempt at writing an output.

    Outputs are never overwritten: a retried write goes to a new attempt and
    readers take only attempts whose job committed (see ``complete_attempts``).
    """
    return f"{root.rstrip('/')}/attempt={uuid.uuid4().hex[:12]}"


def complete_attempts(spark: SparkSession, root: str) -> list[str]:
    """Committed attempt folders under ``root``, oldest name first."""
    root = root.rstrip("/")
    names = sorted(n for n in list_dirs(spark, root) if n.startswith("attempt="))
    return [f"{root}/{n}" for n in names if is_complete(spark, f"{root}/{n}")]
