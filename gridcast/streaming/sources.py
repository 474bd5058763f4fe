"""Streaming file sources over landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.sources.landed import SCHEMAS, KEYS
from gridcast.sources.tables import hadoop_fs


def read_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed table ``name`` with its declared schema.

    A table stored as a folder is streamed as it is; one stored as a single
    file is streamed from its folder, restricted to that file name.
    """
    path = f"{base.rstrip('/')}/{name}.parquet"
    fs, p = hadoop_fs(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)


def dedupe_stream(df: DataFrame, name: str) -> DataFrame:
    """Drop redelivered rows by the table's key; the keys seen so far live in
    the query's checkpointed state, so a restart does not forget them."""
    return df.dropDuplicates(KEYS[name])
