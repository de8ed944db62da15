"""Streaming reads of business tables.

A table arrives as Parquet files in a folder. ``table_stream`` reads the
files in arrival order, with the schema taken from the files already there (a
stream needs its schema up front). A micro-batch takes waiting files up to
``max_bytes``, since every batch has a fixed cost (state commits, merges) that
many small files would otherwise multiply; ``max_files`` limits their number
instead. When the folder holds several tables, ``file_name`` picks one, be it a
file or a folder of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bizlytics.session import DEFAULT_CONF, job_home

BATCH_BYTES = 4 << 30


def table_stream(spark: SparkSession, folder: str, file_name: str | None = None,
                 max_files: int | None = None, max_bytes: int = BATCH_BYTES) -> DataFrame:
    if file_name:
        path = os.path.join(folder, file_name)
        schema = spark.read.parquet(path).schema
        # A pattern that fits just this name: a stream takes no path of a single
        # file, but it takes a pattern, whether a file or a folder of files fits.
        folder = f"{path[:-1]}[{path[-1]}]"
        reader = spark.readStream.schema(schema)
    else:
        schema = spark.read.parquet(folder).schema
        reader = spark.readStream.schema(schema)
    limit = ("maxBytesPerTrigger", max_bytes) if max_files is None else ("maxFilesPerTrigger", max_files)
    return reader.option(*limit).parquet(folder)


def start_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state lives in RocksDB on local disk, whatever the session's
    own choice, so that the heap need not hold every key. A stream keeps a copy of the
    settings it starts with, and a restarted one keeps the store of its checkpoint."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, DEFAULT_CONF[name])
    try:
        return writer.start()
    finally:
        spark.conf.set(name, before)


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint and output folder of one streaming job over one source."""
    return job_home(spark, job, source)
