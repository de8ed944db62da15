"""Writing result tables.

Tables are Parquet folders. A table that is replaced whole has two of them, ``even``
and ``odd``. A new version is written to the one that readers don't use, and they
switch to it once it is complete, so a write that is cut off leaves the old version in
place. A version stays readable until the next but one is written.

A table partitioned by a period column is
rewritten period by period (dynamic partition overwrite): a rerun replaces
exactly the periods it recomputed and leaves the others alone, so reruns are
idempotent and cheap. Spark's commit protocol writes each task's output to a
staging folder and publishes it only when the job commits, so an executor
lost mid-write leaves no partial partition behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlytics.session import shared_dir


def _folder(spark: SparkSession, path: str):
    """A folder and its file system, local or remote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def table_version(spark: SparkSession, path: str) -> int:
    """Number of the newest complete version of a replaced table, 0 if it has none."""
    newest = 0
    for name in ("even", "odd"):
        folder, files = _folder(spark, f"{path}/{name}")
        marks = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        newest = max([newest, *(int(m.removeprefix("_version-")) for m in marks if m.startswith("_version-"))])
    return newest


def version_path(path: str, version: int) -> str:
    return f"{path}/{'odd' if version % 2 else 'even'}"


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table written by ``replace_table``."""
    version = table_version(spark, path)
    if not version:
        raise FileNotFoundError(f"no table has been written to {path}")
    return spark.read.parquet(version_path(path, version))


def replace_table(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Replace a whole table with ``df`` (cast to ``schema`` when given) and return it as
    written. ``df`` may be made from the table's current version. One write at a time."""
    spark = df.sparkSession
    out = df.to(schema) if schema is not None else df
    version = table_version(spark, path) + 1
    target = version_path(path, version)
    out.write.mode("overwrite").parquet(target)
    mark, files = _folder(spark, f"{target}/_version-{version}")
    files.create(mark).close()
    return spark.read.schema(out.schema).parquet(target)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; the others stay."""
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table back with its declared schema and column order
    (partition columns come back typed by the schema, not by inference)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def materialise(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, its lineage cut: for a
    derived table that several passes read, so its inputs are read once, and
    a lost executor costs a re-read of the written files rather than a
    recomputation from the raw tables."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``. Any other failure
    than a missing or empty folder is raised, lest a merge replace the table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of one table partition brought together, so that it gets few files instead
    of one from every task. Adaptive execution splits a partition that is large."""
    return df.hint("rebalance", *partition_by)


def complete_merges(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Repeat the overwrite of a merge that was cut off after its merged rows
    had been written, so that partitions removed but not yet replaced come back."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder, files = _folder(spark, f"{path}_changes")
    if not files.exists(folder):
        return
    for status in files.listStatus(folder):
        change = status.getPath()
        applied = hadoop.Path(change, "_applied")
        if files.exists(hadoop.Path(change, "_SUCCESS")) and not files.exists(applied):
            replace_partitions(gathered(spark.read.parquet(change.toString()), partition_by), path, partition_by)
            files.create(applied).close()


def apply_change(spark: SparkSession, merged: DataFrame, path: str,
                 partition_by: Sequence[str]) -> None:
    """Replace the partitions of ``merged``, whose rows are first written as a
    whole beside the table, where ``complete_merges`` finds them after a crash."""
    change = f"{path}_changes/{uuid.uuid4().hex}"
    merged.write.parquet(change)
    replace_partitions(gathered(spark.read.schema(merged.schema).parquet(change), partition_by), path, partition_by)
    folder, files = _folder(spark, change)
    files.create(_folder(spark, f"{change}/_applied")[0]).close()
    files.delete(folder, True)


def upsert(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
           partition_by: Sequence[str]) -> None:
    """Merge ``updates`` into the table at ``path`` by ``keys``: rows with an
    updated key are replaced, other rows stay.

    Only the partitions the updates touch are read and rewritten. Running the
    same merge twice leaves the same table. A merge that is cut off loses no
    row: the next one first completes it. One merge may run at a time.
    """
    complete_merges(spark, path, partition_by)
    updates = materialise(updates)
    if not table_exists(spark, path):
        apply_change(spark, updates, path, partition_by)
        return
    touched = [tuple(r) for r in updates.select(*partition_by).distinct().collect()]
    if not touched:
        return
    existing = spark.read.parquet(path).select(*updates.columns)
    if len(partition_by) == 1:
        c = F.col(partition_by[0])
        known = [v[0] for v in touched if v[0] is not None]
        in_touched = c.isin(known) if known else F.lit(False)
        if len(known) < len(touched):
            in_touched = in_touched | c.isNull()
    else:
        in_touched = None
        for values in touched:
            cond = None
            for c, v in zip(partition_by, values):
                term = F.col(c).isNull() if v is None else (F.col(c) == F.lit(v))
                cond = term if cond is None else (cond & term)
            in_touched = cond if in_touched is None else (in_touched | cond)
    kept = existing.where(in_touched).join(updates.select(*keys), list(keys), "left_anti")
    apply_change(spark, kept.unionByName(updates), path, partition_by)
