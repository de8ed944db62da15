"""Small helpers shared by the corpus operators.

A word is a longest run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return. ``bytes.split()`` cuts at exactly these.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.session import work_path

WORD_BREAK = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICE_BYTES = 1 << 20
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
SHUFFLE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BLOCK = 1 << 16  # bytes hashed at a time
LONG_WORD = 256  # bytes; the sums of some longer words are equal by their construction
FACTOR, BASE, *_values = (2 * int(x) + 1 for x in np.random.default_rng(7).integers(0, 2**63, 258, np.uint64))
BYTE_VALUES = np.array(_values, np.uint64)
IN_WORD = np.array([not bytes([i]).isspace() for i in range(256)])


def powers(base: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * BLOCK, np.uint64))


POWERS, INVERSES = powers(BASE), powers(pow(BASE, -1, 2**64))


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Number the rows of a table as read, so that rows with equal or null ids
    stay apart. The number depends only on how the files are split into tasks,
    so a task that runs again gives its rows the same numbers."""
    return df.withColumn(name, F.monotonically_increasing_id())


WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the block only."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Free the disk that the block took when it is no longer needed: shuffle files
    after each query, new folders (see ``new_folder``) at the end. What is needed
    later must be materialised by then."""
    paths: list[str] = []
    token = WRITTEN.set(paths)
    try:
        with setting(spark, SHUFFLE_SETTING, "true"):
            yield
    finally:
        WRITTEN.reset(token)
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared work folder that no other run uses. ``passing_tables``
    removes it in the end."""
    path = work_path(spark, name, uuid.uuid4().hex)
    if (written := WRITTEN.get()) is not None:
        written.append(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder below the shared work folder:
    for large tables, since checkpoints are not compressed. Rows go to Python in
    small batches, which executors hold in memory outside the heap."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    with setting(spark, BATCH_SETTING, BATCH_BYTES):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; text without other letters takes the faster way."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def slices(batches: Iterator[pa.RecordBatch], column: str,
           most_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that each holds about ``most_bytes`` of text (one
    row at least), with that column's values as bytes; null becomes empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        start = total = 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > most_bytes:
                yield _part(batch, texts, start, i)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield _part(batch, texts, start, batch.num_rows)
    # Python workers outlive their tasks; what they hold on to is missing in later ones.
    pa.default_memory_pool().release_unused()


def _part(batch, texts, start, end):
    values = texts.slice(start, end - start).cast(pa.large_binary()
                                                  if pa.types.is_large_string(texts.type)
                                                  else pa.binary())
    return batch.slice(start, end - start), [v or b"" for v in values.to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread what sets 64-bit numbers apart over all their bits."""
    x = (x ^ (x >> 31)) * FACTOR
    return x ^ (x >> 29)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, in order.

    A word's hash is a polynomial of its bytes, the difference of two running sums
    over the text. The text is taken in blocks, which end before a word that may go
    on. Words of ``LONG_WORD`` bytes or more are hashed on their own.
    """
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(text):
        part = np.frombuffer(text, np.uint8, min(BLOCK + 1, len(text) - at), at)
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = IN_WORD[part]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends, size = edges[::2], edges[1::2], len(part)
        if size > BLOCK and inside[-2]:
            size = int(starts[-1])
            if not size:
                word = text[at:].split(None, 1)[0]
                found.append(np.array([xxhash.xxh3_64_intdigest(word)], np.uint64))
                at += len(word)
                continue
            starts, ends = starts[:-1], ends[:-1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * POWERS[:len(part)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * INVERSES[starts])
        for i in np.flatnonzero(ends - starts >= LONG_WORD).tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(text[at + int(starts[i]):at + int(ends[i])])
        found.append(hashes)
        at += size
    return np.concatenate(found)
