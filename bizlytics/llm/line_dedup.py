"""Drop lines that an earlier document already has, and take that back when documents go.

An index in a shared folder keeps an exact reference for every line of every
document: the line's digest, the document and the line's places in it. Adding
documents writes references that count 1, removing them writes the same ones with -1.
A line with two references or more is repeated. All documents but the one with the
smallest id lose it; if that one is removed, the next has the line again.

Cuckoo filters, sharded by the lines' digests, hold a short fingerprint of each
repeated line. They let most references be passed over before the exact comparison
and, unlike Bloom filters, can forget a line. Whatever they let through is checked
against the references, so a false hit changes nothing.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.text import mix, slices, stored
from bizlytics.session import work_path
from bizlytics.sources.sinks import materialise, table_exists
from bizlytics.sources.tables import read_table

SLOTS = 4  # fingerprints of a bucket
BUCKETS = 1 << 15  # of a shard's filter, which takes 256 KB
SHARD_LINES = 80_000  # fills a filter by three fifths
MOST_KICKS = 500
BROADCAST_FILTERS = 256  # 64 MB; with more, all references are compared exactly
BROADCAST_LINES = 1_000_000  # lines (24 bytes each) that go to all tasks
BROADCAST_PLACES = 4_000_000  # numbers (4 bytes each) that go to all tasks
LINE = ["line", "check"]  # the two halves of a digest


# Cuckoo filter of one shard --------------------------------------------------

def fingerprints(line: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint, never 0, and first bucket of every line."""
    return np.maximum(check & 0xFFFF, 1).astype(np.uint16), line & BUCKETS - 1


def other_bucket(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    return bucket ^ (mix(prints.astype(np.uint64) + np.uint64(1 << 40)) >> 20).astype(np.int64) & BUCKETS - 1


def contains(table: np.ndarray, line: np.ndarray, check: np.ndarray) -> np.ndarray:
    prints, bucket = fingerprints(line, check)
    return ((table[bucket] == prints[:, None])
            | (table[other_bucket(bucket, prints)] == prints[:, None])).any(axis=1)


def insert(table: np.ndarray, line: np.ndarray, check: np.ndarray) -> bool:
    """Add lines to a filter; False if it is too full for them.

    In each step one fingerprint a bucket takes a free slot, or that of another
    fingerprint, which then goes on to its other bucket.
    """
    prints, bucket = fingerprints(line, check)
    for step in range(MOST_KICKS):
        if not len(prints):
            return True
        first = np.unique(bucket, return_index=True)[1]
        at, new = bucket[first], prints[first]
        free = table[at] == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), (at + step) % SLOTS)
        old = table[at, slot]
        table[at, slot] = new
        prints = np.concatenate([np.delete(prints, first), old[old > 0]])
        bucket = np.concatenate([np.delete(bucket, first), other_bucket(at, old)[old > 0]])
    return False


def remove(table: np.ndarray, line: np.ndarray, check: np.ndarray) -> None:
    """Take lines out of a filter that holds them."""
    prints, bucket = fingerprints(line, check)
    while len(prints):
        here = (table[bucket] == prints[:, None]).any(axis=1)
        at = np.where(here, bucket, other_bucket(bucket, prints))
        slot = (table[at] == prints[:, None]).argmax(axis=1)
        first = np.unique(at * SLOTS + slot, return_index=True)[1]
        table[at[first], slot[first]] = 0
        prints, bucket = np.delete(prints, first), np.delete(bucket, first)


# Index of references ---------------------------------------------------------

def find_lines(documents: DataFrame, shortest: int) -> DataFrame:
    """``line``, ``check``, ``id``, ``text_key`` and ``places`` of every distinct line
    of a document that has ``shortest`` characters or more between its outer blanks."""
    def run(batches):
        for batch, texts in slices(batches, "text"):
            digests, places, owners = [], [], []
            for i, text in enumerate(texts):
                found = {}
                for place, line in enumerate(text.lower().split(b"\n")):
                    line = line.strip()
                    if len(line) >= shortest and len(line.decode(errors="replace")) >= shortest:
                        found.setdefault(xxhash.xxh3_128_digest(line), []).append(place)
                digests += found
                places += found.values()
                owners += [i] * len(found)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            owners = pa.array(owners, pa.int32())
            yield pa.record_batch({
                "line": halves[:, 0].copy(), "check": halves[:, 1].copy(),
                **{c: batch.column(c).take(owners) for c in ("id", "text_key")},
                "places": pa.array(places, pa.list_(pa.int32()))})

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"line long, check long, id {kind}, text_key long, places array<int>")


def keyed(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def read_references(spark: SparkSession, home: str) -> DataFrame:
    return spark.read.parquet(f"{home}/references")


def last_batch(spark: SparkSession, home: str) -> int:
    """Number of the newest batch of references, -1 without any."""
    if not table_exists(spark, f"{home}/references"):
        return -1
    newest = read_references(spark, home).agg(F.max("batch")).first()[0]
    return -1 if newest is None else newest


def repeated(references: DataFrame, name: str = "references") -> DataFrame:
    return references.groupBy(*LINE).agg(F.sum("change").alias(name))


def changed_lines(references: DataFrame, batch: int) -> DataFrame:
    """Lines that the batch made repeated (``added``) or single again."""
    now = repeated(references.where(F.col("batch") == batch), "now")
    before = repeated(references.where(F.col("batch") < batch).join(now, LINE, "left_semi"), "before")
    before_n = F.coalesce("before", F.lit(0))
    return (now.join(before, LINE, "left")
            .select(*LINE, (before_n < 2).alias("added"), (before_n + F.col("now") >= 2).alias("after"))
            .where(F.col("added") == F.col("after")).drop("after"))


def shard_of(shards: int) -> Column:
    return F.shiftrightunsigned("line", 40) % shards


def update_filters(spark: SparkSession, home: str, batch: int) -> None:
    """Bring the filters up to date with a batch. They are built anew from all
    references if there are none for the batch before, or if they would get too full."""
    references, old = read_references(spark, home), f"{home}/filters/{batch - 1}"
    shards = held = 0
    if batch and table_exists(spark, old):
        shards, held = spark.read.parquet(old).agg(F.max("shards"), F.sum("lines")).first()
        lines = materialise(changed_lines(references, batch))
        held = (held or 0) + (lines.agg(F.sum(F.when(F.col("added"), 1).otherwise(-1))).first()[0] or 0)
    if not shards or held > shards * SHARD_LINES:
        lines = materialise(repeated(references).where("references >= 2").select(*LINE, F.lit(True).alias("added")))
        shards = 1 << max(0, int(np.ceil(np.log2(max(1, lines.count()) * 1.5 / SHARD_LINES))))
        filters = spark.createDataFrame([], "shard long, filter binary, lines long")
    else:
        filters = spark.read.parquet(old).drop("shards")

    def update(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        table, count = np.zeros((BUCKETS, SLOTS), np.uint16), 0
        if len(filters):
            count = int(filters["lines"][0])
            table = np.frombuffer(filters["filter"][0] or table.tobytes(), np.uint16).reshape(-1, SLOTS).copy()
        is_open = len(filters) > 0 and not filters["filter"][0]
        new, gone = lines[lines["added"]], lines[~lines["added"]]
        remove(table, gone["line"].to_numpy(), gone["check"].to_numpy())
        fits = insert(table, new["line"].to_numpy(), new["check"].to_numpy()) and not is_open
        # A filter without content lets every line through.
        shard = (lines if len(lines) else filters)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [table.tobytes() if fits else b""],
                             "lines": [count + len(new) - len(gone)]})

    # Digests spread evenly, so a group has about SHARD_LINES lines at most.
    groups = lines.withColumn("shard", shard_of(shards)).groupBy("shard").cogroup(filters.groupBy("shard"))
    (groups.applyInPandas(update, "shard long, filter binary, lines long")
     .withColumn("shards", F.lit(shards)).write.mode("overwrite").parquet(f"{home}/filters/{batch}"))


def possibly_repeated(references: DataFrame, filters: DataFrame) -> DataFrame:
    """References whose lines the filters hold, or all if the filters are too large."""
    if filters.limit(BROADCAST_FILTERS + 1).count() > BROADCAST_FILTERS:
        return references
    rows = filters.collect()
    shared = references.sparkSession.sparkContext.broadcast({r.shard: bytes(r.filter) for r in rows})
    shards = rows[0].shards if rows else 1

    def run(batches):
        for batch in batches:
            line, check = (batch.column(c).to_numpy() for c in LINE)
            shard = (line.view(np.uint64) >> np.uint64(40)).astype(np.int64) % shards
            hit = np.zeros(len(line), bool)
            for number in np.unique(shard).tolist():
                own = shard == number
                if (content := shared.value.get(number)) is not None:
                    table = np.frombuffer(content, np.uint16).reshape(-1, SLOTS)
                    hit[own] = contains(table, line[own], check[own]) if content else True
            yield batch.filter(pa.array(hit))

    return references.mapInArrow(run, references.schema)


# Operations ------------------------------------------------------------------

def change_documents(documents: DataFrame, home: str, change: int, id_col: str, text_col: str,
                     shortest: int) -> None:
    spark = documents.sparkSession
    batch = last_batch(spark, home) + 1
    (find_lines(keyed(documents, id_col, text_col), shortest).withColumn("change", F.lit(change))
     .write.mode("overwrite").parquet(f"{home}/references/batch={batch}"))
    update_filters(spark, home, batch)


def add_documents(documents: DataFrame, home: str, id_col: str = "doc_id", text_col: str = "text",
                  shortest: int = 10) -> None:
    """Add documents to the index in the shared folder ``home``.

    Lines shorter than ``shortest`` characters are never dropped. One change to an
    index may run at a time; one that was cut off can be run again.
    """
    change_documents(documents, home, 1, id_col, text_col, shortest)


def remove_documents(documents: DataFrame, home: str, id_col: str = "doc_id", text_col: str = "text",
                     shortest: int = 10) -> None:
    """Take documents, given as they were added, out of the index again."""
    change_documents(documents, home, -1, id_col, text_col, shortest)


def repeated_places(spark: SparkSession, home: str) -> DataFrame:
    """``id``, ``text_key`` and ``places`` of the lines that a smaller id also has."""
    references, filters = read_references(spark, home), f"{home}/filters/{last_batch(spark, home)}"
    if table_exists(spark, filters):
        references = possibly_repeated(references, spark.read.parquet(filters))
    live = references.groupBy(*LINE, "id", "text_key").agg(F.sum("change").alias("n"), F.max("places").alias("places"))
    live = stored(live.where("n > 0"), "live-references")
    first = (live.groupBy(*LINE).agg(F.sum("n").alias("n"), F.min("id").alias("first"))
             .where("n >= 2 and first is not null").drop("n"))
    first = materialise(first)
    few = first.limit(BROADCAST_LINES + 1).count() <= BROADCAST_LINES
    later = live.join(F.broadcast(first) if few else first, LINE).where("id is null or id > first")
    return later.groupBy("id", "text_key").agg(F.flatten(F.collect_list("places")).alias("places"))


def drop_repeated_lines(documents: DataFrame, home: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Id, n_lines, n_dropped and the remaining text of documents in the index.

    Lines are equal if they are without outer blanks and with A-Z in lower case. A
    document loses a line, wherever it has it, if a document with a smaller id has it
    too. A null text is one empty line; a null id is larger than any other. Repeated
    rows each get a result row and lose the same lines. A document that is not in the
    index, or with another text, stays whole. Other columns are ignored.
    """
    places = stored(repeated_places(documents.sparkSession, home), "repeated-lines")
    numbers = places.agg(F.sum(F.size("places") + 8)).first()[0] or 0
    places = places.withColumnsRenamed({"id": "own_id", "text_key": "own_key"})
    rows = keyed(documents, id_col, text_col)
    rows = rows.join(F.broadcast(places) if numbers <= BROADCAST_PLACES else places,
                     rows.id.eqNullSafe(places.own_id) & (rows.text_key == places.own_key), "left")

    def run(batches):
        for batch, texts in slices(batches, "text"):
            total, left = [], []
            for text, places in zip(texts, batch.column("places").to_pylist()):
                lines = text.split(b"\n")
                total.append(len(lines))
                if places:
                    gone = set(places)
                    lines = [line for i, line in enumerate(lines) if i not in gone]
                left.append((len(lines), b"\n".join(lines)))
            yield pa.record_batch({
                "id": batch.column("id"), "n_lines": pa.array(total, pa.int64()),
                "n_dropped": pa.array([n - kept for n, (kept, _) in zip(total, left)], pa.int64()),
                "text": pa.array([text for _, text in left], pa.binary()).view(pa.string())})

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.select("id", "text", "places")
            .mapInArrow(run, f"id {kind}, n_lines long, n_dropped long, text string")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def drop_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what is left of every document of a data folder, with a new index."""
    documents, home = read_table(spark, folder, "documents"), work_path(spark, "line-index", uuid.uuid4().hex)
    add_documents(documents, home)
    left = drop_repeated_lines(documents, home)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
