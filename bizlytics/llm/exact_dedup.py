"""Find equal texts with a stateful stream of document digests.

Arrivals (digest, id and place of each document) are landed as files and read as
a stream. The state keeps, for every digest ever seen, how many documents had it
and the id and place of the one that stays. It lives in RocksDB on the executors'
disks, is saved to the checkpoint folder after each batch and never expires, so
a later run with the same ``home`` goes on with new arrivals.

A repeated digest is a hit, not yet a copy: the full texts of all hits are
grouped by their bytes, and texts that merely share a digest are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.llm.text import lower_ascii, new_folder, passing_tables
from bizlytics.sources.sinks import materialise
from bizlytics.sources.tables import read_table

BROADCAST_ROWS = 200_000  # places of rows (some 100 bytes each) sent to all tasks
PLACE = ["file", "row"]
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # Else the state stays open, in memory outside the heap, through all later jobs.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # Else every state partition reserves some megabytes of disk, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def with_place(documents: DataFrame, *columns: Column) -> DataFrame:
    """The given columns, and the file and row that each document was read from."""
    return documents.select(*columns, F.col("_metadata.file_path").alias("file"),
                            F.col("_metadata.row_index").alias("row"))


def narrow(documents: DataFrame, places: DataFrame, how: str, *columns: Column) -> DataFrame:
    """Columns of the documents at (or, with ``left_anti``, not at) the given places. A
    short list goes to every task, so that texts are not shuffled for it."""
    few = places.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return with_place(documents, *columns).join(F.broadcast(places) if few else places, PLACE, how)


def track_arrivals(spark: SparkSession, home: str) -> DataFrame:
    """Feed new files of ``home``/arrivals to the state; return for each digest
    its number of documents (``copies``) and the latest of them (``last``)."""
    session = spark.newSession()
    partitions = "spark.sql.shuffle.partitions"
    for key, value in [*STATE_SETTINGS.items(), (partitions, spark.conf.get(partitions))]:
        session.conf.set(key, value)
    schema = spark.read.parquet(f"{home}/arrivals").schema
    seen = (session.readStream.schema(schema).parquet(f"{home}/arrivals")
            .groupBy("digest")
            .agg(F.count("*").alias("copies"), F.max(F.struct("id", *PLACE)).alias("last")))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{home}/seen/batch={number}")

    query = (seen.writeStream.outputMode("update").foreachBatch(save)
             .option("checkpointLocation", f"{home}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    # A digest is written again when it gets more copies; the largest number is the newest.
    newest = F.max(F.struct("copies", "last")).alias("newest")
    return (spark.read.schema(f"digest string, copies long, last struct<id: "
                              f"{schema['id'].dataType.simpleString()}, file: string, row: long>")
            .parquet(f"{home}/seen").groupBy("digest").agg(newest).select("digest", "newest.*"))


def find_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                home: str | None = None, digest_chars: int = 64) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256, file, row.

    ``documents`` must be read straight from Parquet files, whose paths and row
    numbers locate the texts. Texts are equal if they are after lower-casing A-Z
    only; null counts as empty. Of equal texts the one with the largest id stays
    (null is smaller than any), and of equal ids the one at the last place.
    ``home`` is a shared folder for the state, by default a new one for this run;
    ``digest_chars`` shortens the digest that the state keeps.
    """
    spark = documents.sparkSession
    home = home or new_folder(spark, "exact-dedup")
    text = F.coalesce(lower_ascii(F.col(text_col)), F.lit(""))
    sha = F.sha2(text, 256)
    own_id = F.col(id_col).alias("id")
    (with_place(documents, own_id, sha.alias("text_sha256"))
     .withColumn("digest", F.left("text_sha256", F.lit(digest_chars)))
     .write.mode("append").parquet(f"{home}/arrivals"))
    arrivals = spark.read.parquet(f"{home}/arrivals")
    # The state is written out first, so that Spark can split a digest that many documents have.
    found = materialise(arrivals.join(materialise(track_arrivals(spark, home)), "digest")
                        .select("id", *PLACE, "text_sha256", "digest", "copies", "last"))

    # Full texts of all hits, grouped by their bytes; copies collapse before the shuffle.
    hits = found.where("copies > 1").select(*PLACE, "digest")
    texts = narrow(documents, hits, "inner", text.alias("bytes"), own_id)
    clashes = (texts.groupBy("digest", "bytes").agg(F.count("*").alias("n"))
               .groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1"))
    clashes = materialise(clashes.select("digest"))
    same = Window.partitionBy("digest", "bytes")
    if not clashes.isEmpty():
        apart = (texts.join(clashes, "digest", "left_semi")
                 .withColumn("own_copies", F.count("*").over(same))
                 .withColumn("own_last", F.max(F.struct("id", *PLACE)).over(same))
                 .select(*PLACE, "own_copies", "own_last"))
        found = (found.join(apart, PLACE, "left")
                 .withColumn("copies", F.coalesce("own_copies", "copies"))
                 .withColumn("last", F.coalesce("own_last", "last")))
    kept = (F.col("last.file") == F.col("file")) & (F.col("last.row") == F.col("row"))
    return found.select(F.col("id").alias(id_col), F.col("last.id").alias("keep_id"),
                        F.col("copies").alias("group_size"), kept.alias("kept"),
                        "text_sha256", *PLACE)


def drop_copies(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without the rows whose text another row keeps; columns stay as they are."""
    with passing_tables(documents.sparkSession):
        dropped = materialise(find_copies(documents, **options).where("not kept").select(*PLACE))
    return narrow(documents, dropped, "left_anti", F.struct("*").alias("document")).select("document.*")


def find_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among the documents of a data folder."""
    return find_copies(read_table(spark, folder, "documents")).drop(*PLACE)
