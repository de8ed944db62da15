"""Streaming fulfilment jobs: pizzas and orders per hour of order time, and
each runner's assigned and delivered orders.

Both keep their running state in the streaming state store (checkpointed,
restartable). After every micro-batch the changed runners are merged into a result
table, and the changed orders of an hour are added to one. Late rows still count in
their own hour: no watermark drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType, LongType, StructField, StructType, TimestampNTZType,
)

from bizlytics.functions.columns import is_missing_text
from bizlytics.sources.sinks import read_table, replace_partitions, table_exists, upsert
from bizlytics.streaming.sources import stream_home, table_stream

HOUR_ORDER_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()), StructField("order_id", LongType()),
    StructField("pizzas", LongType()), StructField("batch_id", LongType()),
])
RUNNER_SCHEMA = StructType([
    StructField("runner_id", IntegerType()), StructField("assigned", LongType()),
    StructField("delivered", LongType()), StructField("bucket", IntegerType()),
])


def _start(query_df: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (query_df.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Pizzas and orders per hour ----------------------------------------------------

def start_hourly_pizzas(spark: SparkSession, pizzas: DataFrame, home: str,
                        available_now: bool = True,
                        late_after: str | None = None) -> StreamingQuery:
    """Count pizza rows per (one-hour window, order). The state key is fine
    grained, so it spreads over the state partitions. Every micro-batch adds the
    new counts of the keys it changed to ``home``/hour_orders, at a cost that follows
    the batch and not the table; ``hourly_result`` reads the per-hour result from it.

    By default every late row still counts and the state keeps every
    (hour, order) key. ``late_after`` (such as ``"2 hours"``) sets an
    event-time watermark instead: windows older than the latest order time
    minus that delay are final, their state is dropped, and rows arriving
    for them are ignored, which bounds the state for endless streams.
    """
    # Event time must be a zoned timestamp for a watermark; the wall-clock
    # order time converts there and back unchanged.
    source = pizzas.withColumn("_event", F.col("order_time").cast("timestamp"))
    if late_after:
        source = source.withWatermark("_event", late_after)
    per_order = (source.groupBy(F.window("_event", "1 hour").alias("w"), "order_id")
                       .agg(F.count(F.lit(1)).alias("pizzas"))
                       .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                               "order_id", "pizzas"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A repeated batch replaces what it wrote before.
        updates = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(updates, f"{home}/hour_orders", ["batch_id"])

    return _start(per_order, write, f"{home}/checkpoint", available_now)


def hourly_result(spark: SparkSession, table: str) -> DataFrame:
    """Pizzas (sum) and orders (number of keys) per hour. Counts of a key only grow,
    so its newest one is its largest."""
    rows = read_table(spark, table, HOUR_ORDER_SCHEMA)
    newest = rows.groupBy("window_start", "order_id").agg(F.max("pizzas").alias("pizzas"))
    return (newest.groupBy("window_start")
            .agg(F.sum("pizzas").cast("bigint").alias("num_pizzas"),
                 F.count(F.lit(1)).alias("num_orders")))


def hourly_pizzas_job(spark: SparkSession, folder: str) -> DataFrame:
    home = stream_home(spark, "pizza_hours_by_batch", folder)
    start_hourly_pizzas(spark, table_stream(spark, folder, "pizza_orders.parquet"),
                        home).awaitTermination()
    return hourly_result(spark, f"{home}/hour_orders")


# Runner deliveries ------------------------------------------------------------

RUNNER_BUCKETS = 16


def start_runner_deliveries(spark: SparkSession, runner_orders: DataFrame, home: str,
                            available_now: bool = True) -> StreamingQuery:
    """Per runner: all hand-offs, and those with pickup time, distance and
    duration all present (not NULL, blank or 'null' in any case)."""
    present = (~is_missing_text("pickup_time") & ~is_missing_text("distance")
               & ~is_missing_text("duration"))
    counts = runner_orders.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned"), F.count_if(present).alias("delivered"))

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.withColumn("bucket", F.pmod(F.col("runner_id"), F.lit(RUNNER_BUCKETS)))
        upsert(spark, updates, f"{home}/runners", ["runner_id"], ["bucket"])

    return _start(counts, write, f"{home}/checkpoint", available_now)


def runner_deliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    home = stream_home(spark, "runner_deliveries", folder)
    start_runner_deliveries(spark, table_stream(spark, folder, "runner_orders.parquet"),
                            home).awaitTermination()
    if not table_exists(spark, f"{home}/runners"):
        return spark.createDataFrame([], RUNNER_SCHEMA).drop("bucket")
    return read_table(spark, f"{home}/runners", RUNNER_SCHEMA).drop("bucket")


# Reference SQL (DuckDB): what each stream's final table holds ----------------

HOURLY_PIZZAS_SQL = """
SELECT date_trunc('hour', order_time) AS window_start, COUNT(*) AS num_pizzas,
       COUNT(DISTINCT order_id) AS num_orders
FROM pizza_orders GROUP BY 1
"""

_PRESENT = "(NOT ({c} IS NULL OR trim({c}) = '' OR lower(trim({c})) = 'null'))"

RUNNER_DELIVERIES_SQL = f"""
SELECT runner_id, COUNT(*) AS assigned,
       COUNT(*) FILTER (WHERE {_PRESENT.format(c='pickup_time')} AND {_PRESENT.format(c='distance')}
                        AND {_PRESENT.format(c='duration')}) AS delivered
FROM runner_orders GROUP BY runner_id
"""
