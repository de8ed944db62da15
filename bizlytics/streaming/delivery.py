"""Streaming delivery jobs: monthly active users, the curated order table,
and the daily revenue table kept current as order files arrive.

All three run as Structured Streaming queries with a checkpoint, so a
stopped job resumes from the last committed micro-batch. Rows may arrive
weeks late; none is dropped, so no watermark is used: the monthly-user
state (one entry per distinct (month, user)) lives in the RocksDB state
store, and the daily revenue table is summed from what each batch added to a
day, beside one stored key for every order of a day and eatery.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
)

from bizlytics.functions.columns import money, month_start
from bizlytics.sources.sinks import read_table, replace_partitions, table_exists, upsert
from bizlytics.sources.tables import read_table as read_source
from bizlytics.streaming.sources import start_on_disk, stream_home, table_stream

MAU_SCHEMA = StructType([StructField("delivr_month", DateType()), StructField("mau", LongType())])

DAILY_REVENUE_SCHEMA = StructType([
    StructField("order_date", DateType()), StructField("eatery", StringType()),
    StructField("revenue", DecimalType(38, 2)), StructField("order_lines", LongType()),
    StructField("orders", LongType()),
])

ORDER_KEYS = StructType([
    StructField("order_date", DateType()), StructField("eatery", StringType()),
    StructField("order_id", LongType()),
])

ORDERS_CURATED_SCHEMA = StructType([
    StructField("order_date", DateType()), StructField("user_id", LongType()),
    StructField("order_id", LongType()), StructField("meal_id", LongType()),
    StructField("order_quantity", IntegerType()),
    StructField("delivr_month", DateType()),
])


# Monthly active users --------------------------------------------------------

def start_mau_stream(orders: DataFrame, checkpoint: str, table: str,
                     available_now: bool = True) -> StreamingQuery:
    """Distinct users per month from an order stream. Each micro-batch emits
    the months whose count changed, as absolute counts, and overwrites those
    month partitions of ``table``; replaying a batch rewrites the same values."""
    counts = (orders.select(month_start("order_date").alias("delivr_month"), "user_id")
                    .dropDuplicates(["delivr_month", "user_id"])
                    .groupBy("delivr_month").agg(F.count(F.lit(1)).alias("mau")))

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.select("delivr_month", "mau"), table, ["delivr_month"])

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_on_disk(orders.sparkSession, writer)


def mau_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monthly-user stream over a data folder's orders until caught
    up, then return the month table."""
    home = stream_home(spark, "delivery_mau", folder)
    q = start_mau_stream(table_stream(spark, folder, "delivery_orders.parquet"),
                         f"{home}/checkpoint", f"{home}/mau")
    q.awaitTermination()
    return read_table(spark, f"{home}/mau", MAU_SCHEMA)


# Curated order table ---------------------------------------------------------

def start_orders_sink(orders: DataFrame, checkpoint: str, table: str,
                      available_now: bool = True) -> StreamingQuery:
    """Land every order row once, unchanged, in the partition of its month.
    The file sink commits each micro-batch to its log together with the
    checkpoint, so a restart neither loses nor doubles rows; readers of the
    folder see only committed files."""
    curated = orders.withColumn("delivr_month", month_start("order_date"))
    writer = (curated.writeStream.format("parquet").outputMode("append")
                     .partitionBy("delivr_month")
                     .option("checkpointLocation", checkpoint).option("path", table))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def orders_sink_job(spark: SparkSession, folder: str) -> DataFrame:
    home = stream_home(spark, "delivery_orders_sink", folder)
    q = start_orders_sink(table_stream(spark, folder, "delivery_orders.parquet"),
                          f"{home}/checkpoint", f"{home}/orders")
    q.awaitTermination()
    return read_table(spark, f"{home}/orders", ORDERS_CURATED_SCHEMA)


# Daily revenue per eatery, merged per batch ----------------------------------

def daily_revenue(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_date, eatery, revenue, order_lines, orders) over order rows
    joined to the catalogue."""
    rows = orders.join(meals, "meal_id")
    return rows.groupBy("order_date", "eatery").agg(
        money(F.sum(F.col("meal_price") * F.col("order_quantity"))).alias("revenue"),
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_id").alias("orders"))


def merge_daily_batch(spark: SparkSession, batch: DataFrame, batch_id: int, meals: DataFrame,
                      home: str) -> None:
    """Merge one batch of order rows into the daily revenue table ``home``/daily.

    1. Store the batch's (day, eatery, order) keys that no earlier batch has, in
       ``orders``. Only keys of the batch's own days are compared, so an order that
       comes in pieces counts once, and order rows are never read again.
    2. Store what the batch adds to each day and eatery, in ``added``.
    3. Sum that over all batches for the batch's days, and upsert the sums.
    4. Record the batch in the log ``batches``.
    Each step replaces what the same batch wrote before, so a restart that repeats a
    batch leaves the same tables.
    """
    day = ["order_date", "eatery"]
    number = F.lit(batch_id).cast("bigint").alias("batch_id")
    month = month_start("order_date").alias("delivr_month")
    # One row per day of the batch: bounded by the span the batch covers.
    rows_of_day = dict(batch.groupBy("order_date").count().collect())
    months = sorted({dt.date(d.year, d.month, 1) for d in rows_of_day})

    def of_days(table: str, schema: StructType) -> DataFrame:
        schema = StructType([*schema, StructField("delivr_month", DateType()), StructField("batch_id", LongType())])
        rows = spark.read.schema(schema).parquet(f"{home}/{table}")
        return rows.where(F.col("delivr_month").isin(months) & F.col("order_date").isin(list(rows_of_day)))

    if rows_of_day:
        lines = batch.join(meals, "meal_id")
        fresh = lines.select(*day, "order_id").distinct()
        if table_exists(spark, f"{home}/orders"):
            known = of_days("orders", ORDER_KEYS).where(F.col("batch_id") < batch_id)
            fresh = fresh.join(known.select(*day, "order_id"), [*day, "order_id"], "left_anti")
        # Sorted by day, so that later batches skip the row groups of other days.
        replace_partitions(fresh.select("*", month, number).sortWithinPartitions("delivr_month", "order_date"),
                           f"{home}/orders", ["delivr_month", "batch_id"])
        sums = lines.groupBy(*day).agg(
            money(F.sum(F.col("meal_price") * F.col("order_quantity"))).alias("revenue"),
            F.count(F.lit(1)).alias("order_lines"))
        orders = (of_days("orders", ORDER_KEYS).where(F.col("batch_id") == batch_id)
                  .groupBy(*day).agg(F.count(F.lit(1)).alias("orders")))
        replace_partitions(sums.join(orders, day, "left").select(
            *day, "revenue", "order_lines", F.coalesce("orders", F.lit(0)).alias("orders"), month, number),
            f"{home}/added", ["delivr_month", "batch_id"])
        totals = of_days("added", DAILY_REVENUE_SCHEMA).where(F.col("batch_id") <= batch_id).groupBy(*day).agg(
            *[F.sum(c).alias(c) for c in ("revenue", "order_lines", "orders")])
        upsert(spark, totals.to(DAILY_REVENUE_SCHEMA).select("*", month), f"{home}/daily", day, ["delivr_month"])
    rows = F.lit(sum(rows_of_day.values())).cast("bigint").alias("rows")
    replace_partitions(spark.range(1).select(number, rows), f"{home}/batches", ["batch_id"])


def start_daily_revenue(spark: SparkSession, orders: DataFrame, meals: DataFrame, home: str,
                        available_now: bool = True) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_daily_batch(spark, batch, batch_id, meals, home)

    writer = (orders.writeStream.foreachBatch(write)
                    .option("checkpointLocation", f"{home}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    home = stream_home(spark, "delivery_revenue_by_day", folder)
    q = start_daily_revenue(spark, table_stream(spark, folder, "delivery_orders.parquet"),
                            read_source(spark, folder, "meals"), home)
    q.awaitTermination()
    if not table_exists(spark, f"{home}/daily"):
        return spark.createDataFrame([], DAILY_REVENUE_SCHEMA)
    return read_table(spark, f"{home}/daily", DAILY_REVENUE_SCHEMA)


# Reference SQL (DuckDB): what each stream's final table holds ----------------

MAU_STREAM_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS delivr_month, COUNT(DISTINCT user_id) AS mau
FROM delivery_orders GROUP BY 1
"""

ORDERS_SINK_SQL = """
SELECT order_date, user_id, order_id, meal_id, order_quantity,
       CAST(date_trunc('month', order_date) AS DATE) AS delivr_month
FROM delivery_orders
"""

DAILY_REVENUE_SQL = """
SELECT o.order_date, m.eatery, CAST(SUM(m.meal_price * o.order_quantity) AS DECIMAL(38,2)) AS revenue,
       COUNT(*) AS order_lines, COUNT(DISTINCT o.order_id) AS orders
FROM delivery_orders o JOIN meals m ON o.meal_id = m.meal_id GROUP BY 1, 2
"""
