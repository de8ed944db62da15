"""Streaming jobs fed in several steps, with a stop and restart between
steps and late rows for an earlier month in the last step: the final tables
must equal the batch computation over all rows."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from bizlytics.streaming import delivery as ds
from bizlytics.streaming import fulfil as fs
from bizlytics.streaming.sources import table_stream


def _drop_file(df, folder, name):
    """Add one Parquet file to a source folder (the way files arrive): write
    the small test frame as one file elsewhere, then copy it in whole."""
    scratch = tempfile.mkdtemp(prefix="stream-part-")
    df.coalesce(1).write.parquet(f"{scratch}/out")
    part = glob.glob(f"{scratch}/out/part-*.parquet")[0]
    shutil.copy(part, os.path.join(folder, name))


@pytest.fixture(scope="module")
def tiny(data_root):
    return os.path.join(data_root, "sf0.001")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_revenue_and_mau_streams_restart_and_merge_late_rows(spark, tiny):
    orders = spark.read.parquet(os.path.join(tiny, "delivery_orders.parquet"))
    meals = spark.read.parquet(os.path.join(tiny, "meals.parquet"))
    early = orders.where(F.col("order_date") < F.lit("2018-08-01").cast("date"))
    late = orders.where(F.col("order_date") >= F.lit("2018-08-01").cast("date"))
    again = early.where(F.month("order_date") == 5)  # late copies of May rows
    src = tempfile.mkdtemp(prefix="stream-src-")
    home = tempfile.mkdtemp(prefix="stream-home-")

    def run():
        q1 = ds.start_daily_revenue(spark, table_stream(spark, src), meals, home)
        q1.awaitTermination()
        q2 = ds.start_mau_stream(table_stream(spark, src), f"{home}/mau_ck", f"{home}/mau")
        q2.awaitTermination()

    _drop_file(early, src, "a.parquet")
    run()
    _drop_file(late, src, "b.parquet")
    _drop_file(again, src, "c.parquet")
    run()  # restart: resumes from the checkpoints, reads only the new files

    everything = early.unionByName(late).unionByName(again)
    got = spark.read.schema(ds.DAILY_REVENUE_SCHEMA).parquet(f"{home}/daily")
    want = ds.daily_revenue(meals, everything).to(ds.DAILY_REVENUE_SCHEMA)
    assert _sorted(got.select(*ds.DAILY_REVENUE_SCHEMA.fieldNames())) == _sorted(want)

    mau = spark.read.schema(ds.MAU_SCHEMA).parquet(f"{home}/mau").select("delivr_month", "mau")
    want_mau = (everything.groupBy(F.trunc("order_date", "month").alias("delivr_month"))
                .agg(F.count_distinct("user_id").alias("mau")))
    assert _sorted(mau) == _sorted(want_mau)


def test_a_late_row_reads_no_landed_orders_and_a_repeated_batch_counts_once(spark, tmp_path):
    # Made-up orders: order 1 comes in two batches, meal 9 is unknown.
    day = dt.date(2018, 5, 1)
    batches = [[(day, 1, 1, 1, 2), (day, 1, 1, 2, 1), (day, 2, 2, 1, None)],
               [(day, 1, 1, 1, 1), (day, 3, 3, 2, 1), (day + dt.timedelta(40), 3, 4, 9, 1)], [], [(day, 1, 1, 3, 1)]]
    schema = "order_date date, user_id long, order_id long, meal_id long, order_quantity int"
    meals = spark.createDataFrame([(1, "A", 2), (2, "A", 5), (3, "b", None)], "meal_id long, eatery string, meal_price int")
    for number in (0, 1, 1, 2, 3, 3):
        ds.merge_daily_batch(spark, spark.createDataFrame(batches[number], schema), number, meals, str(tmp_path))
    daily = spark.read.parquet(str(tmp_path / "daily")).select("order_date", "eatery", "revenue", "order_lines", "orders")
    assert _sorted(daily) == [(day, "A", 16, 5, 3), (day, "b", None, 1, 1)]
    stored = spark.read.parquet(str(tmp_path / "orders"))
    assert stored.count() == 4 and "order_quantity" not in stored.columns
    assert _sorted(spark.read.parquet(str(tmp_path / "batches")).select("batch_id", "rows")) == [(0, 3), (1, 3), (2, 0), (3, 1)]


@pytest.mark.parametrize("max_bytes, batches", [(None, [(0, 30)]), (1, [(0, 10), (1, 10), (2, 10)])])
def test_waiting_files_are_merged_in_batches_of_limited_size(spark, tmp_path, max_bytes, batches):
    # Made-up orders: every file adds a line to the same ten orders of one day.
    source, home, day = tmp_path / "orders", str(tmp_path / "home"), dt.date(2018, 5, 1)
    source.mkdir()
    schema = "order_date date, user_id long, order_id long, meal_id long, order_quantity int"
    for name in ("a.parquet", "b.parquet", "c.parquet"):
        _drop_file(spark.createDataFrame([(day, 1, order, 1, 2) for order in range(10)], schema), str(source), name)
    meals = spark.createDataFrame([(1, "A", 3)], "meal_id long, eatery string, meal_price int")
    stream = table_stream(spark, str(source), **({"max_bytes": max_bytes} if max_bytes else {}))
    ds.start_daily_revenue(spark, stream, meals, home).awaitTermination()
    assert _sorted(spark.read.parquet(f"{home}/batches").select("batch_id", "rows")) == batches
    daily = spark.read.parquet(f"{home}/daily").select("order_date", "eatery", "revenue", "order_lines", "orders")
    assert _sorted(daily) == [(day, "A", 180, 30, 10)]


def test_a_batch_of_unknown_meals_adds_nothing(spark, tmp_path):
    # Made-up orders: no meal of the first batch is in the catalogue.
    day, schema = dt.date(2018, 5, 1), "order_date date, user_id long, order_id long, meal_id long, order_quantity int"
    meals = spark.createDataFrame([(1, "A", 3)], "meal_id long, eatery string, meal_price int")
    for number, meal in enumerate((9, 1)):
        ds.merge_daily_batch(spark, spark.createDataFrame([(day, 1, 1, meal, 2)], schema), number, meals, str(tmp_path))
    daily = spark.read.parquet(str(tmp_path / "daily")).select("order_date", "eatery", "revenue", "order_lines", "orders")
    assert _sorted(daily) == [(day, "A", 6, 1, 1)]


def test_monthly_users_take_waiting_files_at_once_and_keep_state_on_disk(spark, tmp_path):
    # Made-up orders: the same users order again in every file.
    source, home, name = tmp_path / "orders", tmp_path / "home", "spark.sql.streaming.stateStore.providerClass"
    source.mkdir()
    for day in (1, 2, 3):
        rows = [(dt.date(2018, 5, day), user) for user in range(5 + day)]
        _drop_file(spark.createDataFrame(rows, "order_date date, user_id long"), str(source), f"{day}.parquet")
    before = spark.conf.get(name)
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    spark.conf.set(name, heap)
    try:
        ds.start_mau_stream(table_stream(spark, str(source)), str(home / "state"), str(home / "mau")).awaitTermination()
        assert spark.conf.get(name) == heap
    finally:
        spark.conf.set(name, before)
    assert [p.name for p in (home / "state" / "commits").iterdir() if p.name.isdigit()] == ["0"]
    assert "RocksDBStateStoreProvider" in (home / "state" / "offsets" / "0").read_text()
    assert _sorted(spark.read.parquet(str(home / "mau")).select("delivr_month", "mau")) == [(dt.date(2018, 5, 1), 8)]


def test_hourly_pizzas_add_only_the_orders_a_batch_changed(spark, tmp_path):
    # Made-up pizzas: the second file has a late one for order 1 and a new order 3.
    source, home = tmp_path / "pizzas", str(tmp_path / "home")
    source.mkdir()
    nine, ten = dt.datetime(2021, 1, 1, 9, 30), dt.datetime(2021, 1, 1, 10, 5)
    for name, rows in (("a", [(1, nine), (1, nine), (2, nine), (2, ten)]), ("b", [(1, nine), (3, ten)])):
        _drop_file(spark.createDataFrame(rows, "order_id long, order_time timestamp_ntz"), str(source), f"{name}.parquet")
        fs.start_hourly_pizzas(spark, table_stream(spark, str(source)), home).awaitTermination()
    found = fs.hourly_result(spark, f"{home}/hour_orders")
    assert _sorted(found) == [(ten.replace(minute=0), 2, 2), (nine.replace(minute=0), 4, 2)]
    written = spark.read.parquet(f"{home}/hour_orders").groupBy("batch_id").count()
    assert _sorted(written) == [(0, 3), (1, 2)]


def test_runner_counts_are_written_with_one_file_for_each_bucket(spark, tmp_path):
    # Made-up hand-offs of 200 runners, spread over several files.
    source, home = tmp_path / "runners", str(tmp_path / "home")
    source.mkdir()
    for name in ("a", "b", "c"):
        rows = spark.range(200).selectExpr("cast(id as int) runner_id", "'x' pickup_time", "'1' distance", "'null' duration")
        _drop_file(rows, str(source), f"{name}.parquet")
    fs.start_runner_deliveries(spark, table_stream(spark, str(source)), home).awaitTermination()
    table = spark.read.parquet(f"{home}/runners")
    assert _sorted(table.select("runner_id", "assigned", "delivered")) == _sorted(spark.range(200).selectExpr("cast(id as int)", "3L", "0L"))
    assert len(table.inputFiles()) == fs.RUNNER_BUCKETS


def test_order_sink_lands_waiting_files_in_one_batch_and_each_row_once(spark, tmp_path):
    # Made-up orders: every file repeats the same row twice.
    source, home, day = tmp_path / "orders", tmp_path / "home", dt.date(2018, 5, 3)
    source.mkdir()
    schema = "order_date date, user_id long, order_id long, meal_id long, order_quantity int"
    for names, batches in ((("a", "b", "c"), ["0"]), (("d",), ["0", "1"]), ((), ["0", "1"])):
        for name in names:
            _drop_file(spark.createDataFrame([(day, 1, 1, 1, 2)] * 2, schema), str(source), f"{name}.parquet")
        ds.start_orders_sink(table_stream(spark, str(source)), str(home / "state"), str(home / "orders")).awaitTermination()
        assert sorted(p.name for p in (home / "state" / "commits").iterdir() if p.name.isdigit()) == batches
    landed = spark.read.schema(ds.ORDERS_CURATED_SCHEMA).parquet(str(home / "orders"))
    assert _sorted(landed) == [(day, 1, 1, 1, 2, day.replace(day=1))] * 8


def test_runner_stream_counts_match_batch_after_restart(spark, tiny):
    runners = spark.read.parquet(os.path.join(tiny, "runner_orders.parquet"))
    first, second = runners.randomSplit([0.5, 0.5], seed=7)
    src = tempfile.mkdtemp(prefix="stream-src-")
    home = tempfile.mkdtemp(prefix="stream-home-")
    _drop_file(first, src, "a.parquet")
    fs.start_runner_deliveries(spark, table_stream(spark, src), home).awaitTermination()
    _drop_file(second, src, "b.parquet")
    fs.start_runner_deliveries(spark, table_stream(spark, src), home).awaitTermination()
    got = spark.read.schema(fs.RUNNER_SCHEMA).parquet(f"{home}/runners").drop("bucket")
    all_rows = spark.read.parquet(src)
    want = all_rows.groupBy("runner_id").agg(F.count(F.lit(1)).alias("assigned"))
    assert _sorted(got.select("runner_id", "assigned")) == _sorted(want)
