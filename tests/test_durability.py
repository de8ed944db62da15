"""State that outlives an application, tables of several files, and bad values."""

import os
import subprocess
import sys

import pytest

from bizlytics.operators.cleaning import id_list, leading_number
from bizlytics.sources.delimited import read_delimited, write_delimited
from bizlytics.sources.sinks import table_exists
from bizlytics.streaming.sources import table_stream

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
RUN = """
import sys
from bizlytics.session import build_session, job_home
spark = build_session("local[2]", shuffle_partitions=2, extra_conf={"spark.checkpoint.dir": sys.argv[1]})
print("HOME", job_home(spark, "orders", sys.argv[2]))
"""


def test_job_folder_is_the_same_in_every_application(tmp_path):
    run = lambda: subprocess.run(
        [sys.executable, "-c", RUN, str(tmp_path), "/data"], cwd=ROOT, env=os.environ | {"PYTHONPATH": ROOT}, capture_output=True, text=True)
    first, second = (next(x for x in run().stdout.splitlines() if x.startswith("HOME")) for _ in range(2))
    assert first == second and str(tmp_path) in first


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_any_number_of_files(spark, tmp_path, files):
    spark.range(30).repartition(files).write.parquet(str(tmp_path / "t.parquet"))
    spark.range(5).write.parquet(str(tmp_path / "other.parquet"))
    stream = table_stream(spark, str(tmp_path), "t.parquet", max_files=8)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 30


def test_stream_reads_a_table_that_is_one_file(spark, sf_small, tmp_path):
    query = (table_stream(spark, sf_small, "runner_orders.parquet").writeStream.format("parquet")
             .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True)
             .start(str(tmp_path / "out")))
    query.awaitTermination()
    assert (spark.read.parquet(str(tmp_path / "out")).count()
            == spark.read.parquet(f"{sf_small}/runner_orders.parquet").count())


def test_numbers_too_large_are_not_readable(spark):
    table = spark.createDataFrame([("99999999999",), ("12",), (None,)], "t string")
    value, ok = leading_number("t", r"^([0-9]+)$", "int")
    ids, ids_ok = id_list("t")
    assert [tuple(r) for r in table.select(value, ok, ids_ok).collect()] == [
        (None, False, False), (12, True, True), (None, True, True)]


def test_blanks_survive_delimited_files(spark, tmp_path):
    table = spark.createDataFrame([("  lead",), ("trail  ",)], "t string")
    write_delimited(table, str(tmp_path / "csv"))
    found = read_delimited(spark, str(tmp_path / "csv"), table.schema)
    assert sorted(r.t for r in found.collect()) == ["  lead", "trail  "]


def test_only_a_missing_table_counts_as_missing(spark, tmp_path):
    assert not table_exists(spark, str(tmp_path / "none"))
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        table_exists(spark, str(tmp_path / "broken"))
