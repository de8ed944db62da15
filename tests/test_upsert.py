"""Merging records into keyed tables: repeated merges, overlapping keys and
replays must leave one row per key, as a brute-force fold says."""

import datetime as dt
import os
import tempfile

import pytest
from bizlytics.sources import sinks
from bizlytics.sources.sinks import upsert


def _d(day):
    return dt.date(2021, 1, day)


def test_upsert_replaces_keys_only_in_touched_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    schema = "k int, v string, p int"
    upsert(spark, spark.createDataFrame([(1, "a", 0), (2, "b", 0), (3, "c", 1)], schema), path,
           ["k"], ["p"])
    upsert(spark, spark.createDataFrame([(2, "B", 0), (4, "d", 2)], schema), path, ["k"], ["p"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
    assert got == [(1, "a", 0), (2, "B", 0), (3, "c", 1), (4, "d", 2)]


def test_interrupted_upsert_loses_no_row(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "t")
    schema = "k int, v string, p int"
    rows = lambda *values: spark.createDataFrame(values, schema)
    upsert(spark, rows((1, "a", 0), (2, "b", 0), (3, "c", 1)), path, ["k"], ["p"])
    replace = sinks.replace_partitions

    def cut_off(df, path, partition_by):
        # the old partition is gone and its replacement never arrives
        replace(df.where("k < 0").union(rows((-1, "lost", 0))), path, partition_by)
        raise OSError("cut off")

    monkeypatch.setattr(sinks, "replace_partitions", cut_off)
    with pytest.raises(OSError):
        upsert(spark, rows((2, "B", 0)), path, ["k"], ["p"])
    monkeypatch.setattr(sinks, "replace_partitions", replace)
    for _ in range(2):  # the second merge must not bring back what the first one changed
        upsert(spark, rows((4, "d", 1), (1, "A", 0)), path, ["k"], ["p"])
        got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v", "p").collect())
        assert got == [(1, "A", 0), (2, "B", 0), (3, "c", 1), (4, "d", 1)]
