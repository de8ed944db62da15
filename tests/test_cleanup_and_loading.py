"""Housing clean-up, population rates, delimited loading and report export on
small hand-built inputs, checked by hand or against brute force."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bizlytics import export
from bizlytics.operators.cleaning import split_address
from bizlytics.plans import housing, population
from bizlytics.sources.delimited import load_delimited, read_delimited, write_delimited
from bizlytics.sources.sinks import current_table, replace_table


def test_fill_property_address_from_same_parcel(spark):
    rows = [(1, "A", "1 Elm St"), (2, "A", None), (3, "B", None), (4, "C", "9 Oak"), (5, "C", "9 Oak")]
    df = spark.createDataFrame(rows, "sale_id int, parcel_id string, property_address string")
    got = {r.sale_id: r.property_address for r in housing.fill_property_address(df).collect()}
    assert got == {1: "1 Elm St", 2: "1 Elm St", 3: None, 4: "9 Oak", 5: "9 Oak"}


def test_split_address_takes_parts_from_the_right(spark):
    rows = [("1808 FOX CHASE DR, GOODLETTSVILLE, TN",), ("Unit 4, 12 Main St,  Nashville , TN ",),
            ("12 Main St, Nashville",), ("just a street",), (None,), ("",)]
    df = spark.createDataFrame(rows, "a string")
    got = [tuple(r)[1:] for r in split_address(df, "a").collect()]
    assert got == [("1808 FOX CHASE DR", "GOODLETTSVILLE", "TN"),
                   ("Unit 4, 12 Main St", "Nashville", "TN"),
                   ("12 Main St", "Nashville", None),
                   ("just a street", None, None),
                   (None, None, None),
                   ("", None, None)]


def test_drop_columns_in_place_rewrites_the_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="drop-"), "t")
    replace_table(spark.createDataFrame([(1, "x", "y")], "a int, b string, c string"), path)
    out = housing.drop_columns_in_place(spark, path, ["b"])
    assert out.columns == ["a", "c"]
    assert current_table(spark, path).columns == ["a", "c"]
    assert [tuple(r) for r in out.collect()] == [(1, "y")]


def test_a_write_cut_off_midway_leaves_the_old_table(spark, tmp_path):
    path, numbers = str(tmp_path / "t"), lambda df: sorted(r[0] for r in df.collect())
    with pytest.raises(FileNotFoundError):
        current_table(spark, path)
    for version in range(1, 4):
        replace_table(spark.range(version), path)
        with pytest.raises(Exception):
            replace_table(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("cut off")))
                                                  .otherwise(F.col("id")).alias("id")), path)
        assert numbers(current_table(spark, path)) == list(range(version))
    doubled = replace_table(current_table(spark, path).select(F.col("id") * 2), path)
    assert numbers(doubled) == numbers(current_table(spark, path)) == [0, 2, 4]


def test_rates_count_each_population_once(spark):
    d = dt.date(2021, 1, 1)
    rows = [  # two days of two countries on one continent, one country without a continent
        ("X", "Europe", d, 100, 5, 1, 10), ("X", "Europe", d + dt.timedelta(1), 100, 5, None, 10),
        ("Y", "Europe", d, 300, 30, 3, None), ("Z", None, d, 50, 0, 0, 5)]
    df = spark.createDataFrame(rows, "location string, continent string, date date, population bigint, "
                                     "new_cases bigint, new_deaths bigint, new_vaccinations bigint")
    got = {(r.level, r.name): r for r in population.rates_by_level(df).collect()}
    assert got[("country", "X")].population == 100
    assert got[("country", "X")].infection_rate == pytest.approx(0.1)
    assert got[("continent", "Europe")].population == 400
    assert got[("continent", "Europe")].death_rate == pytest.approx(4 / 400)
    assert got[("world", "World")].population == 450
    assert got[("world", "World")].vaccination_rate == pytest.approx(25 / 450)
    assert got[("country", "Z")].deaths_per_case is None
    assert len(got) == 5
    cont = {r.name: r.population for r in population.rates(df, "continent").collect()}
    assert cont == {"Europe": 400}


def test_delimited_round_trip_keeps_quotes_newlines_empty_and_null(spark):
    # made-up text for the test: quotes, separators, line breaks, empty and missing values
    rows = [(1, 'say "hi", then go', "a\nb"), (2, "", None), (3, None, ""), (4, "plain", "x,y")]
    df = spark.createDataFrame(rows, "id bigint, t string, u string")
    base = tempfile.mkdtemp(prefix="csv-")
    write_delimited(df, f"{base}/csv")
    back = load_delimited(spark, f"{base}/csv", df.schema, f"{base}/table")
    assert sorted(tuple(r) for r in back.collect()) == rows


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_file_with_quoted_line_breaks_is_read_by_many_tasks(spark, tmp_path, monkeypatch, ending):
    # Made-up records: some span many parts of the file, some are blank or hold quotes only.
    texts = ["plain", 'say "hi"', "", None, "a\nb\n\nc", '"', "\n" * 50, "x,y\n" * 400, "\r\nz", " é "]
    rows = [(i, texts[i * 7 % 10]) for i in range(3000)]
    quoted = lambda t: "" if t is None else '"' + t.replace('"', '""') + '"'
    lines = ["id,text", *(f"{i},{quoted(t)}" for i, t in rows)]
    (tmp_path / "a.csv").write_bytes(ending.join(lines).encode())
    (tmp_path / "b.csv").write_bytes((ending.join(lines[:2]) + ending * 3).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        found = read_delimited(spark, str(tmp_path), "id long, text string")
        assert sorted(map(tuple, found.collect())) == sorted(rows + rows[:1])
        assert found.select(F.spark_partition_id()).distinct().count() > 20
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with pytest.raises(Exception):
        read_delimited(spark, str(tmp_path), "id date, text string").collect()


def test_deduplicate_keeps_lowest_order_per_key_brute_force(spark):
    from bizlytics.operators.cleaning import deduplicate
    # one hot key holding most rows, a NULL key, and ties on the order column
    rows = [("hot", i % 7, f"r{i}") for i in range(300)] + [
        (None, 2, "n1"), (None, 1, "n2"), ("k", None, "z"), ("k", 0, "a"), ("k", 0, "b")]
    df = spark.createDataFrame(rows, "key string, o int, v string")
    got = sorted((tuple(r) for r in deduplicate(df, ["key"], ["o"]).collect()), key=repr)
    expected = {}
    for key, o, v in rows:
        rank = (o is not None, o if o is not None else 0, v)
        if key not in expected or rank < expected[key][0]:
            expected[key] = (rank, (key, o, v))
    assert got == sorted((row for _, row in expected.values()), key=repr)
