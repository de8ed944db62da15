"""Stock and points ledgers, meal pairs, name ranks, runner ratings and clean results,
each against plain Python over the same rows or hand-worked values."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from bizlytics.operators import baskets
from bizlytics.plans import games, inventory
from bizlytics.sources.tables import TableFolder


@pytest.fixture(params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def t(spark, folder):
    return TableFolder(spark, folder)


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(found, expected):
    """Equal rows in any order, floating values to 12 digits."""
    plain = lambda r: tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in r)
    return sorted(map(plain, found), key=repr) == sorted(map(plain, expected), key=repr)


def plain_pairs(lines):
    held = defaultdict(set)
    for order, meal in lines:
        if meal is not None:
            held[order].add(meal)
    single = Counter(m for meals in held.values() for m in meals)
    both = Counter(p for meals in held.values() for p in itertools.combinations(sorted(meals), 2))
    return [(a, b, n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in both.items()]


def test_meal_pairs(t):
    expected = plain_pairs(rows(t.delivery_orders.select("order_id", "meal_id")))
    assert same(rows(inventory.meal_pairs(t.delivery_orders)), expected) and expected


@pytest.mark.parametrize("large", [1, 7, 10_000])
def test_pairs_of_a_very_large_order(spark, large):
    lines = [(1, i) for i in range(1500)] + [(2, i * 3) for i in range(50)] + [(2, 0), (3, None), (4, 5)]
    orders = spark.createDataFrame(lines, "o long, m long")
    if large == 1:
        orders, lines = orders.where("o > 1"), lines[1500:]
    assert same(rows(baskets.pair_lift(orders, "o", "m", large)), plain_pairs(lines))


def test_large_sets_are_dealt_over_tasks(spark):
    orders = spark.range(2000).selectExpr("1L as o", "id as m")
    pairs = baskets.set_pairs(baskets.item_sets(orders, "o", "m"), large=100)
    made = pairs.selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert sum(r["count"] for r in made) == 2000 * 1999 // 2 and len(made) > 1


def test_stock_ledger(t):
    stocked, ordered = Counter(), Counter()
    for table, day, quantity, total in ((t.meal_stock, "stocking_date", "stocked_quantity", stocked),
                                        (t.delivery_orders, "order_date", "order_quantity", ordered)):
        for meal, date, n in rows(table.select("meal_id", day, quantity)):
            if meal is not None:
                total[meal, date] += n or 0
    balance, expected = Counter(), []
    for meal, day in sorted({*stocked, *ordered}):
        balance[meal] += stocked[meal, day] - ordered[meal, day]
        expected.append((meal, day, stocked[meal, day], ordered[meal, day], balance[meal], balance[meal] < 0))
    assert same(rows(inventory.stock_ledger(t.delivery_orders, t.meal_stock)), expected)


def test_stock_ledger_table_is_replaced_by_a_rerun(spark, folder, tmp_path):
    first = rows(inventory.stock_ledger_job(spark, folder, str(tmp_path)))
    assert same(rows(inventory.stock_ledger_job(spark, folder, str(tmp_path))), first)


def test_clean_results_keep_every_row(t):
    countries = {i: (country.lstrip(" ").upper().replace(".", "")[:3], region) for i, country, region in rows(t.game_countries)}
    people = {i: (name, gender, age) for i, name, gender, age in rows(t.athletes.select("id", "name", "gender", "age"))}
    expected = []
    for season, sport, event, year, athlete, country, *medals in rows(t.game_results):
        expected.append((season, sport, event.strip(" ").replace("-", ""), year, athlete,
                         *people.get(athlete, (None,) * 3), country, *countries.get(country, (None,) * 2),
                         *[m or 0 for m in medals]))
    clean = games.clean_results(t.game_results, t.game_countries, t.athletes)
    assert same(rows(clean), expected)
    assert clean.columns == ["season", "sport", "event", "year", "athlete_id", "athlete_name", "gender", "age",
                             "country_id", "country_code", "region", "bronze", "silver", "gold"]


def test_clean_results_of_unknown_countries_and_athletes(spark):
    results = spark.createDataFrame(
        [("winter", "Ski", " A-B Men -", dt.date(1994, 1, 1), 7, 9, None, 1, None)] * 2,
        "season string, sport string, event string, year date, athlete_id long, country_id int, bronze int, silver int, gold int")
    empty = lambda schema: spark.createDataFrame([], schema)
    clean = games.clean_results(results, empty("id int, country string, region string"),
                                empty("id long, name string, gender string, age int"))
    assert rows(clean) == [("winter", "Ski", "AB Men ", dt.date(1994, 1, 1), 7, None, None, None, 9, None, None, 0, 1, 0)] * 2
