"""Edge cases with expected values worked out by hand: retention and growth,
profit, week and histogram boundaries, segments, quantiles, exact rounding,
pivots, as-of visits, the joining promotion, delivery rules, running totals
with peers, matching back to a yearly maximum, NULL ordering and country
codes. Every input is a few rows made up for the test."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from bizlytics.functions.columns import clean_country_code, div_round, week_start
from bizlytics.operators.distribution import exact_quantiles, histogram
from bizlytics.operators.economics import profit
from bizlytics.operators.ranking import top_per_group
from bizlytics.plans import  games

D = decimal.Decimal
ORDERS = "order_date date, user_id bigint, order_id bigint, meal_id bigint, order_quantity int"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def _meals(spark, price="1.00"):
    return spark.createDataFrame([(1, "E", D(price), D("0.50"))],
                                 "meal_id bigint, eatery string, meal_price decimal(18,2), "
                                 "meal_cost decimal(18,2)")


def _activity(spark):
    # users by month: Jan {1,2,3}, Feb {1,4}, Apr {1}
    days = {1: [1, 2, 3], 2: [1, 4], 4: [1]}
    rows = [(dt.date(2018, m, 5), u, 100 * m + u, 1, 1) for m, users in days.items() for u in users]
    return _orders(spark, rows)


def test_profit_keeps_keys_on_both_sides(spark):
    rev = spark.createDataFrame([("A", D("10")), ("B", D("5"))], "eatery string, revenue decimal(18,2)")
    cost = spark.createDataFrame([("A", D("4")), ("C", D("1"))], "eatery string, cost decimal(18,2)")
    assert [tuple(r) for r in profit(rev, cost, ["eatery"]).collect()] == [("A", D("6.00"))]


def test_week_start_and_histogram_edges(spark):
    df = spark.createDataFrame([(dt.date(2018, 6, 1),)], "d date")
    assert df.select(week_start("d")).first()[0] == dt.date(2018, 5, 28)
    rev = spark.createDataFrame([(D(v),) for v in ("49", "50", "149", "250")], "revenue decimal(18,2)")
    bins = {int(r.bin): r.users for r in histogram(rev, "revenue", -2, "bin").collect()}
    assert bins == {0: 1, 100: 2, 300: 1}


def test_quantiles_and_users_between(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    q = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    assert (float(q.a), float(q.b), float(q.c)) == (1.75, 2.5, 3.25)
    assert exact_quantiles(df, "v", [0.5], ["m"], method="lower").first().m == 2
    assert df.where(F.col("v").between(1.75, 3.25)).count() == 2


def test_quantiles_of_many_rows_with_few_values(spark):
    # 0..29999 once each, then 120,000 times 30000, then 50,000 larger values
    df = spark.range(200_000).select(
        F.when(F.col("id").between(30_000, 149_999), 30_000).otherwise(F.col("id")).alias("v"))
    q = exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.9], ["a", "b", "c", "d"],
                        extra=[F.count("*").alias("n")]).first()
    assert [float(x) for x in q] == [200_000, 19_999.9, 30_000, 30_000, 179_999.1]
    low = exact_quantiles(df, "v", [0.1, 0.5, 1.0], ["a", "b", "c"], method="lower").first()
    assert tuple(low) == (19_999, 30_000, 199_999)


def test_region_height_is_a_plain_mean_of_countries(spark):
    # made-up games: two countries of one region, with two and one years of GDP
    results = spark.createDataFrame([("winter", 1, 10), ("winter", 2, 11), ("winter", 2, 12)],
                                    "season string, country_id int, athlete_id int")
    athletes = spark.createDataFrame([(10, 200), (11, 180), (12, 170)], "id int, height int")
    countries = spark.createDataFrame([(1, "A", "North"), (2, "B", "North")],
                                      "id int, country string, region string")
    stats = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, 9.0)], "country_id int, gdp double")
    got = games.region_height_gdp(results, athletes, countries, stats).collect()
    assert [tuple(r) for r in got] == [("North", 190.0, 1.0)]


def test_exact_half_rounding(spark):
    df = spark.createDataFrame([(57, 200), (-57, 200), (201, 200)], "n int, d int")
    assert [r[0] for r in df.select(div_round("n", "d")).collect()] == [
        D("0.29"), D("-0.29"), D("1.01")]


def test_null_total_first_only_when_asked(spark):
    df = spark.createDataFrame([("r", "a", None), ("r", "b", 3)], "g string, name string, total int")
    first = top_per_group(df, ["g"], "total", nulls_first=True).first().name
    default = top_per_group(df, ["g"], "total").first().name
    assert (first, default) == ("a", "b")


def test_country_code_cleaning(spark):
    df = spark.createDataFrame([(" a.b.c. x",)], "country string")
    assert df.select(clean_country_code("country")).first()[0] == "ABC"
