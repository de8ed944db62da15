"""Product table, epidemic course, clean housing sales and country reports, against plain
Python over the same rows or hand-worked values."""

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal as D

import pytest

from bizlytics.plans import games, housing, population, retail
from bizlytics.sources.tables import TableFolder
from test_ledgers_and_pairs import rows, same


@pytest.fixture(params=["sf_small", "odd_dir"])
def t(request, spark):
    return TableFolder(spark, request.getfixturevalue(request.param))


def test_products(t):
    found = defaultdict(dict)
    for r in t.retail_records.collect():
        found[r.product_id][r.source] = r
    expected = []
    for product, sources in found.items():
        if not sources.keys() & retail.SOURCE_COLUMNS.keys():
            continue
        held = {c: sources[s][c] if s in sources else None for s, columns in retail.SOURCE_COLUMNS.items() for c in columns}
        price, text = held["listing_price"], held["description"]
        tier = next((name for name, cut in zip(("Budget", "Average", "Expensive"), (42, 74, 129))
                     if price is not None and price < cut), "Elite")
        footwear = None if text is None else any(w in text.lower() for w in ("shoe", "trainer", "foot"))
        expected.append((product, *[held[c] for c in (
            "product_name", "description", "brand", "listing_price", "sale_price", "discount", "revenue", "rating",
            "reviews", "last_visited")], tier, footwear))
    assert same(rows(retail.products(t.retail_records)), expected) and expected


def test_median_of_products_without_the_words(t):
    found = defaultdict(dict)
    for r in t.retail_records.collect():
        found[r.product_id][r.source] = r
    revenue = [s["finance"].revenue for s in found.values() if {"info", "finance"} <= s.keys()
               and s["info"].description is not None
               and not any(w in s["info"].description.lower() for w in ("shoe", "trainer", "foot"))]
    expected = (len(revenue), statistics.median_low([r for r in revenue if r is not None]))
    assert rows(retail.other_median_job(t.spark, t.folder)) == [expected]


def test_epidemic_course(t):
    reports = {(r.area_id, r.report_date): r for r in t.area_reports.collect()}.values()
    people, days = defaultdict(dict), defaultdict(lambda: [0, 0, 0])
    for r in reports:
        known = people[r.country]
        if r.population is not None:
            known[r.area_id] = max(r.population, known.get(r.area_id, r.population))
        for i, n in enumerate((r.new_cases, r.new_deaths, r.new_vaccinations)):
            days[r.country, r.report_date][i] += n or 0
    totals, expected = defaultdict(lambda: [0, 0, 0]), []
    for (country, day), new in sorted(days.items()):
        total = totals[country] = [a + b for a, b in zip(totals[country], new)]
        n = sum(people[country].values()) if people[country] else None
        week = sum(days[country, d][0] for d in (day - dt.timedelta(i) for i in range(7)) if (country, d) in days)
        expected.append((country, day, n, new[0], week / 7, *total, *[x / n if n else None for x in total]))
    assert same(rows(population.epidemic_course(t.area_reports)), expected)


def test_clean_housing_sales(t):
    sales = sorted(t.housing_sales.collect(), key=lambda r: r.sale_id)
    known, kept = {}, {}
    blank = lambda a: a is None or not a.strip(" ")
    for r in sales:
        if not blank(r.property_address):
            known.setdefault(r.parcel_id, r.property_address)
    for r in sales:
        address = known.get(r.parcel_id) if blank(r.property_address) else r.property_address
        kept.setdefault((r.parcel_id, address, r.sale_date, r.sale_price), (r, address))

    def pieces(text, n):
        found = [p.strip(" ") or None for p in (text or "").split(",")]
        return (found + [None] * n)[:n]

    expected = [(r.sale_id, r.parcel_id, *pieces(address, 2), *pieces(r.owner_address, 3), r.land_use, r.sale_date,
                 r.sale_price) for r, address in kept.values()]
    clean = housing.clean_sales(t.housing_sales)
    assert same(rows(clean), expected) and len(expected) < len(sales)
    assert clean.columns == ["sale_id", "parcel_id", "property_street", "property_city", "owner_street", "owner_city",
                             "owner_state", "land_use", "sale_date", "sale_price"]


def test_region_heights_and_gdp(t):
    countries, heights = {r.id: r.region for r in t.game_countries.collect()}, dict(rows(t.athletes.select("id", "height")))
    stats, tallest = defaultdict(list), {}
    for r in t.country_stats.distinct().collect():
        stats[r.country_id].append(r.gdp)
    for r in t.game_results.where("season = 'winter'").collect():
        if r.athlete_id in heights and r.country_id in countries and r.country_id in stats:
            known = [h for h in (tallest.get(r.country_id), heights[r.athlete_id]) if h is not None]
            tallest[r.country_id] = max(known, default=None)
    regions = defaultdict(list)
    for country, height in tallest.items():
        known = [g for g in stats[country] if g is not None]
        regions[countries[country]].append((height, sum(known) if known else None))
    total = sum(g for found in regions.values() for _, g in found if g is not None)
    mean = lambda values: sum(values) / len(values) if values else None
    expected = [(region, mean([h for h, _ in found if h is not None]),
                 float(sum(g for _, g in found if g is not None) / total) if any(g is not None for _, g in found) else None)
                for region, found in regions.items()]
    assert same(rows(games.region_height_gdp_job(t.spark, t.folder)), expected) and expected


# Made-up countries: 1 and 2 lie in one region, 3 in none.
COUNTRIES = [(1, "AAA - One", "EAST"), (2, " b.b.b - Two", "EAST"), (3, "CCC - Three", None)]
STATS = [(1, "2015-01-01", D(10), "5", 2), (1, "2016-01-01", D(30), "6", None), (2, "2016-01-01", D(60), " 3 ", None),
         (2, "2009-01-01", None, "2", None), (3, "2016-01-01", D(100), "n/a", 1)]


@pytest.fixture
def world(spark):
    results = [("summer", "S", "Run Women", 2016, 7, 1, 1, None, 2), ("summer", "S", "Run Women", 2016, 8, 1, None, None, 1),
               ("summer", "S", "Run Men", 2016, 9, 2, 1, 1, 1), ("winter", "W", "Ski Men", 2015, 9, 1, None, None, 4),
               ("winter", "W", "Ski Men", 2014, 9, 1, None, None, 8), ("summer", "S", "Run Men", 2016, 9, 3, None, 1, None)]
    results = [(*r[:3], dt.date(r[3], 1, 1), *r[4:]) for r in results]
    return (spark.createDataFrame(results, "season string, sport string, event string, year date, athlete_id long, "
                                           "country_id int, bronze int, silver int, gold int"),
            spark.createDataFrame(COUNTRIES, "id int, country string, region string"),
            spark.createDataFrame(STATS, "country_id int, year string, gdp decimal(18,2), pop_in_millions string, "
                                         "nobel_prize_winners int"))


def test_gdp_by_decade_and_share(world):
    _, countries, stats = world
    day = dt.date
    assert rows(games.gdp_decades(stats)) == [
        (day(2016, 1, 1), 201, day(2010, 1, 1), D(190)), (day(2015, 1, 1), 201, day(2010, 1, 1), D(10)),
        (day(2009, 1, 1), 200, day(2000, 1, 1), None)]
    assert same(rows(games.gdp_share(stats, countries)), [
        ("EAST", "AAA - One", D(40), D(200), 0.2, 0.4), ("EAST", " b.b.b - Two", D(60), D(200), 0.3, 0.6),
        (None, "CCC - Three", D(100), D(200), 0.5, 1.0)])


def test_performance_index_is_a_ratio_of_sums(world):
    _, countries, stats = world
    assert same(rows(games.performance_index(stats, countries)), [  # 90 over 9 million people in all
        ("EAST", "AAA - One", 5.0, 10.0, 0.5), ("EAST", " b.b.b - Two", 20.0, 10.0, 2.0)])


def test_medals_per_million_and_gold_reconciliation(world):
    results, countries, stats = world
    assert rows(games.medals_per_million(results, countries, stats)) == [("BBB", " 3 ", 3, 1.0), ("AAA", "6", 4, 0.666667)]
    assert rows(games.gold_reconciliation(results, stats.union(stats))) == [(4,)]


def test_top_events_of_countries_with_laureates(world):
    results, _, stats = world
    assert rows(games.top_events_nobel(results, stats)) == [("Run Women", "female", 2), ("Run Men", "male", 1), ("Ski Men", "male", 1)]


def test_page_view_changes(spark):
    views = [(dt.date(2018, 1, 1) + dt.timedelta(i), c, n) for i in range(59) for c, n in ((1, 2), (2, 1 + (i > 30)))]
    table = spark.createDataFrame(views, "date date, country_id int, views long")
    assert same(rows(games.views_month_change(table)), [
        (1, 1, 62, None, None), (2, 1, 56, 62, -0.096774), (1, 2, 31, None, None), (2, 2, 56, 31, 0.806452)])
    week = {r.date.isoformat(): tuple(r)[1:] for r in games.views_week_change(table).collect()}
    assert week["2018-01-01"] == (3.0, None, None) and week["2018-01-31"] == (3.0, 3.0, 0.0)
    assert week["2018-02-07"] == (4.0, 3.0, 0.333333) and week["2018-02-01"] == (3.142857, 3.0, 0.047619)
