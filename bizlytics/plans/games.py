"""Multi-sport games reports: sports, events, medals by country and region,
athlete segments, and economic comparisons of the competing countries.

Inputs: ``game_results`` (one row per athlete per event per games, with a
``season`` of 'summer' or 'winter' and 0/1-or-NULL medal columns),
``athletes`` and ``game_countries`` (a raw country text and an upper-case
region, NULL for a few). Country texts are compared exactly as stored, so ids
sharing a text merge. The economic reports also take a per-country-and-year
statistics table (``country_stats``: GDP, population text, Nobel laureates)
and a daily page-view table (``web_data``).

Country and athlete tables are dimensions: joins against them are planned by
Spark as broadcast joins while they stay under the broadcast threshold and as
shuffled joins beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.columns import clean_country_code, safe_divide
from bizlytics.operators.compare import group_total, share_of_total
from bizlytics.operators.ranking import top_k, top_per_group
from bizlytics.operators.trends import moving_average, previous
from bizlytics.session import job_home
from bizlytics.sources.sinks import replace_table
from bizlytics.sources.tables import TableFolder


SEASONS = ("summer", "winter")


def both_seasons(results: DataFrame) -> DataFrame:
    return results.where(F.col("season").isin(*SEASONS))


def season(results: DataFrame, name: str) -> DataFrame:
    return results.where(F.col("season") == F.lit(name))


def with_country(rows: DataFrame, countries: DataFrame) -> DataFrame:
    return rows.join(countries.withColumnRenamed("id", "country_id"), "country_id")


def with_athlete(rows: DataFrame, athletes: DataFrame) -> DataFrame:
    return rows.join(athletes.withColumnRenamed("id", "athlete_id"), "athlete_id")


def fixed_event() -> F.Column:
    """Event name without outer blanks and dashes."""
    return F.replace(F.trim(F.col("event")), F.lit("-"), F.lit(""))


def total_medals() -> F.Column:
    return (F.coalesce(F.col("bronze"), F.lit(0)) + F.coalesce(F.col("silver"), F.lit(0))
            + F.coalesce(F.col("gold"), F.lit(0)))


# Shared results table ------------------------------------------------------------

def clean_results(results: DataFrame, countries: DataFrame, athletes: DataFrame) -> DataFrame:
    """One row per result with the event name repaired, medals as numbers, and the details
    of country and athlete, which are NULL where these are unknown. Reports that take
    ``clean`` read this table, be it as published or worked out on the spot."""
    country = countries.select(F.col("id").alias("country_id"), clean_country_code("country").alias("country_code"), "region")
    athlete = athletes.select(F.col("id").alias("athlete_id"), F.col("name").alias("athlete_name"), "gender", "age")
    medals = [F.coalesce(F.col(m), F.lit(0)).alias(m) for m in ("bronze", "silver", "gold")]
    return (results.join(country, "country_id", "left").join(athlete, "athlete_id", "left")
            .select("season", "sport", fixed_event().alias("event"), "year", "athlete_id", "athlete_name", "gender",
                    "age", "country_id", "country_code", "region", *medals))


# Sports and events -------------------------------------------------------------

def top_sports(results: DataFrame, k: int = 3) -> DataFrame:
    counts = (season(results, "summer").groupBy("sport")
              .agg(F.count_distinct("athlete_id").alias("athletes")))
    return top_k(counts, "athletes", k, ["sport"])


def sport_size(results: DataFrame) -> DataFrame:
    return (season(results, "summer").groupBy("sport")
            .agg(F.count_distinct("event").alias("events"),
                 F.count_distinct("athlete_id").alias("athletes")))


def events_by_sport(results: DataFrame) -> DataFrame:
    """Distinct events per sport for each season, identical rows collapsed."""
    return (both_seasons(results).groupBy("season", "sport").agg(F.count_distinct("event").alias("events"))
            .select("sport", "events").distinct())


def season_events(results: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct events per season and country."""
    return (with_country(both_seasons(results), countries).groupBy("season", "country")
            .agg(F.count_distinct("event").alias("events")))


def clean_event_names(results: DataFrame) -> DataFrame:
    """Trim event names, then drop every dash; distinct athletes per name."""
    return (season(results, "summer").select(fixed_event().alias("event_fixed"), "athlete_id")
            .groupBy("event_fixed").agg(F.count_distinct("athlete_id").alias("athletes")))


# Athletes ------------------------------------------------------------------------

def oldest_by_region(results: DataFrame, athletes: DataFrame, countries: DataFrame) -> DataFrame:
    rows = with_country(with_athlete(season(results, "summer"), athletes), countries)
    return rows.groupBy("region").agg(F.max("age").alias("age_of_oldest_athlete"))


def multi_gold_athletes(results: DataFrame, athletes: DataFrame, min_golds: int = 3) -> DataFrame:
    rows = with_athlete(season(results, "summer"), athletes)
    return (rows.groupBy(F.col("name").alias("athlete_name"))
            .agg(F.sum("gold").cast("bigint").alias("gold_medals"))
            .where(F.col("gold_medals") >= F.lit(min_golds)))


def height_segments(athletes: DataFrame, female_cm: int = 175, male_cm: int = 190) -> DataFrame:
    segment = (F.when((F.col("gender") == "F") & (F.col("height") >= female_cm), "Tall Female")
                .when((F.col("gender") == "M") & (F.col("height") >= male_cm), "Tall Male")
                .otherwise("Other"))
    return athletes.select("id", "name", segment.alias("segment"))


def bmi_buckets(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """Distinct athletes by sport and 100 x weight / height^2 band.

    The band edges are compared in integers (400 w < h^2 means b < 0.25), so
    an athlete exactly on an edge lands in the same band in any engine."""
    w, h = F.col("weight").cast("bigint"), F.col("height").cast("bigint")
    bucket = (F.when(w.isNull() | h.isNull(), "no weight recorded")
               .when(w * 400 < h * h, "<.25")
               .when(w * 1000 <= h * h * 3, ".25-.30")
               .otherwise(">.30"))
    rows = with_athlete(season(results, "summer"), athletes)
    return (rows.select("sport", bucket.alias("bmi_bucket"), "athlete_id")
                .groupBy("sport", "bmi_bucket")
                .agg(F.count_distinct("athlete_id").alias("athletes")))


def youth_medals(results: DataFrame, athletes: DataFrame, age: int = 16) -> DataFrame:
    young = athletes.where(F.col("age") <= F.lit(age)).select(F.col("id").alias("athlete_id"))
    rows = season(results, "summer").join(young, "athlete_id", "left_semi")
    return rows.agg(F.sum("bronze").cast("bigint").alias("bronze_medals"),
                    F.sum("silver").cast("bigint").alias("silver_medals"),
                    F.sum("gold").cast("bigint").alias("gold_medals"))


def athlete_gold_rate(results: DataFrame) -> DataFrame:
    """Per athlete: mean golds with NULL as 0, events entered, gold total."""
    return (season(results, "summer").groupBy("athlete_id")
            .agg(F.avg(F.coalesce(F.col("gold"), F.lit(0))).cast("double").alias("avg_golds"),
                 F.count("event").alias("total_events"),
                 F.sum("gold").cast("bigint").alias("gold_medals")))


# Medals by country and region ---------------------------------------------------

def golds_by_country(results: DataFrame, countries: DataFrame) -> DataFrame:
    rows = with_country(season(results, "summer"), countries)
    return rows.groupBy("country").agg(F.sum("gold").cast("bigint").alias("gold_medals"))


def winter_golds(results: DataFrame, countries: DataFrame) -> DataFrame:
    rows = with_country(season(results, "winter"), countries)
    return (rows.groupBy("country").agg(F.sum("gold").cast("bigint").alias("gold_medals"))
                .where(F.col("gold_medals").isNotNull()))


def medals_by_country(results: DataFrame, countries: DataFrame) -> DataFrame:
    rows = with_country(season(results, "summer"), countries)
    return rows.groupBy("country").agg(F.sum(total_medals()).cast("bigint").alias("medals"))


def medal_country_code(clean: DataFrame) -> DataFrame:
    """Summer medals per country code of the clean results table."""
    rows = season(clean, "summer").where(F.col("country_code").isNotNull())
    return rows.groupBy("country_code").agg(F.sum(total_medals()).cast("bigint").alias("medals"))


def region_avg_golds(results: DataFrame, countries: DataFrame) -> DataFrame:
    """Mean over each region's countries of their gold totals (NULL as 0)."""
    per_country = (season(results, "summer").groupBy("country_id")
                   .agg(F.sum(F.coalesce(F.col("gold"), F.lit(0))).alias("golds")))
    rows = with_country(per_country, countries)
    return rows.groupBy("region").agg(F.avg("golds").cast("double").alias("avg_total_golds"))


def region_top_athlete(results: DataFrame, athletes: DataFrame, countries: DataFrame) -> DataFrame:
    """One athlete name with most golds per region, ties by name."""
    rows = with_country(with_athlete(season(results, "summer"), athletes), countries)
    totals = (rows.groupBy("region", F.col("name").alias("athlete_name"))
              .agg(F.sum(F.coalesce(F.col("gold"), F.lit(0))).cast("bigint").alias("total_golds")))
    return top_per_group(totals, ["region"], "total_golds", ties="one", tiebreak=["athlete_name"])


def cross_season_athletes(results: DataFrame) -> DataFrame:
    """Distinct athletes per season for countries present in both seasons, counted in one
    pass over the results."""
    entered = both_seasons(results).select("country_id", "season", "athlete_id").distinct()
    in_season = lambda name: F.col("season") == F.lit(name)
    return (entered.where(F.col("country_id").isNotNull()).groupBy("country_id")
            .agg(*[F.count(F.when(in_season(name), F.col("athlete_id"))).alias(f"{name}_athletes") for name in SEASONS],
                 *[F.count_if(in_season(name)).alias(f"_{name}") for name in SEASONS])
            .where((F.col("_summer") > 0) & (F.col("_winter") > 0)).drop("_summer", "_winter"))


# Economic comparisons (country statistics and page views) -------------------------

def gdp_decades(country_stats: DataFrame) -> DataFrame:
    """World GDP per year with decade number (2016 -> 201) and decade start
    (2016 -> 2010-01-01), newest first."""
    year = F.year(F.col("year").cast("date"))
    return (country_stats.groupBy(year.alias("y"))
            .agg(F.sum("gdp").cast("decimal(38,2)").alias("world_gdp"))
            .select(F.make_date(F.col("y"), F.lit(1), F.lit(1)).alias("year"),
                    F.floor(F.col("y") / 10).cast("int").alias("decade"),
                    F.make_date(F.col("y") - F.col("y") % 10, F.lit(1), F.lit(1))
                     .alias("decade_truncated"),
                    "world_gdp")
            .orderBy(F.col("year").desc()))


def gdp_share(country_stats: DataFrame, countries: DataFrame) -> DataFrame:
    """Each country's fraction (0 to 1) of world and of regional GDP over all
    years; NULL GDP rows are left out. Statistics are summed per country id
    first (a map-side partial aggregate), then per region and country text."""
    per_id = (country_stats.where(F.col("gdp").isNotNull()).groupBy("country_id")
              .agg(F.sum("gdp").alias("gdp")))
    per_country = (with_country(per_id, countries).groupBy("region", "country")
                   .agg(F.sum("gdp").alias("country_gdp")))
    return per_country.select(
        "region", "country", F.col("country_gdp").cast("decimal(38,2)").alias("country_gdp"),
        group_total("country_gdp").cast("decimal(38,2)").alias("global_gdp"),
        share_of_total("country_gdp").alias("perc_global_gdp"),
        share_of_total("country_gdp", ["region"]).alias("perc_region_gdp"))


def _population(stats: DataFrame) -> DataFrame:
    return stats.withColumn("pop", F.trim(F.col("pop_in_millions")).try_cast("double"))


def performance_index(country_stats: DataFrame, countries: DataFrame,
                      year: str = "2016-01-01") -> DataFrame:
    """GDP per million inhabitants of a country over the world's, for one
    year: a ratio of sums, rows without GDP or a readable population left
    out. Countries are grouped by region and country text."""
    stats = _population(country_stats).where(
        (F.col("year").cast("date") == F.lit(year).cast("date"))
        & F.col("gdp").isNotNull() & F.col("pop").isNotNull())
    per_id = stats.groupBy("country_id").agg(F.sum("gdp").cast("double").alias("gdp"),
                                             F.sum("pop").alias("pop"))
    rows = (with_country(per_id, countries).groupBy("region", "country")
            .agg(F.sum("gdp").alias("gdp"), F.sum("pop").alias("pop")))
    world = safe_divide(group_total("gdp"), group_total("pop"))
    mine = safe_divide("gdp", "pop")
    return rows.select("region", "country", mine.alias("gdp_per_million"),
                       world.alias("gdp_per_million_total"),
                       F.try_divide(mine, world).alias("performance_index"))


def medals_per_million(results: DataFrame, countries: DataFrame, country_stats: DataFrame,
                       k: int = 25) -> DataFrame:
    """Medals over same-year population for each raw country and population,
    top k; the country code is cleaned from the raw text."""
    stats = _population(country_stats).where(F.col("pop").isNotNull())
    medal_rows = season(results, "summer").select(
        "country_id", F.year("year").alias("y"), total_medals().alias("m"))
    per_year = medal_rows.groupBy("country_id", "y").agg(F.sum("m").alias("medals"))
    stats_y = stats.select("country_id", F.year(F.col("year").cast("date")).alias("y"),
                           "pop_in_millions", "pop")
    rows = with_country(per_year.join(stats_y, ["country_id", "y"]), countries)
    grouped = (rows.groupBy("country", "pop_in_millions", "pop")
               .agg(F.sum("medals").cast("bigint").alias("medals")))
    out = grouped.select(clean_country_code("country").alias("country_code"),
                         "pop_in_millions", "medals",
                         F.round(safe_divide("medals", "pop"), 6).alias("medals_per_million"))
    return top_k(out, "medals_per_million", k, ["country_code", "pop_in_millions"])


def gold_reconciliation(results: DataFrame, country_stats: DataFrame) -> DataFrame:
    """Winter gold total after joining statistics on country and year: one
    statistics row per (country, year), so no medal row is counted twice."""
    stats = (country_stats.select("country_id", F.col("year").cast("date").alias("year"))
             .distinct())
    rows = season(results, "winter").join(stats, ["country_id", "year"])
    return rows.agg(F.sum("gold").cast("bigint").alias("gold_medals"))


def region_height_gdp(results: DataFrame, athletes: DataFrame, countries: DataFrame,
                      country_stats: DataFrame) -> DataFrame:
    """Mean of each country's tallest winter athlete per region, and the
    region's share of the GDP, over all years, of the joined countries."""
    rows = with_athlete(season(results, "winter"), athletes)
    tallest = (rows.groupBy("country_id").agg(F.max("height").alias("tallest")))
    stats = country_stats.groupBy("country_id").agg(F.sum("gdp").alias("gdp"))
    joined = with_country(tallest.join(stats, "country_id"), countries)
    per_region = joined.groupBy("region").agg(F.avg("tallest").alias("avg_tallest"),
                                              F.sum("gdp").alias("region_gdp"))
    return per_region.select("region", "avg_tallest", share_of_total("region_gdp").alias("perc_world_gdp"))


def top_events_nobel(results: DataFrame, country_stats: DataFrame, k: int = 10) -> DataFrame:
    """Largest events by athletes among countries that ever had a Nobel
    laureate; 'female' when the event name contains 'Women'. One limit over
    both seasons."""
    nobel = (country_stats.where(F.col("nobel_prize_winners") > 0)
             .select("country_id").distinct())
    rows = (results.where(F.col("season").isin("summer", "winter"))
            .join(nobel, "country_id", "left_semi"))
    gender = F.when(F.col("event").contains("Women"), "female").otherwise("male")
    counts = (rows.groupBy("season", "event")
              .agg(F.count_distinct("athlete_id").alias("athletes"))
              .select("event", gender.alias("gender"), "athletes", "season"))
    return top_k(counts, "athletes", k, ["event", "season"]).drop("season")


def views_month_change(web_data: DataFrame, until: str = "2018-05-31") -> DataFrame:
    """Monthly views per country and the change against the previous month
    (views / previous - 1, true division), NULL for a country's first month."""
    monthly = (web_data.where(F.col("date") <= F.lit(until).cast("date"))
               .groupBy(F.month("date").alias("month"), "country_id")
               .agg(F.sum("views").alias("month_views")))
    prev = previous("month_views", "month", ["country_id"])
    return monthly.select("month", "country_id", "month_views",
                          prev.alias("previous_month_views"),
                          F.round(F.try_subtract(safe_divide("month_views", prev), F.lit(1.0)), 6)
                           .alias("perc_change"))


def views_week_change(web_data: DataFrame, n: int = 7) -> DataFrame:
    """Seven-row mean of daily views against its value seven rows earlier,
    minus one; the first frames are partial."""
    daily = web_data.groupBy("date").agg(F.sum("views").alias("views"))
    avg = moving_average("views", "date", n)
    with_avg = daily.select("date", avg.alias("weekly_avg"))
    prev = previous("weekly_avg", "date", offset=n)
    return with_avg.select("date", F.round("weekly_avg", 6).alias("weekly_avg"),
                           F.round(prev, 6).alias("weekly_avg_previous"),
                           F.round(F.try_subtract(safe_divide("weekly_avg", prev), F.lit(1.0)), 6)
                            .alias("perc_change"))


# Jobs --------------------------------------------------------------------------

def _stats(t: TableFolder) -> DataFrame:
    """Country statistics; repeated rows are copies."""
    return t.country_stats.distinct()


def gdp_decades_job(spark: SparkSession, folder: str) -> DataFrame:
    return gdp_decades(_stats(TableFolder(spark, folder)))


def gdp_share_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return gdp_share(_stats(t), t.game_countries)


def performance_index_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return performance_index(_stats(t), t.game_countries)


def medals_per_million_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return medals_per_million(t.game_results, t.game_countries, _stats(t))


def gold_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return gold_reconciliation(t.game_results, _stats(t))


def region_height_gdp_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return region_height_gdp(t.game_results, t.athletes, t.game_countries, _stats(t))


def top_events_nobel_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return top_events_nobel(t.game_results, _stats(t))


def top_sports_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_sports(TableFolder(spark, folder).game_results)


def sport_size_job(spark: SparkSession, folder: str) -> DataFrame:
    return sport_size(TableFolder(spark, folder).game_results)


def oldest_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return oldest_by_region(t.game_results, t.athletes, t.game_countries)


def events_by_sport_job(spark: SparkSession, folder: str) -> DataFrame:
    return events_by_sport(TableFolder(spark, folder).game_results)


def golds_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return golds_by_country(t.game_results, t.game_countries)


def multi_gold_athletes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return multi_gold_athletes(t.game_results, t.athletes)


def season_events_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return season_events(t.game_results, t.game_countries)


def height_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return height_segments(TableFolder(spark, folder).athletes)


def bmi_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return bmi_buckets(t.game_results, t.athletes)


def youth_medals_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return youth_medals(t.game_results, t.athletes)


def clean_event_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_event_names(TableFolder(spark, folder).game_results)


def winter_golds_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return winter_golds(t.game_results, t.game_countries)


def athlete_gold_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return athlete_gold_rate(TableFolder(spark, folder).game_results)


def medals_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return medals_by_country(t.game_results, t.game_countries)


def region_avg_golds_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return region_avg_golds(t.game_results, t.game_countries)


def region_top_athlete_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return region_top_athlete(t.game_results, t.athletes, t.game_countries)


def cross_season_athletes_job(spark: SparkSession, folder: str) -> DataFrame:
    return cross_season_athletes(TableFolder(spark, folder).game_results)


def medal_country_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return medal_country_code(results_clean_job(spark, folder))


def results_clean_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean results table and return it as written."""
    t = TableFolder(spark, folder)
    path = out or f"{job_home(spark, 'games_results_clean', folder)}/results"
    return replace_table(clean_results(t.game_results, t.game_countries, t.athletes), path)


# Reference SQL (DuckDB) -----------------------------------------------------

_SUMMER = "(SELECT * FROM game_results WHERE season = 'summer')"
_WINTER = "(SELECT * FROM game_results WHERE season = 'winter')"
_MEDALS = "COALESCE(r.bronze, 0) + COALESCE(r.silver, 0) + COALESCE(r.gold, 0)"

TOP_SPORTS_SQL = f"""
SELECT sport, COUNT(DISTINCT athlete_id) AS athletes FROM {_SUMMER} r
GROUP BY sport ORDER BY athletes DESC, sport LIMIT 3
"""

SPORT_SIZE_SQL = f"""
SELECT sport, COUNT(DISTINCT event) AS events, COUNT(DISTINCT athlete_id) AS athletes
FROM {_SUMMER} r GROUP BY sport
"""

OLDEST_BY_REGION_SQL = f"""
SELECT c.region, MAX(a.age) AS age_of_oldest_athlete
FROM {_SUMMER} r JOIN athletes a ON r.athlete_id = a.id JOIN game_countries c ON r.country_id = c.id
GROUP BY c.region
"""

EVENTS_BY_SPORT_SQL = f"""
SELECT sport, COUNT(DISTINCT event) AS events FROM {_SUMMER} r GROUP BY sport
UNION
SELECT sport, COUNT(DISTINCT event) AS events FROM {_WINTER} r GROUP BY sport
"""

GOLDS_BY_COUNTRY_SQL = f"""
SELECT c.country, CAST(SUM(r.gold) AS BIGINT) AS gold_medals
FROM {_SUMMER} r JOIN game_countries c ON r.country_id = c.id GROUP BY c.country
"""

MULTI_GOLD_ATHLETES_SQL = f"""
SELECT a.name AS athlete_name, CAST(SUM(r.gold) AS BIGINT) AS gold_medals
FROM {_SUMMER} r JOIN athletes a ON r.athlete_id = a.id
GROUP BY a.name HAVING SUM(r.gold) >= 3
"""

SEASON_EVENTS_SQL = """
SELECT r.season, c.country, COUNT(DISTINCT r.event) AS events
FROM game_results r JOIN game_countries c ON r.country_id = c.id
WHERE r.season IN ('summer', 'winter')
GROUP BY r.season, c.country
"""

HEIGHT_SEGMENTS_SQL = """
SELECT id, name, CASE WHEN gender = 'F' AND height >= 175 THEN 'Tall Female'
                      WHEN gender = 'M' AND height >= 190 THEN 'Tall Male'
                      ELSE 'Other' END AS segment
FROM athletes
"""

BMI_BUCKETS_SQL = f"""
SELECT r.sport,
       CASE WHEN a.weight IS NULL OR a.height IS NULL THEN 'no weight recorded'
            WHEN 400 * a.weight < a.height * a.height THEN '<.25'
            WHEN 1000 * a.weight <= 3 * a.height * a.height THEN '.25-.30'
            ELSE '>.30' END AS bmi_bucket,
       COUNT(DISTINCT r.athlete_id) AS athletes
FROM {_SUMMER} r JOIN athletes a ON r.athlete_id = a.id GROUP BY 1, 2
"""

YOUTH_MEDALS_SQL = f"""
SELECT CAST(SUM(bronze) AS BIGINT) AS bronze_medals, CAST(SUM(silver) AS BIGINT) AS silver_medals,
       CAST(SUM(gold) AS BIGINT) AS gold_medals
FROM {_SUMMER} r WHERE athlete_id IN (SELECT id FROM athletes WHERE age <= 16)
"""

CLEAN_EVENT_NAMES_SQL = f"""
SELECT replace(trim(event), '-', '') AS event_fixed, COUNT(DISTINCT athlete_id) AS athletes
FROM {_SUMMER} r GROUP BY 1
"""

WINTER_GOLDS_SQL = f"""
SELECT c.country, CAST(SUM(r.gold) AS BIGINT) AS gold_medals
FROM {_WINTER} r JOIN game_countries c ON r.country_id = c.id
GROUP BY c.country HAVING SUM(r.gold) IS NOT NULL
"""

ATHLETE_GOLD_RATE_SQL = f"""
SELECT athlete_id, AVG(COALESCE(gold, 0)) AS avg_golds, COUNT(event) AS total_events,
       CAST(SUM(gold) AS BIGINT) AS gold_medals
FROM {_SUMMER} r GROUP BY athlete_id
"""

MEDALS_BY_COUNTRY_SQL = f"""
SELECT c.country, CAST(SUM({_MEDALS}) AS BIGINT) AS medals
FROM {_SUMMER} r JOIN game_countries c ON r.country_id = c.id GROUP BY c.country
"""

MEDAL_COUNTRY_CODE_SQL = f"""
SELECT left(replace(upper(ltrim(c.country)), '.', ''), 3) AS country_code,
       CAST(SUM({_MEDALS}) AS BIGINT) AS medals
FROM {_SUMMER} r JOIN game_countries c ON r.country_id = c.id GROUP BY 1
"""

REGION_AVG_GOLDS_SQL = f"""
WITH t AS (SELECT country_id, SUM(COALESCE(gold, 0)) AS golds FROM {_SUMMER} r GROUP BY country_id)
SELECT c.region, AVG(t.golds) AS avg_total_golds
FROM t JOIN game_countries c ON t.country_id = c.id GROUP BY c.region
"""

REGION_TOP_ATHLETE_SQL = f"""
WITH t AS (SELECT c.region, a.name AS athlete_name, CAST(SUM(COALESCE(r.gold, 0)) AS BIGINT) AS total_golds
           FROM {_SUMMER} r JOIN athletes a ON r.athlete_id = a.id
           JOIN game_countries c ON r.country_id = c.id GROUP BY 1, 2),
x AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_golds DESC, athlete_name) AS rn
      FROM t)
SELECT region, athlete_name, total_golds FROM x WHERE rn = 1
"""

CROSS_SEASON_ATHLETES_SQL = f"""
WITH s AS (SELECT country_id, COUNT(DISTINCT athlete_id) AS summer_athletes FROM {_SUMMER} r GROUP BY 1),
w AS (SELECT country_id, COUNT(DISTINCT athlete_id) AS winter_athletes FROM {_WINTER} r GROUP BY 1)
SELECT s.country_id, summer_athletes, winter_athletes FROM s JOIN w ON s.country_id = w.country_id
"""
