"""Rates per population from daily per-country reports (cases, deaths and
vaccinations), by country or by continent.

Input: one row per country and day with ``location``, ``continent``,
``date``, ``population`` and the day's ``new_cases``, ``new_deaths`` and
``new_vaccinations`` (any may be NULL). The population is repeated on every
daily row of a country, so it must be counted once per country, never
summed over days: totals are first reduced to one row per country (keeping
its largest reported population), and a continent's population is the sum
of its countries' populations. Both steps are grouped aggregates with
map-side partial reduction; the daily rows are never collected per country.

Reports may come from areas of a country (``area_reports``, one row per area and day);
``daily_by_country`` makes the country rows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.columns import safe_divide
from bizlytics.sources.tables import TableFolder

MEASURES = ("cases", "deaths", "vaccinations")


def daily_by_country(reports: DataFrame) -> DataFrame:
    """Country rows from area reports, of which repeated ones are copies. A country has
    the people of all its areas, each counted once by its largest reported number."""
    reports = reports.dropDuplicates(["area_id", "report_date"])
    people = (reports.groupBy("country", "area_id").agg(F.max("population").alias("population"))
              .groupBy("country").agg(F.sum("population").alias("population")))
    daily = reports.groupBy("country", "report_date").agg(
        F.max("continent").alias("continent"),
        *[F.sum(F.coalesce(F.col(f"new_{m}"), F.lit(0))).alias(f"new_{m}") for m in MEASURES])
    return daily.join(people, "country").select(
        F.col("country").alias("location"), "continent", F.col("report_date").alias("date"), "population",
        *[f"new_{m}" for m in MEASURES])


def epidemic_course(reports: DataFrame) -> DataFrame:
    """Every country's epidemic day by day: new cases, their mean over the 7 calendar days
    up to then, totals to date, and these per population. Days without a report have no
    row and add nothing; negative corrections count."""
    so_far = Window.partitionBy("country").orderBy("report_date")
    week = Window.partitionBy("country").orderBy(F.unix_date("report_date")).rangeBetween(-6, 0)
    rows = daily_by_country(reports).withColumnsRenamed({"location": "country", "date": "report_date"}).select(
        "country", "report_date", "population", "new_cases",
        (F.sum("new_cases").over(week).cast("double") / 7).alias("cases_avg_7d"),
        *[F.sum(f"new_{m}").over(so_far).alias(f"total_{m}") for m in MEASURES])
    rates = {"infection_rate": "cases", "death_rate": "deaths", "vaccination_rate": "vaccinations"}
    return rows.select("*", *[safe_divide(f"total_{m}", "population").alias(name) for name, m in rates.items()])


def per_country(daily: DataFrame) -> DataFrame:
    """One row per country: continent, population (once) and the totals."""
    return (daily.groupBy("location")
            .agg(F.max("continent").alias("continent"),
                 F.max("population").alias("population"),
                 *[F.sum(f"new_{m}").alias(f"total_{m}") for m in MEASURES]))


def _with_rates(rows: DataFrame, name: str, lead: tuple[str, ...] = ()) -> DataFrame:
    return rows.select(
        *lead, F.col(name).alias("name"), "population",
        *[F.col(f"total_{m}") for m in MEASURES],
        safe_divide("total_cases", "population").alias("infection_rate"),
        safe_divide("total_deaths", "population").alias("death_rate"),
        safe_divide("total_vaccinations", "population").alias("vaccination_rate"),
        safe_divide("total_deaths", "total_cases").alias("deaths_per_case"))


def rates(daily: DataFrame, level: str = "country") -> DataFrame:
    """Totals and rates per population for each country (``level='country'``)
    or continent (``level='continent'``). Rates are fractions (0.01 = 1%);
    ``deaths_per_case`` is deaths over cases. Countries without a continent
    are left out of the continent level."""
    countries = per_country(daily)
    if level == "country":
        return _with_rates(countries, "location")
    if level != "continent":
        raise ValueError("level must be 'country' or 'continent'")
    continents = (countries.where(F.col("continent").isNotNull()).groupBy("continent")
                  .agg(F.sum("population").alias("population"),
                       *[F.sum(f"total_{m}").alias(f"total_{m}") for m in MEASURES]))
    return _with_rates(continents, "continent")


def rates_by_level(daily: DataFrame) -> DataFrame:
    """Country, continent and world rates in one table, tagged by ``level``.

    The daily rows are reduced to one row per country once; a rollup over
    those few rows then yields every country, each continent's subtotal and
    the world total in the same small aggregation. Countries without a
    continent count in the world total but form no continent row.
    """
    gid = F.grouping_id("continent", "location")
    rolled = (per_country(daily).rollup("continent", "location")
              .agg(gid.alias("_g"), F.sum("population").alias("population"),
                   *[F.sum(f"total_{m}").alias(f"total_{m}") for m in MEASURES]))
    level = (F.when(F.col("_g") == 0, F.lit("country"))
              .when(F.col("_g") == 1, F.lit("continent")).otherwise(F.lit("world")))
    name = (F.when(F.col("_g") == 0, F.col("location"))
             .when(F.col("_g") == 1, F.col("continent")).otherwise(F.lit("World")))
    tagged = (rolled.where(~((F.col("_g") == 1) & F.col("continent").isNull()))
              .withColumn("level", level).withColumn("_name", name))
    return _with_rates(tagged, "_name", ("level",))


# Jobs ------------------------------------------------------------------------

def rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return rates_by_level(daily_by_country(TableFolder(spark, folder).area_reports))


def epidemic_course_job(spark: SparkSession, folder: str) -> DataFrame:
    return epidemic_course(TableFolder(spark, folder).area_reports)
