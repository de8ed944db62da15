"""Business longevity reports over a register of businesses.

Inputs: ``businesses`` (business, year_founded, category_code, country_code),
``categories`` (category_code, category) and ``countries`` (code, country,
continent). Categories and countries are small dimensions; the register is
the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.operators.ranking import top_k


def year_range(businesses: DataFrame) -> DataFrame:
    return businesses.agg(F.min("year_founded").alias("oldest"),
                          F.max("year_founded").alias("newest"))


def founded_before(businesses: DataFrame, year: int = 1000) -> DataFrame:
    return businesses.where(F.col("year_founded") < F.lit(year))


def count_before(businesses: DataFrame, year: int = 1000) -> DataFrame:
    return founded_before(businesses, year).agg(F.count(F.lit(1)).alias("n"))


def list_before(businesses: DataFrame, year: int = 1000) -> DataFrame:
    """Businesses founded before a year, oldest first (all columns)."""
    return (founded_before(businesses, year)
            .select("business", "year_founded", "category_code", "country_code")
            .orderBy(F.col("year_founded").asc(), F.col("business").asc()))


def list_with_category(businesses: DataFrame, categories: DataFrame, year: int = 1000) -> DataFrame:
    rows = founded_before(businesses, year).join(categories, "category_code")
    return (rows.select("business", "year_founded", "country_code", "category")
                .orderBy(F.col("year_founded").asc(), F.col("business").asc()))


def top_categories(businesses: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    counts = (businesses.join(categories, "category_code").groupBy("category")
              .agg(F.count(F.lit(1)).alias("n")))
    return top_k(counts, "n", k, ["category"])


def oldest_by_continent(businesses: DataFrame, countries: DataFrame) -> DataFrame:
    rows = businesses.join(countries, businesses["country_code"] == countries["code"])
    return (rows.groupBy("continent").agg(F.min("year_founded").alias("oldest"))
                .select("continent", "oldest"))


def enriched(businesses: DataFrame, categories: DataFrame, countries: DataFrame) -> DataFrame:
    rows = (businesses.join(categories, "category_code")
                      .join(countries, businesses["country_code"] == countries["code"]))
    return rows.select("business", "year_founded", "category", "country", "continent")


def continent_categories(businesses: DataFrame, categories: DataFrame,
                         countries: DataFrame) -> DataFrame:
    return (enriched(businesses, categories, countries).groupBy("continent", "category")
            .agg(F.count(F.lit(1)).alias("n")))


def frequent_pairs(businesses: DataFrame, categories: DataFrame, countries: DataFrame,
                   above: int = 5) -> DataFrame:
    return (continent_categories(businesses, categories, countries)
            .where(F.col("n") > F.lit(above)))
