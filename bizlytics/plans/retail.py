"""Online retail catalogue reports.

A product is described across five one-row-per-product tables keyed by
``product_id``:

* ``info`` (product_name, product_id, description)
* ``finance`` (product_id, listing_price, sale_price, discount, revenue)
* ``reviews`` (product_id, rating, reviews)
* ``traffic`` (product_id, last_visited)
* ``brands`` (product_id, brand)

They arrive as one table of records, ``retail_records``, each from one source;
``source_rows`` takes a source's rows from it, and ``products`` builds the table that
holds everything known about a product.

Every report is a join of two or three of them on the product key followed
by an aggregate, so Spark plans sort-merge (or, for small catalogues,
broadcast-hash) joins on ``product_id`` and partial aggregates before the
shuffle. Medians are exact and discrete (the first value whose cumulative
share reaches one half) and run through ``exact_quantiles``, which never
holds all values in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.columns import bucketize
from bizlytics.operators.distribution import correlation, exact_quantiles
from bizlytics.session import job_home
from bizlytics.sources.sinks import materialise, replace_table
from bizlytics.sources.tables import TableFolder

# Words that mark footwear in a product description, matched in any case.
FOOTWEAR_WORDS = ("shoe", "trainer", "foot")

# Upper bounds (exclusive) of the Budget, Average and Expensive price tiers;
# anything above, or an unknown price, is Elite.
PRICE_TIER_CUTS = (42, 74, 129)
PRICE_TIER_LABELS = ("Budget", "Average", "Expensive", "Elite")


SOURCE_COLUMNS = {
    "info": ("product_name", "description"), "brands": ("brand",),
    "finance": ("listing_price", "sale_price", "discount", "revenue"),
    "reviews": ("rating", "reviews"), "traffic": ("last_visited",),
}


def source_rows(records: DataFrame, source: str) -> DataFrame:
    """One source's row of every product it knows; repeated records are copies."""
    return (records.where(F.col("source") == F.lit(source)).select("product_id", *SOURCE_COLUMNS[source])
            .dropDuplicates(["product_id"]))


def products(records: DataFrame) -> DataFrame:
    """One row per product with what each source holds of it, NULL where it has no record.

    One grouped pass over the records takes the place of a join of five sources. ``footwear``
    tells whether the description names any of the footwear words.
    """
    known = records.where(F.col("source").isin(*SOURCE_COLUMNS))
    held = [F.max(F.when(F.col("source") == F.lit(source), F.col(c))).alias(c)
            for source, columns in SOURCE_COLUMNS.items() for c in columns]
    rows = known.groupBy("product_id").agg(*held)
    return rows.select(
        "product_id", "product_name", "description", "brand", "listing_price", "sale_price", "discount", "revenue",
        "rating", "reviews", "last_visited",
        bucketize("listing_price", PRICE_TIER_CUTS, PRICE_TIER_LABELS).alias("price_category"),
        mentions_any("description", FOOTWEAR_WORDS).alias("footwear"))


def completeness(info: DataFrame, finance: DataFrame, traffic: DataFrame) -> DataFrame:
    """Products in ``info`` and how many have a description, a listing price
    and a last visit, after left-joining finance and traffic."""
    rows = (info.select("product_id", "description")
                .join(finance.select("product_id", "listing_price"), "product_id", "left")
                .join(traffic.select("product_id", "last_visited"), "product_id", "left"))
    return rows.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count("description").alias("count_description"),
                    F.count("listing_price").alias("count_listing_price"),
                    F.count("last_visited").alias("count_last_visited"))


def _branded(brands: DataFrame, finance: DataFrame) -> DataFrame:
    return brands.select("product_id", "brand").join(finance, "product_id")


def price_points(brands: DataFrame, finance: DataFrame) -> DataFrame:
    """Products per brand and positive listing price, dearest first.

    Groups by the exact price and shows it rounded half to even as a whole
    number, so two prices that round alike stay separate rows.
    """
    rows = _branded(brands, finance).where(F.col("listing_price") > 0)
    return (rows.groupBy("brand", "listing_price")
                .agg(F.count("product_id").alias("products"))
                .orderBy(F.col("listing_price").desc(), F.col("brand").asc_nulls_last())
                .select("brand", F.bround("listing_price").cast("int").alias("listing_price"),
                        "products"))


def price_tiers(brands: DataFrame, finance: DataFrame,
                cuts: Sequence[float] = PRICE_TIER_CUTS,
                labels: Sequence[str] = PRICE_TIER_LABELS) -> DataFrame:
    """Products and revenue per brand and price tier, highest revenue first.
    Tiers are half-open ``[low, high)``; a NULL price falls into the last tier."""
    rows = (_branded(brands, finance).where(F.col("brand").isNotNull())
            .withColumn("price_category", bucketize("listing_price", cuts, labels)))
    return (rows.groupBy("brand", "price_category")
                .agg(F.count(F.lit(1)).alias("products"),
                     F.sum("revenue").alias("total_revenue"))
                .select("brand", "products", "total_revenue", "price_category")
                .orderBy(F.col("total_revenue").desc_nulls_last(), "brand", "price_category"))


def average_discount(brands: DataFrame, finance: DataFrame) -> DataFrame:
    """Mean discount per brand, in percent."""
    return (_branded(brands, finance).where(F.col("brand").isNotNull())
            .groupBy("brand").agg((F.avg("discount") * F.lit(100)).alias("average_discount")))


def review_revenue_correlation(reviews: DataFrame, finance: DataFrame) -> DataFrame:
    """Pearson correlation of review count and revenue over products; NULL
    when either side is constant."""
    rows = reviews.select("product_id", "reviews").join(
        finance.select("product_id", "revenue"), "product_id")
    return rows.agg(correlation("reviews", "revenue").alias("review_revenue_corr"))


def rating_by_length(info: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating (two places) by description length truncated to hundreds."""
    length = F.length("description")
    rows = (info.where(F.col("description").isNotNull())
                .select("product_id", (length - length % 100).alias("description_length"))
                .join(reviews.select("product_id", "rating"), "product_id"))
    return (rows.groupBy("description_length")
                .agg(F.round(F.avg(F.col("rating").cast("decimal(18,6)")), 2)
                     .alias("average_rating"))
                .orderBy("description_length"))


def monthly_reviews(traffic: DataFrame, reviews: DataFrame, brands: DataFrame) -> DataFrame:
    """Reviewed products per brand and calendar month of the last visit
    (months of different years fall together)."""
    rows = (traffic.select("product_id", F.month("last_visited").alias("month"))
                .join(reviews.select("product_id"), "product_id")
                .join(brands.select("product_id", "brand"), "product_id")
                .where(F.col("brand").isNotNull() & F.col("month").isNotNull()))
    return (rows.groupBy("brand", "month").agg(F.count(F.lit(1)).alias("num_reviews"))
                .orderBy("brand", "month"))


def _like_literal(word: str) -> str:
    """A word as a LIKE pattern matching itself (wildcards escaped)."""
    return word.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def mentions_any(column: str, words: Sequence[str]) -> Column:
    """True when the text holds any of ``words`` in any case; NULL for NULL."""
    test = None
    for w in words:
        t = F.col(column).ilike(f"%{_like_literal(w)}%")
        test = t if test is None else (test | t)
    return test


def _count_and_median(rows: DataFrame, count_name: str, median_name: str) -> DataFrame:
    return exact_quantiles(materialise(rows.select("revenue")), "revenue", [0.5], [median_name], method="lower",
                           extra=[F.count(F.lit(1)).alias(count_name)])


def keyword_median(info: DataFrame, finance: DataFrame,
                   words: Sequence[str] = FOOTWEAR_WORDS) -> DataFrame:
    """Number of products whose description holds any of ``words`` and their
    discrete median revenue."""
    rows = (info.where(F.col("description").isNotNull() & mentions_any("description", words))
                .select("product_id").join(finance.select("product_id", "revenue"), "product_id"))
    return _count_and_median(rows, "num_footwear_products", "median_footwear_revenue")


def other_median(info: DataFrame, finance: DataFrame,
                 words: Sequence[str] = FOOTWEAR_WORDS) -> DataFrame:
    """The same for every other product: the description holds none of the
    words. Products without a description are left out."""
    rows = (info.where(~mentions_any("description", words)).select("product_id")
                .join(finance.select("product_id", "revenue"), "product_id"))
    return _count_and_median(rows, "num_clothing_products",
                             "median_clothing_revenue")


# Jobs ------------------------------------------------------------------------

def _sources(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    records = TableFolder(spark, folder).retail_records
    return [source_rows(records, name) for name in names]


def products_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the product table and return it as written."""
    path = out or f"{job_home(spark, 'retail_products', folder)}/products"
    return replace_table(products(TableFolder(spark, folder).retail_records), path)


def completeness_job(spark: SparkSession, folder: str) -> DataFrame:
    return completeness(*_sources(spark, folder, "info", "finance", "traffic"))


def price_points_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_points(*_sources(spark, folder, "brands", "finance"))


def price_tiers_job(spark: SparkSession, folder: str) -> DataFrame:
    return price_tiers(*_sources(spark, folder, "brands", "finance"))


def average_discount_job(spark: SparkSession, folder: str) -> DataFrame:
    return average_discount(*_sources(spark, folder, "brands", "finance"))


def review_revenue_correlation_job(spark: SparkSession, folder: str) -> DataFrame:
    return review_revenue_correlation(*_sources(spark, folder, "reviews", "finance"))


def rating_by_length_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_by_length(*_sources(spark, folder, "info", "reviews"))


def monthly_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_reviews(*_sources(spark, folder, "traffic", "reviews", "brands"))


def keyword_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return keyword_median(*_sources(spark, folder, "info", "finance"))


def other_median_job(spark: SparkSession, folder: str) -> DataFrame:
    return other_median(*_sources(spark, folder, "info", "finance"))
