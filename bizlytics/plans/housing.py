"""Housing sales clean-up: fill missing property addresses, split one-line
addresses into parts, and drop the columns the cleaned table no longer needs.

Input: one row per sale with a ``parcel_id`` (several sales share a parcel),
a ``property_address`` that is sometimes missing and an ``owner_address``
written on one line as ``street, city, state``. A missing property address
is taken from another sale of the same parcel: the per-parcel donor is a
grouped aggregate (one row per parcel, reduced map-side) joined back on the
parcel, so a parcel with very many sales is split by adaptive skew-join
handling rather than collected into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.operators.cleaning import deduplicate, fill_from_peers, split_address
from bizlytics.session import job_home
from bizlytics.sources.sinks import current_table, replace_table
from bizlytics.sources.tables import TableFolder

# Columns the cleaned table drops: the one-line address once split.
UNUSED_COLUMNS = ("owner_address",)

# Two sales agreeing on all of these are the same sale recorded twice.
SALE_IDENTITY = ("parcel_id", "property_address", "sale_price", "sale_date")


def fill_property_address(sales: DataFrame, key: str = "parcel_id",
                          column: str = "property_address") -> DataFrame:
    """Every sale, with a missing address filled from its parcel's other sales."""
    return fill_from_peers(sales, key, column)


def split_owner_address(sales: DataFrame, column: str = "owner_address",
                        prefix: str = "owner_") -> DataFrame:
    """Add ``owner_address_line``, ``owner_city`` and ``owner_state``."""
    return split_address(sales, column, ",",
                         (f"{prefix}address_line", f"{prefix}city", f"{prefix}state"))


def remove_duplicate_sales(sales: DataFrame, identity=SALE_IDENTITY,
                           order=("sale_id",)) -> DataFrame:
    """One sale per identity: the one with the lowest sale id."""
    return deduplicate(sales, list(identity), list(order))


def drop_columns(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    return df.drop(*columns)


def pieces(column: str, names: Sequence[str]) -> list[Column]:
    """The first pieces of a text between commas, without outer blanks, NULL if empty."""
    found = F.split(F.col(column), ",")
    return [F.nullif(F.trim(F.get(found, F.lit(i))), F.lit("")).alias(name) for i, name in enumerate(names)]


def clean_sales(sales: DataFrame) -> DataFrame:
    """Raw sales with missing property addresses filled in, sales recorded twice removed,
    and addresses split into columns that take the place of the one-line ones.

    A missing address, NULL or blank, is that of the parcel's first sale with one, by
    sale id. Sales equal in ``SALE_IDENTITY`` are one sale; the smallest id stays.
    """
    address = F.when(F.trim("property_address") != "", F.col("property_address"))
    sales = sales.withColumn("property_address", address)
    # The smallest id with its address is found map-side, so a parcel with very many
    # sales reaches the join as one row.
    donors = (sales.where(F.col("property_address").isNotNull()).groupBy("parcel_id")
              .agg(F.min(F.struct("sale_id", "property_address")).alias("donor")))
    filled = sales.join(donors, "parcel_id", "left").withColumn(
        "property_address", F.coalesce("property_address", "donor.property_address"))
    once = remove_duplicate_sales(filled.select(
        "sale_id", "parcel_id", "property_address", "owner_address", "land_use", "sale_date", "sale_price"))
    return once.select("sale_id", "parcel_id", *pieces("property_address", ("property_street", "property_city")),
                       *pieces("owner_address", ("owner_street", "owner_city", "owner_state")),
                       "land_use", "sale_date", "sale_price")


def drop_columns_in_place(spark: SparkSession, table: str,
                          columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove ``columns`` from a table written by ``replace_table`` and return it as
    written: its new version is made straight from the current one."""
    return replace_table(drop_columns(current_table(spark, table), columns), table)


# Jobs ------------------------------------------------------------------------

def fill_missing_job(spark: SparkSession, folder: str) -> DataFrame:
    return fill_property_address(TableFolder(spark, folder).housing_sales)


def split_address_job(spark: SparkSession, folder: str) -> DataFrame:
    return split_owner_address(TableFolder(spark, folder).housing_sales)


def deduplicate_job(spark: SparkSession, folder: str) -> DataFrame:
    return remove_duplicate_sales(TableFolder(spark, folder).housing_sales)


def drop_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales with split owner addresses, then drop the one-line ones."""
    path = f"{job_home(spark, 'clean_drop_columns', folder)}/sales"
    replace_table(split_owner_address(TableFolder(spark, folder).housing_sales), path)
    return drop_columns_in_place(spark, path)


def clean_sales_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the clean sales table and return it as written."""
    path = out or f"{job_home(spark, 'housing_sales_clean', folder)}/sales"
    return replace_table(clean_sales(TableFolder(spark, folder).housing_sales), path)
