"""Reading the raw business tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy: Spark prunes the columns each report uses and pushes its
filters into the Parquet scan, so naming a wide table costs nothing extra.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the business areas, as their jobs receive them.
BUSINESS_TABLES = (
    "meals", "delivery_orders", "meal_stock",
    "diner_menu", "diner_members", "diner_sales",
    "pizza_orders", "runner_orders",
    "baby_names",
    "game_countries", "athletes", "game_results",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(folder, name))


class TableFolder:
    """Lazy access to the tables of one data folder by attribute or name.

    >>> t = TableFolder(spark, "/data/sales")   # doctest: +SKIP
    >>> t.meals, t["delivery_orders"]            # doctest: +SKIP
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        return self[name]

    def many(self, names) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
