"""Inventory priorities and customer value over the delivery tables.

* Stock ratio: units ordered over units stocked per meal, the screen that
  picks meals to restock (it sorts ascending, as the original screen does,
  which favours well-stocked meals; ``ascending`` is a parameter).
* Sales value per meal, and the restock priority list ordered by it.
* The stock ledger: what came in, was ordered and is left of every meal, day by day.
* Meals that are ordered together.
* Profit per user (quantity x (price - cost)), the most and least profitable
  users, and the mean profit per user (customer lifetime value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.functions.columns import money, month_start, ratio
from bizlytics.operators.baskets import pair_lift
from bizlytics.operators.economics import amount_by
from bizlytics.operators.ranking import top_k
from bizlytics.operators.trends import with_balance
from bizlytics.session import job_home
from bizlytics.sources.sinks import replace_table
from bizlytics.sources.tables import TableFolder


def stock_ratio(orders: DataFrame, stock: DataFrame, k: int = 10,
                ascending: bool = True) -> DataFrame:
    """The k meals of smallest (or largest) ordered / stocked, rounded half
    away to 2 places; ties by meal_id. Each side is reduced to one row per
    meal before the join."""
    ordered = (orders.where(F.col("meal_id").isNotNull()).groupBy("meal_id")
               .agg(F.sum("order_quantity").alias("ordered")))
    stocked = (stock.where(F.col("meal_id").isNotNull()).groupBy("meal_id")
               .agg(F.sum("stocked_quantity").alias("stocked")))
    both = (ordered.join(stocked, "meal_id")
            .where(F.col("ordered").isNotNull() & F.col("stocked").isNotNull()
                   & (F.col("stocked") > 0)))
    ratios = both.select("meal_id", ratio("ordered", "stocked").alias("low_stock"))
    return top_k(ratios, "low_stock", k, ["meal_id"], descending=not ascending)


def meal_sales(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """(meal_id, performance): sales value per meal with priced lines."""
    return amount_by(orders, meals, "meal_id", "meal_price", "order_quantity",
                     ["meal_id"], "performance")


def sales_top(meals: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    perf = meal_sales(meals, orders).where(F.col("performance").isNotNull())
    return top_k(perf, "performance", k, ["meal_id"])


def restock_priority(meals: DataFrame, orders: DataFrame, stock: DataFrame,
                     k: int = 10) -> DataFrame:
    """The stock-ratio meals with their eatery and sales value. The screen's
    k meals are a small set, so they are joined to the catalogue first and
    only their order lines are aggregated."""
    picked = stock_ratio(orders, stock, k).select("meal_id")
    catalogue = meals.join(picked, "meal_id", "left_semi")
    lines = orders.join(catalogue.select("meal_id", "meal_price"), "meal_id")
    perf = lines.groupBy("meal_id").agg(
        money(F.sum(F.col("order_quantity") * F.col("meal_price"))).alias("prod_perf"))
    return catalogue.join(perf, "meal_id", "left").select("meal_id", "eatery", "prod_perf")


def stock_ledger(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """(meal_id, day, stocked, ordered, balance, short) for every day on which a meal
    was stocked or ordered.

    The balance is all that was stocked minus all that was ordered up to that day,
    starting from 0; ``short`` marks days on which it is below 0. Meals missing from the
    catalogue are kept, repeated rows count and an unknown quantity counts as 0.
    """
    def moved(rows, day, quantity, stocked, ordered):
        known = rows.where(F.col("meal_id").isNotNull())
        amount = F.coalesce(F.col(quantity), F.lit(0)).cast("long")
        return known.select("meal_id", F.col(day).alias("day"), (amount * stocked).alias("stocked"),
                            (amount * ordered).alias("ordered"))

    rows = (moved(stock, "stocking_date", "stocked_quantity", 1, 0)
            .union(moved(orders, "order_date", "order_quantity", 0, 1)))
    days = (rows.groupBy("meal_id", "day").agg(F.sum("stocked").alias("stocked"), F.sum("ordered").alias("ordered"))
            .withColumn("change", F.col("stocked") - F.col("ordered")))
    return (with_balance(days, "meal_id", "day", "change", month_start("day")).drop("change")
            .withColumn("short", F.col("balance") < 0))


def meal_pairs(orders: DataFrame) -> DataFrame:
    """Every pair of meals found in one order: orders with both, with each, and the lift,
    which is above 1 for meals that go together more often than by chance."""
    return pair_lift(orders, "order_id", "meal_id").withColumnsRenamed(
        {"a": "meal_a", "b": "meal_b", "both": "orders_both", "with_a": "orders_a", "with_b": "orders_b"})


def user_profit(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """(user_id, profit) over priced lines: quantity x (price - cost)."""
    lines = orders.join(meals, "meal_id")
    margin = F.col("order_quantity") * (F.col("meal_price") - F.col("meal_cost"))
    return lines.groupBy("user_id").agg(money(F.sum(margin)).alias("profit"))


def profit_top(meals: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    p = user_profit(meals, orders).where(F.col("profit").isNotNull())
    return top_k(p, "profit", k, ["user_id"])


def profit_bottom(meals: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    p = user_profit(meals, orders).where(F.col("profit").isNotNull())
    return top_k(p, "profit", k, ["user_id"], descending=False)


def lifetime_value(meals: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean profit per user with a non-NULL profit, unrounded."""
    return user_profit(meals, orders).agg(
        F.try_divide(F.sum("profit").cast("double"), F.count("profit")).alias("ltv"))


# Jobs ------------------------------------------------------------------------

def stock_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return stock_ratio(t.delivery_orders, t.meal_stock)


def stock_ledger_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stock ledger table and return it as written."""
    t = TableFolder(spark, folder)
    path = out or f"{job_home(spark, 'meal_stock_ledger', folder)}/ledger"
    return replace_table(stock_ledger(t.delivery_orders, t.meal_stock), path)


def meal_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return meal_pairs(TableFolder(spark, folder).delivery_orders)


def sales_top_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return sales_top(t.meals, t.delivery_orders)


def restock_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return restock_priority(t.meals, t.delivery_orders, t.meal_stock)


def profit_top_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return profit_top(t.meals, t.delivery_orders)


def profit_bottom_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return profit_bottom(t.meals, t.delivery_orders)


def lifetime_value_job(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return lifetime_value(t.meals, t.delivery_orders)


# Reference SQL (DuckDB) -----------------------------------------------------

STOCK_RATIO_SQL = """
WITH o AS (SELECT meal_id, SUM(order_quantity) AS ordered FROM delivery_orders
           WHERE meal_id IS NOT NULL GROUP BY meal_id),
s AS (SELECT meal_id, SUM(stocked_quantity) AS stocked FROM meal_stock
      WHERE meal_id IS NOT NULL GROUP BY meal_id),
r AS (SELECT o.meal_id, CAST((200 * ordered + stocked) // (2 * stocked) AS DOUBLE) / 100 AS low_stock
      FROM o JOIN s ON o.meal_id = s.meal_id
      WHERE ordered IS NOT NULL AND stocked IS NOT NULL AND stocked > 0)
SELECT meal_id, low_stock FROM r ORDER BY low_stock, meal_id LIMIT 10
"""

SALES_TOP_SQL = """
SELECT meal_id, performance FROM (
  SELECT m.meal_id, CAST(SUM(o.order_quantity * m.meal_price) AS DECIMAL(38,2)) AS performance
  FROM delivery_orders o JOIN meals m ON o.meal_id = m.meal_id GROUP BY m.meal_id)
WHERE performance IS NOT NULL ORDER BY performance DESC, meal_id LIMIT 10
"""

RESTOCK_PRIORITY_SQL = f"""
WITH k AS ({STOCK_RATIO_SQL})
SELECT m.meal_id, m.eatery,
       CAST((SELECT SUM(o.order_quantity * m.meal_price) FROM delivery_orders o
             WHERE o.meal_id = m.meal_id) AS DECIMAL(38,2)) AS prod_perf
FROM meals m WHERE m.meal_id IN (SELECT meal_id FROM k)
"""

_USER_PROFIT = """up AS (SELECT o.user_id,
  CAST(SUM(o.order_quantity * (m.meal_price - m.meal_cost)) AS DECIMAL(38,2)) AS profit
  FROM delivery_orders o JOIN meals m ON o.meal_id = m.meal_id GROUP BY o.user_id)"""

PROFIT_TOP_SQL = f"""
WITH {_USER_PROFIT}
SELECT user_id, profit FROM up WHERE profit IS NOT NULL ORDER BY profit DESC, user_id LIMIT 5
"""

PROFIT_BOTTOM_SQL = f"""
WITH {_USER_PROFIT}
SELECT user_id, profit FROM up WHERE profit IS NOT NULL ORDER BY profit, user_id LIMIT 5
"""

LIFETIME_VALUE_SQL = f"""
WITH {_USER_PROFIT}
SELECT CAST(AVG(profit) AS DOUBLE) AS ltv FROM up
"""
