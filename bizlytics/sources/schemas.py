"""Declared schemas of the raw business tables.

Declaring the schema up front (rather than inferring it) fixes column order
and types for CSV loading and lets readers skip a sampling pass.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StructType

# Column names and Spark SQL types of each raw table, in file order.
SCHEMAS_DDL = {
    "meals": "meal_id bigint, eatery string, meal_price decimal(18,2), meal_cost decimal(18,2)",
    "delivery_orders": "order_date date, user_id bigint, order_id bigint, meal_id bigint, "
                       "order_quantity int",
    "meal_stock": "stocking_date date, meal_id bigint, stocked_quantity int",
    "diner_menu": "product_id bigint, product_name string, price int",
    "diner_members": "customer_id string, join_date date",
    "diner_sales": "customer_id string, order_date date, product_id bigint",
    "pizza_orders": "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                    "extras string, order_time timestamp_ntz",
    "runner_orders": "order_id bigint, runner_id int, pickup_time string, distance string, "
                     "duration string",
    "baby_names": "year int, first_name string, sex string, num int",
    "game_countries": "id int, country string, region string",
    "athletes": "id bigint, name string, gender string, age int, height int, weight int",
    "game_results": "season string, sport string, event string, year date, athlete_id bigint, "
                    "country_id int, bronze int, silver int, gold int",
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS_DDL[name])


def column_names(name: str) -> list[str]:
    """Column names of a declared schema, without needing a Spark session."""
    return [part.strip().split(" ")[0] for part in re.split(r",\s+(?=\w+ )", SCHEMAS_DDL[name])]
