"""Unit economics: amounts priced from a catalogue, profit, means per entity.

A fact table (order lines, stock deliveries) holds quantities; the catalogue
(meals, menu) holds unit prices and costs. The catalogue is a dimension of
bounded size, so the join below is planned as a broadcast hash join by Spark
when the catalogue's size is under the broadcast threshold, and as a
sort-merge join (with adaptive skew splitting) otherwise. Either way the
partial aggregate after the join runs map-side, so a hot meal or a corporate
account never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.columns import money, col


def priced(fact: DataFrame, catalogue: DataFrame, on: str | Sequence[str],
           how: str = "inner") -> DataFrame:
    """Fact rows joined to their catalogue rows. Rows whose key is NULL or
    absent from the catalogue drop with ``how='inner'``; ``how='left'`` keeps
    them with NULL prices so that their entity still appears."""
    return fact.join(catalogue, on, how)


def line_amount(price, quantity) -> Column:
    """price x quantity as exact money; NULL when either side is NULL."""
    return col(price) * col(quantity)


def amount_by(fact: DataFrame, catalogue: DataFrame, on, price: str, quantity: str,
              by: Sequence, name: str = "amount", how: str = "inner") -> DataFrame:
    """Sum of ``price * quantity`` per ``by`` over the priced fact rows.

    Repeated rows count; NULL prices or quantities add nothing; a group where
    nothing contributes gets a NULL amount.
    """
    rows = priced(fact, catalogue, on, how)
    return rows.groupBy(*by).agg(money(F.sum(line_amount(price, quantity))).alias(name))


def profit(revenue: DataFrame, cost: DataFrame, keys: Sequence[str],
           revenue_col: str = "revenue", cost_col: str = "cost",
           name: str = "profit") -> DataFrame:
    """revenue - cost per key; keys missing on either side, or with a NULL
    amount on either side, are dropped (inner join on pre-aggregated sides)."""
    r = revenue.where(F.col(revenue_col).isNotNull())
    c = cost.where(F.col(cost_col).isNotNull())
    return (r.join(c, list(keys), "inner")
             .select(*keys, money(F.col(revenue_col) - F.col(cost_col)).alias(name)))


def mean_per_entity(per_entity: DataFrame, value: str, name: str) -> DataFrame:
    """One row: the mean of ``value`` over entities whose value is not NULL."""
    return per_entity.agg(F.avg(F.col(value)).alias(name))
