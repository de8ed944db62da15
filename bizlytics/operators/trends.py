"""Time-ordered comparisons: running totals, moving averages, period changes.

These windows run over already aggregated series (one row per period, or per
entity and period), never over raw facts, so a window without a partition key
sorts a few hundred rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(value: str, order: str, by: Sequence[str] = ()) -> Column:
    """SUM over a RANGE frame up to the current order value: rows sharing the
    order value (peers) share the total."""
    w = (Window.partitionBy(*by).orderBy(F.col(order).asc())
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(F.col(value)).over(w)


def moving_average(value: str, order: str, rows: int, by: Sequence[str] = ()) -> Column:
    """Mean of the current row and the ``rows - 1`` rows before it; the first
    frames are partial."""
    w = Window.partitionBy(*by).orderBy(F.col(order).asc()).rowsBetween(-(rows - 1), 0)
    return F.avg(F.col(value)).over(w)


def previous(value, order: str, by: Sequence[str] = (), offset: int = 1,
             default=None) -> Column:
    """The value ``offset`` rows earlier (LAG); ``default`` for the first rows."""
    c = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*by).orderBy(F.col(order).asc())
    lagged = F.lag(c, offset).over(w)
    return lagged if default is None else F.coalesce(lagged, F.lit(default))


def with_balance(changes: DataFrame, key: str, time: str, change: str, period: Column,
                 name: str = "balance") -> DataFrame:
    """Add each key's running total of ``change`` over time, in two steps.

    Changes are first summed per key and period, and the sums of earlier periods give
    each period's opening balance. Within a period the changes are then added up row by
    row. So no task sorts the whole history of a busy key, only its periods and one
    period's rows. ``changes`` has one row per key and ``time``; ``period`` must not
    decrease with ``time``.
    """
    dated = changes.withColumn("_period", period)
    sums = dated.groupBy(key, "_period").agg(F.sum(change).alias("_change"))
    earlier = Window.partitionBy(key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    opening = sums.select(key, "_period", F.coalesce(F.sum("_change").over(earlier), F.lit(0)).alias("_opening"))
    within = Window.partitionBy(key, "_period").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return (dated.join(opening, [key, "_period"])
            .withColumn(name, F.col("_opening") + F.sum(change).over(within))
            .select(*changes.columns, name))
