"""Comparisons across groups: shares of totals, ratio indexes, pivots, stacking.

``pivot_report`` always takes the category values up front, so Spark does not
run a separate job to discover them, and missing categories stay NULL under
their own heading rather than shifting left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_total(value: str, within: Sequence[str] = ()) -> Column:
    """SUM(value) over the whole result, or over ``within`` groups, beside each
    row. Meant for aggregated rows (one per country, say)."""
    return F.sum(F.col(value)).over(Window.partitionBy(*within))


def share_of_total(value: str, within: Sequence[str] = ()) -> Column:
    """value / its total (0 to 1); NULL when the total is 0 or NULL."""
    return F.try_divide(F.col(value).cast("double"), group_total(value, within).cast("double"))


def pivot_report(df: DataFrame, row: Sequence[str], category: str, values: Sequence,
                 agg: Column, labels: Sequence[str] | None = None) -> DataFrame:
    """(row, category, value) to one row per ``row`` and one column per given
    category value; a missing cell is NULL."""
    wide = df.groupBy(*row).pivot(category, list(values)).agg(agg)
    if labels:
        for v, label in zip(values, labels):
            wide = wide.withColumnRenamed(str(v), label)
    return wide


def stack(tagged: Sequence[tuple[str, DataFrame]], tag_name: str) -> DataFrame:
    """UNION ALL of several frames, each tagged with a literal label."""
    frames = [df.select(F.lit(tag).alias(tag_name), *df.columns) for tag, df in tagged]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
