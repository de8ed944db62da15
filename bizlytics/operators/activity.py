"""User activity over calendar periods: first seen, active users, retention.

Every operator here needs the set of (user, period) pairs. They are built with
one aggregate grouped by user that collects the user's distinct periods; the
partial aggregate runs map-side, so even an account holding a third of all rows
reaches the shuffle as one short array per task. The array length is bounded by
the number of periods in the data, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.columns import month_start


def user_periods(df: DataFrame, user: str, period: Column, name: str = "periods") -> DataFrame:
    """(user, sorted array of distinct periods) for every user."""
    return (df.select(F.col(user).alias(user), period.alias("_p"))
              .groupBy(user).agg(F.array_sort(F.collect_set("_p")).alias(name)))


def first_seen(df: DataFrame, user: str, time: str, name: str = "reg_date") -> DataFrame:
    """Registration: the earliest time a user appears."""
    return df.groupBy(user).agg(F.min(time).alias(name))


def active_users(df: DataFrame, user: str, period: Column, period_name: str,
                 name: str = "mau") -> DataFrame:
    """Distinct users per period (periods with no user have no row)."""
    return (df.select(period.alias(period_name), F.col(user))
              .groupBy(period_name).agg(F.count_distinct(user).alias(name)))


def retention_flags(periods: DataFrame, user: str, period_name: str,
                    next_period=lambda p: F.add_months(p, 1),
                    periods_col: str = "periods") -> DataFrame:
    """One row per (user, period) with ``returned`` true when the user is also
    active in the next calendar period, and ``first`` true for the user's
    first period (its registration)."""
    return (periods.select(user, F.col(periods_col),
                           F.posexplode(periods_col).alias("_pos", period_name))
                   .select(user, period_name,
                           F.array_contains(F.col(periods_col), next_period(F.col(period_name)))
                            .alias("returned"),
                           (F.col("_pos") == 0).alias("first")))


def retention(df: DataFrame, user: str, time: str, period_name: str = "delivr_month",
              name: str = "retention_rate") -> DataFrame:
    """Share of a month's users active again in the next calendar month, as
    (period, returned users, active users); the caller rounds."""
    periods = user_periods(df, user, month_start(time))
    flags = retention_flags(periods, user, period_name)
    return flags.groupBy(period_name).agg(F.count_if("returned").alias("returned"),
                                          F.count(F.lit(1)).alias("active"))
