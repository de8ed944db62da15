"""Cleaning raw text columns into typed values, with a quarantine for rows that
cannot be read.

Every rule is a built-in column expression (regular expressions and
higher-order array functions), evaluated on the executors inside generated
code. ``split_valid`` separates the readable rows from the rest in a single
pass over the input: both outputs derive from the same cleaned projection.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.functions.columns import col, is_missing_text


def null_if_missing(c) -> Column:
    """NULL for the missing spellings (NULL, blank, 'null' in any case), else
    the trimmed text."""
    return F.when(is_missing_text(c), F.lit(None).cast("string")).otherwise(F.trim(col(c)))


def leading_number(c, pattern: str, cast: str) -> tuple[Column, Column]:
    """(value, readable) for a text matching ``pattern`` whose first group is
    the number; a missing text gives (NULL, readable), a number that ``cast`` cannot hold
    (NULL, not readable)."""
    text = null_if_missing(c)
    value = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast(cast))
    ok = text.isNull() | value.isNotNull()
    return value, ok


def timestamp_text(c, pattern: str = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
                   fmt: str = "yyyy-MM-dd HH:mm:ss") -> tuple[Column, Column]:
    """(timestamp_ntz, readable) for a 'yyyy-MM-dd HH:mm:ss' text."""
    text = null_if_missing(c)
    parsed = F.try_to_timestamp(F.when(text.rlike(pattern), text), F.lit(fmt)).cast("timestamp_ntz")
    ok = text.isNull() | parsed.isNotNull()
    return parsed, ok


def id_list(c) -> tuple[Column, Column]:
    """(array<int>, readable) for a comma list of whole numbers such as '2, 6';
    a missing text is the empty list. Pieces keep their written order and
    repeats."""
    text = null_if_missing(c)
    pieces = F.transform(F.split(text, ","), lambda x: F.trim(x))
    readable = F.forall(pieces, lambda x: x.rlike(r"^[0-9]+$") & x.try_cast("int").isNotNull())
    values = F.transform(pieces, lambda x: x.try_cast("int"))
    empty = F.array().cast("array<int>")
    ok = text.isNull() | readable
    return F.when(text.isNull(), empty).when(readable, values), ok


def split_valid(df: DataFrame, ok: Column, columns: Sequence[Column],
                raw_columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined raw rows) for a readability flag."""
    flagged = df.withColumn("_ok", ok)
    clean = flagged.where(F.col("_ok")).select(*columns)
    bad = flagged.where(~F.col("_ok")).select(*raw_columns)
    return clean, bad


def fill_from_peers(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill NULLs of ``column`` from another row sharing ``key`` (the first
    non-NULL value in key order of the group). Uses a grouped aggregate
    joined back, so a large group is reduced map-side."""
    donors = (df.where(F.col(column).isNotNull()).groupBy(key)
                .agg(F.min(column).alias("_donor")))
    return (df.join(donors, key, "left")
              .withColumn(column, F.coalesce(F.col(column), F.col("_donor")))
              .drop("_donor").select(*df.columns))


def split_address(df: DataFrame, column: str, sep: str = ",",
                  names: Sequence[str] = ("address", "city", "state")) -> DataFrame:
    """Add address, city and state columns from a one-line address
    ``street, city, state``, each part trimmed.

    Parts are taken from the right, so a street that itself holds the
    separator stays whole: the last part is the state, the one before the
    city, and everything earlier the street. With two parts there is no
    state; with one, only a street. A NULL address gives three NULLs.
    """
    address, city, state = names
    parts = F.split(F.col(column), re.escape(sep))
    n = F.size(parts)
    street = F.when(n >= 3, F.array_join(F.slice(parts, 1, n - 2), sep)).otherwise(F.get(parts, 0))
    return (df.withColumn(address, F.trim(street))
              .withColumn(city, F.trim(F.when(n >= 3, F.element_at(parts, -2))
                                        .when(n == 2, F.element_at(parts, 2))))
              .withColumn(state, F.trim(F.when(n >= 3, F.element_at(parts, -1)))))


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: the row with the smallest ``order`` values
    (NULLs first), ties broken by the remaining columns.

    Planned as a grouped minimum over a struct of (order, row) rather than a
    ranking window: the minimum is merged in map-side partial aggregates, so
    a key holding a large share of all rows is reduced across many tasks
    instead of being sorted in one.
    """
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    first = df.groupBy(*keys).agg(F.min(ranked).alias("_first"))
    return first.select(*[F.col(k) for k in keys],
                        *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)
