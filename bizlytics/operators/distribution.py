"""Distributions: histograms, bands, exact and approximate quantiles, correlation.

Exact quantiles are the delicate part at scale. Spark's ``percentile``
aggregate merges every distinct value into one buffer in one task, which does
not survive billions of entities. ``exact_quantiles`` instead brackets each
target rank with a mergeable approximate summary (``percentile_approx``, whose
rank error is at most n/accuracy), then takes only the distinct values inside
the bracket with their counts, at most about 8n/accuracy, into the final merge:
a value that most rows share costs one entry. The count of
values below the bracket locates the target rank inside it, and a check that
raises an error guards the rare case where the bracket would miss it, so the
result is exact or the job fails; it is never silently wrong.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from bizlytics.functions.columns import col, round_half_away

DEFAULT_ACCURACY = 100_000


def histogram(df: DataFrame, value: str, digits: int, bin_name: str,
              count_name: str = "users") -> DataFrame:
    """Entities per bin, the value rounded half away from zero to ``digits``
    places (negative digits round to tens, hundreds...). NULL values form
    their own bin."""
    bin_col = F.round(F.col(value), digits).cast(f"decimal(38,{max(digits, 0)})")
    return (df.select(bin_col.alias(bin_name))
              .groupBy(bin_name).agg(F.count(F.lit(1)).alias(count_name)))


def band_counts(df: DataFrame, label: Column, label_name: str,
                count_name: str = "users") -> DataFrame:
    """Entities per band label; bands without members have no row."""
    return (df.select(label.alias(label_name))
              .groupBy(label_name).agg(F.count(F.lit(1)).alias(count_name)))


def _decimal(p: float) -> decimal.Decimal:
    return decimal.Decimal(repr(float(p)))


def exact_quantiles(df: DataFrame, value: str, fractions: Sequence[float],
                    names: Sequence[str], method: str = "linear",
                    accuracy: int = DEFAULT_ACCURACY,
                    extra: Sequence[Column] = ()) -> DataFrame:
    """One row with the exact quantiles of ``value`` (NULLs ignored).

    ``extra`` are further aggregate columns over ``df`` (such as a row count
    or a mean); they come first in the row.

    ``method='linear'`` interpolates at zero-based position p*(n-1) of the
    sorted values (PERCENTILE_CONT); ``method='lower'`` returns the first
    value whose cumulative share reaches p (PERCENTILE_DISC). Values should
    be exact (integer or decimal) so that the interpolation is exact.
    Runs two small jobs, for the totals and the brackets, so pass a
    materialised ``df``; the returned DataFrame is lazy.
    """
    if method not in ("linear", "lower"):
        raise ValueError("method must be 'linear' or 'lower'")
    rows = df.withColumn("v", F.col(value))
    values = rows.select("v").where(F.col("v").isNotNull())
    kind = values.schema["v"].dataType
    totals = rows.agg(*extra, F.count("v").alias("n"))
    known = totals.first()
    given = [F.lit(known[i]).cast(f.dataType).alias(f.name)
             for i, f in enumerate(totals.schema.fields[:-1])]
    n = known["n"]
    if n == 0:
        return totals.select(*given, *[F.lit(None).cast(kind).alias(name) for name in names])

    # Ranks to either side: the summary's error, and the two an interpolation needs.
    margin = 3 / accuracy + 2 / n
    ends = [max(0.0, p - margin) for p in fractions] + [min(1.0, p + margin) for p in fractions]
    bounds = values.agg(F.percentile_approx("v", ends, accuracy)).first()[0]
    brackets = list(zip(bounds[:len(fractions)], bounds[len(fractions):]))
    inside = [F.col("v").between(F.lit(low), F.lit(high)) for low, high in brackets]
    under = [(F.col("v") < F.lit(low)).alias(f"under{i}") for i, (low, _) in enumerate(brackets)]
    # One row for each distinct value inside a bracket, however often it occurs.
    tied = (values.select(F.when(reduce(or_, inside), F.col("v")).alias("v"), *under)
            .groupBy("v", *[f"under{i}" for i in range(len(brackets))])
            .agg(F.count(F.lit(1)).alias("rows")))
    sliced = tied.agg(*[c for i, within in enumerate(inside) for c in (
        F.coalesce(F.sum(F.when(F.col(f"under{i}"), F.col("rows"))), F.lit(0)).alias(f"below{i}"),
        F.sum(F.when(within, F.col("rows"))).alias(f"held{i}"),
        F.sort_array(F.collect_list(F.when(within, F.struct("v", "rows")))).alias(f"in{i}"))])

    outs = []
    for i, (p, name) in enumerate(zip(fractions, names)):
        if method == "linear":
            position = _decimal(p) * (n - 1)
            rank = math.floor(position)
        else:
            position = rank = max(math.ceil(_decimal(p) * n), 1) - 1
        part = position - rank
        place = F.lit(rank) - F.col(f"below{i}")  # zero-based inside the bracket
        result = _value_at(F.col(f"in{i}"), place, kind)
        if part > 0:
            result += (_value_at(F.col(f"in{i}"), place + 1, kind) - result) * F.lit(part)
        found = (place >= 0) & (place + (1 if part > 0 else 0) < F.col(f"held{i}"))
        outs.append(F.when(found, result).otherwise(
            F.raise_error(F.lit(f"quantile bracket missed the target rank for {name}"))
        ).alias(name))
    return sliced.select(*given, *outs)


def _value_at(tied: Column, rank: Column, kind: DataType) -> Column:
    """Value at a zero-based rank, given sorted pairs of a value and its rows."""
    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast(kind).alias("v"))

    def step(so_far: Column, pair: Column) -> Column:
        value = F.when(so_far["seen"] <= rank, pair["v"]).otherwise(so_far["v"])
        return F.struct((so_far["seen"] + pair["rows"]).alias("seen"), value.alias("v"))

    return F.aggregate(tied, start, step)["v"]


def approx_quantiles(df: DataFrame, value: str, fractions: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row of approximate quantiles whose rank error is at most n/accuracy;
    each is a value that occurs in the data. One mergeable pass."""
    q = df.agg(F.percentile_approx(F.col(value), list(fractions), accuracy).alias("q"))
    return q.select(*[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])


def count_between(df: DataFrame, value: str, low: Column, high: Column) -> Column:
    """Aggregate expression: rows with low <= value <= high (both inclusive)."""
    return F.count_if(F.col(value).between(low, high))


def correlation(y, x) -> Column:
    """Pearson correlation over complete pairs; NULL (not an error) when either
    side is constant or fewer than two pairs exist."""
    return F.try_divide(F.regr_sxy(col(y), col(x)),
                        F.sqrt(F.regr_sxx(col(y), col(x)) * F.regr_syy(col(y), col(x))))


def rounded(c, places: int = 2) -> Column:
    return round_half_away(c, places)
