"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Money as an exact decimal with two places."""
    return col(c).cast(MONEY)


def round_half_away(c, places: int = 2) -> Column:
    """Round an exact decimal half away from zero (1.005 -> 1.01, -0.5 -> -1)."""
    return F.round(col(c), places).cast(f"decimal(38,{max(places, 0)})")


def div_round(num, den, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places``, computed exactly.

    Floating-point division followed by rounding can land on the wrong side
    of a half (57/200 is 0.285 exactly, but not as a double), so the quotient
    is formed in integer arithmetic on exact decimals. The result is a
    ``decimal(38, places)``; it is NULL when either side is NULL or ``den`` is 0.
    """
    n = col(num).cast("decimal(38,6)")
    d = col(den).cast("decimal(38,6)")
    scale = 10 ** places
    # Work in integer multiples of 10^-6, which is exact for money and counts.
    n_int = (n * F.lit(1_000_000)).cast("decimal(38,0)")
    d_int = (d * F.lit(1_000_000)).cast("decimal(38,0)")
    an, ad = F.abs(n_int), F.abs(d_int)
    top = (an * F.lit(2 * scale) + ad).cast("decimal(38,0)")
    bottom = (ad * F.lit(2)).cast("decimal(38,0)")
    # floor(top / bottom) without a rounded decimal quotient: subtract the
    # remainder first, so the division is exact.
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    sign = F.when((n_int < 0) != (d_int < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (q * sign).cast("decimal(38,0)") / F.lit(scale)
    return F.when(d_int == 0, F.lit(None)).otherwise(value).cast(f"decimal(38,{places})")


def ratio(num, den, places: int = 2) -> Column:
    """A rounded ratio as a double (see ``div_round``)."""
    return div_round(num, den, places).cast("double")


def safe_divide(num, den) -> Column:
    """``num / den`` as a double, NULL instead of an error for a zero divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def month_start(c) -> Column:
    return F.trunc(col(c), "month")


def week_start(c) -> Column:
    """Monday of the ISO week holding the date."""
    return F.trunc(col(c), "week")


def year_start(c) -> Column:
    return F.trunc(col(c), "year")


def in_month(c, month: str | dt.date) -> Column:
    """``c`` lies in the calendar month; written as a half-open range on the raw
    column so that Spark pushes it into the Parquet scan."""
    first = _month_first(month)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (col(c) >= F.lit(first)) & (col(c) < F.lit(nxt))


def _month_first(month: str | dt.date) -> dt.date:
    if isinstance(month, dt.date):
        return month.replace(day=1)
    parts = [int(p) for p in str(month).split("-")]
    return dt.date(parts[0], parts[1], 1)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def quarter_label(c) -> Column:
    """'Q2 2018' for a date in the second quarter of 2018."""
    return F.concat(F.lit("Q"), F.quarter(col(c)).cast("string"), F.lit(" "),
                    F.lpad(F.year(col(c)).cast("string"), 4, "0"))


def long_date_label(c) -> Column:
    """'Friday 01, June 2018': weekday, two-digit day, month name and year."""
    return F.date_format(col(c), "EEEE dd, MMMM yyyy")


def weekday_name(c) -> Column:
    return F.date_format(col(c), "EEEE")


def is_present_text(c) -> Column:
    """Present unless NULL, the empty text or the text 'null' exactly."""
    v = col(c)
    return v.isNotNull() & (v != F.lit("")) & (v != F.lit("null"))


def is_missing_text(c) -> Column:
    """Missing when NULL, blank, or the text 'null' in any case and padding."""
    t = F.lower(F.trim(col(c)))
    return col(c).isNull() | (t == F.lit("")) | (t == F.lit("null"))


def clean_country_code(c) -> Column:
    """Three-letter code from a raw country text: drop leading blanks,
    upper-case, remove dots, keep three characters (' a.b.c. x' -> 'ABC')."""
    cleaned = F.replace(F.upper(F.ltrim(col(c))), F.lit("."), F.lit(""))
    return F.substring(cleaned, 1, 3)


def bucketize(value, cuts: Sequence, labels: Sequence[str], upper_inclusive: bool = False,
              null_label: str | None = None) -> Column:
    """Label ``value`` by ascending ``cuts``: ``labels[i]`` for the i-th band.

    With ``upper_inclusive`` false a band is ``[cut[i-1], cut[i])``, otherwise
    ``(cut[i-1], cut[i]]``. A NULL value gets ``null_label`` when given, else
    it falls through to the last label, as a CASE chain does.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("need one label more than cuts")
    v = col(value)
    expr = None
    for cut, label in zip(cuts, labels):
        test = (v <= F.lit(cut)) if upper_inclusive else (v < F.lit(cut))
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if null_label is not None:
        expr = expr.when(v.isNull(), F.lit(null_label))
    return expr.otherwise(F.lit(labels[-1]))
