"""Rankings under three tie policies: one row, all ties, and cut-then-rank.

``with_rank_by_counts`` ranks large groups without sorting them: rows are counted
per value, and only the values are put in order.

``top_k`` keeps ``orderBy`` next to ``limit`` so that Spark plans a
``TakeOrderedAndProject``: each task keeps its own k best rows and only
k x tasks rows reach the final merge. ``top_per_group`` filters on a window
rank directly so that Spark can apply a per-group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str | Column, descending: bool, nulls_first: bool = False) -> Column:
    c = F.col(measure) if isinstance(measure, str) else measure
    if descending:
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str] = (),
          descending: bool = True) -> DataFrame:
    """The k rows of largest (or smallest) ``measure``; ties are broken by
    ``tiebreak`` ascending, so the result is deterministic."""
    order = [_order(measure, descending)] + [F.col(t).asc_nulls_last() for t in tiebreak]
    return df.orderBy(*order).limit(k)


def rank_column(measure: str, by: Sequence[str] = (), descending: bool = True,
                name: str = "rank") -> Column:
    """RANK() over ``by``: ties share a rank and leave gaps."""
    w = Window.partitionBy(*by).orderBy(_order(measure, descending))
    return F.rank().over(w).alias(name)


def with_rank_by_counts(df: DataFrame, measure: str, by: Sequence[str] = (), descending: bool = True,
                        name: str = "rank") -> DataFrame:
    """Add RANK() over ``by`` as a long, with ties and gaps as ``rank_column`` has them.

    A value's rank is one more than the rows with better values, which are summed from
    one count per distinct value. So the window holds as many rows as a group has
    values, not as it has rows, and the ranks come back by a join on group and value.
    A NULL measure ranks last; NULL group keys form a group of their own.
    """
    keys = [*by, measure]
    counts = df.groupBy(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_n"))
    better = (Window.partitionBy(*[f"_k{i}" for i in range(len(by))]).orderBy(_order(f"_k{len(by)}", descending))
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.withColumn(name, F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).drop("_n")
    same = [df[c].eqNullSafe(ranks[f"_k{i}"]) for i, c in enumerate(keys)]
    return df.join(ranks, same).select(*[df[c] for c in df.columns], name)


def top_k_ranked(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str],
                 rank_name: str) -> DataFrame:
    """Cut to k rows first (ties broken by ``tiebreak``), then rank the kept
    rows by ``measure``. The window runs over at most k rows."""
    kept = top_k(df, measure, k, tiebreak)
    return kept.withColumn(rank_name, rank_column(measure, (), True, rank_name))


def top_per_group(df: DataFrame, by: Sequence[str], measure: str,
                  ties: str = "one", tiebreak: Sequence[str] = (),
                  descending: bool = True, nulls_first: bool = False) -> DataFrame:
    """Best rows of each group by ``measure``.

    ``ties='one'`` keeps exactly one row per group (the smallest ``tiebreak``
    values, then the smallest remaining columns); ``ties='all'`` keeps every
    row tied for first. With ``nulls_first`` a NULL measure ranks before any
    value, as in a descending SQL sort; otherwise NULLs come last. Group keys
    may be NULL and then form their own group.

    Planned without a ranking window, so no group is ever sorted in one
    task: the best measure per group is a grouped aggregate (merged map-side)
    joined back on the group key and the measure, and ``ties='one'`` reduces
    the tied rows with a second grouped minimum over (tiebreak, row).
    """
    if ties not in ("one", "all"):
        raise ValueError("ties must be 'one' or 'all'")
    m = F.col(measure)
    best = F.max(m) if descending else F.min(m)
    if nulls_first:
        best = F.when(F.count(m) < F.count(F.lit(1)), F.lit(None)).otherwise(best)
    keys = [f"_by{i}" for i in range(len(by))]
    bests = df.groupBy(*[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(best.alias("_best"))
    match = None
    for c, k in zip(by, keys):
        t = df[c].eqNullSafe(bests[k])
        match = t if match is None else (match & t)
    on_best = df[measure].eqNullSafe(bests["_best"])
    match = on_best if match is None else (match & on_best)
    tied = df.join(bests, match).select(*[df[c] for c in df.columns])
    if ties == "all":
        return tied
    rest = [c for c in df.columns if c not in by]
    order = [c for c in tiebreak if c not in by]
    ranked = F.struct(*[F.col(c).alias(f"_t{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in rest])
    first = tied.groupBy(*by).agg(F.min(ranked).alias("_first"))
    return first.select(*[F.col(c) for c in by],
                        *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*df.columns)


def rows_matching_group_max(df: DataFrame, by: Sequence[str], measure: str,
                            candidates: Column | None = None) -> DataFrame:
    """Rows whose ``measure`` equals the group maximum of the ``candidates``
    rows (all rows by default). Planned as one aggregate joined back on the
    group key; a rank window would also work but must sort each group."""
    cand = df if candidates is None else df.where(candidates)
    best = cand.groupBy(*by).agg(F.max(measure).alias("_best"))
    return (df.join(best, list(by), "inner")
              .where(F.col(measure) == F.col("_best")).drop("_best"))
