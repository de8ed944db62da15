"""Items that occur together: pair counts and lift over groups such as orders.

Each group is first reduced to its set of distinct items, map-side as far as possible,
so repeated rows cost nothing further on. Pairs are then made from the sorted sets. A
set of m items has m * (m - 1) / 2 pairs, so the few large ones are taken apart
and dealt over all tasks before their pairs are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlytics.sources.sinks import materialise

LARGE_SET = 500  # items; such a set has some 125,000 pairs


def item_sets(df: DataFrame, group: str, item: str) -> DataFrame:
    """(group, items): the sorted distinct items of every group that has any."""
    held = df.where(F.col(item).isNotNull())
    return held.groupBy(group).agg(F.array_sort(F.collect_set(item)).alias("items"))


def set_pairs(sets: DataFrame, large: int = LARGE_SET) -> DataFrame:
    """(a, b) with a < b for every pair of items of every set in ``item_sets``."""
    size = F.size("items")
    group = sets.columns[0]
    # A large set becomes one row for every ``large`` items: these and all behind them.
    # With a stated number of tasks Spark doesn't merge them for being short of bytes.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = F.explode(F.sequence(F.lit(1), size, F.lit(large)))
    parts = (sets.where(size > large).select(group, "items", starts.alias("start"))
             .select(group, "start", F.slice("items", F.col("start"), size).alias("items"))
             .repartition(tasks, group, "start"))
    rows = sets.where(size <= large).select("items").union(parts.select("items"))
    firsts = rows.select("items", F.posexplode(F.slice("items", 1, large)).alias("place", "a"))
    later = F.slice("items", F.col("place") + 2, size)
    return firsts.select("a", F.explode(later).alias("b"))


def pair_lift(df: DataFrame, group: str, item: str, large: int = LARGE_SET) -> DataFrame:
    """(a, b, both, with_a, with_b, lift) for every pair of items found together.

    ``both``, ``with_a`` and ``with_b`` count groups. ``lift`` is how much more often the
    items come together than if they were independent: both * n / (with_a * with_b),
    where n is the number of groups with any item.
    """
    sets = materialise(item_sets(df, group, item))
    n = sets.count()
    single = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("groups"))
    both = set_pairs(sets, large).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    for side in ("a", "b"):
        both = both.join(single.withColumnsRenamed({"item": side, "groups": f"with_{side}"}), side)
    lift = F.col("both").cast("double") * F.lit(n) / (F.col("with_a").cast("double") * F.col("with_b"))
    return both.select("a", "b", "both", "with_a", "with_b", lift.alias("lift"))
