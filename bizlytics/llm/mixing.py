"""Mix the sources of a corpus to target weights.

Every source is cut into blocks of documents in a seeded random order. A source
below its target is taken whole once or twice, plus as many further blocks as
reach the target. A splitting tree then deals the drawn blocks to output shards:
at each node the multivariate hypergeometric distribution says how many blocks
of each source go left, so quotas are exact and no block is drawn twice in a
pass. Within a shard, documents are shuffled by a seeded hash. The same input
and seed give the same mix.

Only one row per source and per (source, shard) passes through the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.sources.sinks import materialise
from bizlytics.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)  # for sources in code point order, repeating, null last
SHARE = 1.5  # words of the mix per word of the corpus
MOST_REPEATS = 2  # a source or document is taken this many times at most
BROADCAST_BLOCKS = 200_000  # blocks (some 100 bytes each) sent to all tasks


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: list[int], weights: list[float], total: float,
                   most: float = MOST_REPEATS) -> list[float]:
    """Split ``total`` words by weight. A source stops at ``most`` times its
    size; what it leaves is shared by the others, by weight, in the same way."""
    targets = [0.0] * len(sizes)
    left, open_ = float(total), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``counts[source]`` blocks to shards: one row of counts per shard."""
    if shards == 1:
        return counts[None, :]
    left = shards // 2
    share = int(counts.sum()) * left // shards
    # The marginals method needs no array as long as the number of blocks.
    drawn = rng.multivariate_hypergeometric(counts, share, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(counts - drawn, shards - left, rng)])


def luck(seed: int, id_col: str, text_col: str) -> Column:
    """A random number that depends on nothing but the seed and the document."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def plan_blocks(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                shard_words: int = 4_000_000, block_words: int = 50_000, seed: int = 7,
                id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """The mix as a table of blocks, small beside the corpus.

    A document belongs to block ``pmod(luck, blocks)`` of its source. It is taken
    ``passes`` times, and once more if its luck is at most ``cut``; ``shards``
    holds the output shard of each time. Also source_size and target, in words.
    """
    spark = documents.sparkSession
    sized = materialise(documents.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        luck(seed, id_col, text_col).alias("luck")))
    totals = {r.source: r.size for r in
              sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(names))],
                             share * sum(sizes))
    passes = [min(int(t // s), MOST_REPEATS) if s else 0 for t, s in zip(targets, sizes)]
    sources = spark.createDataFrame(pa.table({
        "source": pa.array(names, pa.string()), "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()), "passes": pa.array(passes, pa.int32()),
        "rest": pa.array([t - p * s for t, p, s in zip(targets, passes, sizes)], pa.float64()),
        "blocks": pa.array([math.ceil(s / block_words) or 1 for s in sizes], pa.int64())}))
    placed = join_source(sized, sources).withColumn("block", F.pmod("luck", "blocks"))

    # Blocks of a source in random order: how many words does each still have to give?
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    blocks = (placed.groupBy("source", "block").agg(F.sum("size").alias("words"))
              .withColumn("place", F.row_number().over(order) - 1)
              .withColumn("before", F.sum("words").over(order) - F.col("words")))
    blocks = materialise(join_source(blocks, sources).withColumn("gap", F.col("rest") - F.col("before")))
    # The last block drawn may hold more: take its documents in order of luck up to there.
    inside = Window.partitionBy("source", "block").orderBy("luck")
    last = blocks.where("gap > 0 and gap < words").select("source", "block", "gap")
    cuts = (join_source(placed.select("source", "block", "size", "luck"), last, "block")
            .withColumn("middle", F.sum("size").over(inside) - F.col("size") / 2)
            .groupBy("source", "block")
            .agg(F.coalesce(F.max(F.when(F.col("middle") < F.col("gap"), F.col("luck"))),
                            F.lit(-2**63)).alias("cut")))

    counted = {r.source: r for r in blocks.groupBy("source").agg(
        F.count("*").alias("held"), F.count_if(F.col("gap") > 0).alias("drawn")).collect()}
    counts = np.array([p * counted[s].held + counted[s].drawn for s, p in zip(names, passes)], np.int64)
    shards = max(1, math.ceil(share * sum(sizes) / shard_words))
    quotas = split_quotas(counts, shards, np.random.default_rng(seed))
    bounds = spark.createDataFrame(pa.table({
        "source": pa.array(names, pa.string()),
        "held": pa.array([counted[s].held for s in names], pa.int64()),
        "bounds": pa.array(np.cumsum(quotas, axis=0).T.tolist(), pa.list_(pa.int64()))}))
    shard_of = lambda i: F.size(F.filter("bounds", lambda end: end <= F.col("place") + i * F.col("held")))
    whole = F.when(F.col("gap") >= F.col("words"), F.lit(2**63 - 1)).otherwise(F.lit(-2**63))
    return (join_source(join_source(blocks, bounds), cuts, "block", how="left")
            .select("source", "block", "blocks", "source_size", "target", "passes",
                    F.coalesce("cut", whole).alias("cut"),
                    F.array(*[shard_of(i) for i in range(MOST_REPEATS + 1)]).alias("shards")))


def join_source(left: DataFrame, right: DataFrame, *more: str, how: str = "inner") -> DataFrame:
    """Join on source, where null equals null, and on further columns."""
    other = right.withColumnsRenamed({c: f"other_{c}" for c in ("source", *more)})
    on = F.col("source").eqNullSafe(F.col("other_source"))
    for c in more:
        on = on & (F.col(c) == F.col(f"other_{c}"))
    return left.join(other, on, how).drop("other_source", *[f"other_{c}" for c in more])


def plan_mix(documents: DataFrame, seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text", **options) -> DataFrame:
    """How often the mix takes each document, and into which shards.

    Returns one row per document: id, source, size in words, source_size, target
    (words wanted from its source), times (0 to 2) and shards (one per time). A
    source's words differ from its target by half a document at most. A null
    source is a source of its own and comes last; a null text has size 0. Rows
    with the same id and text share their fate. Other columns are ignored.
    """
    blocks = materialise(plan_blocks(documents, seed=seed, id_col=id_col, source_col=source_col,
                                     text_col=text_col, **options))
    sizes = blocks.select("source", "blocks").distinct()
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                            word_count(F.col(text_col)).alias("size"),
                            luck(seed, id_col, text_col).alias("luck"))
    return (deal(rows, blocks, sizes)
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size",
                    "source_size", "target", "times", "shards"))


def deal(rows: DataFrame, blocks: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add to rows with ``source`` and ``luck`` what their block says. A short list of
    blocks goes to every task, so that texts are not shuffled for it."""
    if blocks.limit(BROADCAST_BLOCKS + 1).count() <= BROADCAST_BLOCKS:
        blocks, sizes = F.broadcast(blocks), F.broadcast(sizes)
    found = join_source(join_source(rows, sizes).withColumn("block", F.pmod("luck", "blocks")),
                        blocks.drop("blocks"), "block")
    times = F.col("passes") + (F.col("luck") <= F.col("cut")).cast("int")
    return found.withColumn("times", times).withColumn("shards", F.slice("shards", F.lit(1), F.col("times")))


def draw_mix(documents: DataFrame, seed: int = 7, id_col: str = "doc_id", source_col: str = "source",
             text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus: ``documents`` with each row as often as the plan takes
    it, one shard after the other and shuffled within each."""
    blocks = materialise(plan_blocks(documents, seed=seed, id_col=id_col, source_col=source_col,
                                     text_col=text_col, **options))
    sizes = blocks.select("source", "blocks").distinct()
    rows = documents.select(F.struct(*documents.columns).alias("document"),
                            F.col(source_col).alias("source"), luck(seed, id_col, text_col).alias("luck"))
    drawn = (deal(rows, blocks, sizes).where("times > 0")
             .select("document", "luck", F.posexplode("shards").alias("time", "shard")))
    return (drawn.repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "luck", "time"))
            .select("document.*"))


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document of a data folder."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("times")).alias("taken"), "source", "shards")
