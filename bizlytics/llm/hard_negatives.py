"""Mine hard negatives: rows of another label that score nearly as high as a positive.

A row's score with an anchor is their inner product. For this search every vector is
stored with summaries of its segments: each segment's mean and the deviation from it.
Within a segment the product of the means, times its length, plus or minus the product
of the deviations bounds what it adds to a score. Wide segments rule out most rows
at little cost where vectors differ in level, narrower ones refine the bounds for the
rest, and only what could still be a result is scored exactly.

Anchors are taken in blocks of fixed size, each compared with all rows in one pass. A
task keeps only the best few rows per anchor, however many it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlytics.llm.text import stored
from bizlytics.session import work_path

LEVELS = (4, 16)  # segments of a vector, from wide to narrow
ANCHORS = 4096  # of a block; their vectors go to all tasks
ROWS = 512  # compared with a block at a time
LARGEST = 2.0**20  # of a component as a whole number, so that scores are exact
LOWEST = -2.0**53  # score that there can be
NONE = -np.inf  # score of what can't be a result
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def whole_vectors(rows: DataFrame, is_anchor: Column, id_col: str, label_col: str, vector_col: str,
                  scale: float) -> DataFrame:
    """``id``, ``label``, whether it is an anchor, and the ``vector`` as whole numbers
    of every row that takes part."""
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return (rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), scaled.alias("vector")))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of one width, which is a multiple of that of all segments."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def summarise(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Means, times the root of the segment's length, and deviations of all segments."""
    parts = vectors.reshape(len(vectors), segments, -1)
    means = parts.mean(axis=2)
    return means * np.sqrt(parts.shape[2]), np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))


def summarised(rows: DataFrame, width: int) -> DataFrame:
    """Rows with the summaries of their segments, level after level."""
    def run(batches):
        for batch in batches:
            vectors = as_matrix(batch.column("vector"), width)
            summary = np.hstack([part for n in LEVELS for part in summarise(vectors, n)])
            lists = lambda m, kind: pa.FixedSizeListArray.from_arrays(pa.array(m.ravel(), kind), m.shape[1]).cast(
                pa.list_(kind))
            yield pa.record_batch({**{c: batch.column(c) for c in ("id", "label", "is_anchor")},
                                   "vector": lists(vectors.astype(np.int32), pa.int32()),
                                   "summary": lists(summary, pa.float64())})

    kind = rows.schema["label"].dataType.simpleString()
    return rows.mapInArrow(run, f"id long, label {kind}, is_anchor boolean, vector array<int>, summary array<double>")


def bounds(anchors: np.ndarray, rows: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest possible score of each anchor with each row."""
    start, n = 2 * sum(LEVELS[:level]), LEVELS[level]
    means, spread = (anchors[:, i:i + n] @ rows[:, i:i + n].T for i in (start, start + n))
    slack = 1e-6 * (1 + np.abs(means) + spread)  # more than rounding can take away
    return means - spread - slack, means + spread + slack


class Best:
    """The best ``k`` rows found so far for each query: highest score, then smallest id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, NONE)
        self.query, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate([old, new.astype(np.int64)]) for old, new in
                             [(self.query, query), (self.score, score), (self.id, ids)])
        order = np.lexsort([ids, -score, query])
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.k - 1]] = score[place == self.k - 1]
        keep = place < self.k
        self.query, self.score, self.id = query[keep], score[keep], ids[keep]


def matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def search(batches: Iterator[pa.RecordBatch], block: dict, same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """Best rows for the queries of a block. A query is an anchor with the ``low``est and
    ``high``est score that its results may have; they all share its label, or none does."""
    low, high = block["low"], block["high"]
    queries = low.shape[1]
    best = Best(low.size, k)
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            ids, summary = part.column("id").to_numpy(), matrix(part.column("summary"))
            # A label's number in the block, or -1 for one that no anchor has.
            labels = np.array([block["labels"].get(v, -1) for v in part.column("label").to_pylist()])
            possible = ((block["label"][:, None] == labels) == same) & (block["id"][:, None] != ids)
            least = np.maximum(low, best.least.reshape(-1, queries))
            for level in range(len(LEVELS) + 1):
                a, r = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
                if level < len(LEVELS):
                    lowest, highest = bounds(block["summary"][a], summary[r], level)
                    possible[np.ix_(a, r)] &= ((highest >= least[a].min(axis=1)[:, None])
                                               & (lowest <= high[a].max(axis=1)[:, None]))
            if not len(a):
                continue
            scores = block["vector"][a] @ matrix(part.column("vector"))[r].T
            scores[~possible[np.ix_(a, r)]] = NONE
            for q in range(queries):
                fits = np.where(scores <= high[a, q, None], scores, NONE)
                floor = np.maximum(least[a, q], LOWEST)
                first = np.flatnonzero(np.isinf(best.least[a * queries + q]))
                if len(first) and len(r) > k:  # only the best k of these rows can matter
                    floor[first] = np.maximum(floor[first], np.partition(fits[first], -k, axis=1)[:, -k])
                i, j = np.nonzero(fits >= floor[:, None])
                best.add(a[i] * queries + q, fits[i, j], ids[r[j]])
    anchor, query = np.divmod(best.query, queries)
    yield pa.record_batch({"anchor_id": block["id"][anchor], "query": query, "id": best.id, "score": best.score})


def best_rows(table: DataFrame, block: dict, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows of the table for each query, with their ``rank`` from 1."""
    shared = table.sparkSession.sparkContext.broadcast(block)
    found = (table.select("id", "label", "vector", "summary")
             .mapInArrow(lambda batches: search(batches, shared.value, same, k),
                         "anchor_id long, query long, id long, score long"))
    order = Window.partitionBy("anchor_id", "query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: float = 256.0,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Vectors are compared as whole numbers, each component times ``scale``, rounded down.
    An anchor's positives are the ``positives`` other rows of its label that score
    highest. For each of them the result has the best ``negatives`` rows of other labels
    whose score is ``least_percent`` to ``most_percent`` of the positive's; there may be
    fewer. Ties go to the smaller id.

    Ids are whole numbers. Rows with a null id or label take no part, nor do those whose
    vector is null or has a component that is null, not finite or 2**24 or more once
    scaled. Shorter vectors count as filled up with zeros. Rows that share an anchor's id
    are never its results; of anchors that share one, one is used. Other repeated rows
    each count. Other columns are ignored.
    """
    spark = rows.sparkSession
    whole = whole_vectors(rows, is_anchor, id_col, label_col, vector_col, scale)
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 1
    table = stored(summarised(whole, -(-longest // LEVELS[-1]) * LEVELS[-1]), "segment-summaries")
    anchors = table.where("is_anchor")
    blocks, path = -(-anchors.count() // ANCHORS), work_path(spark, "hard-negatives", uuid.uuid4().hex)
    spark.createDataFrame([], RESULT).write.parquet(path)
    for number in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).dropDuplicates(["id"]).toArrow()
        if not own.num_rows:
            continue
        own = own.combine_chunks().sort_by("id").to_batches()[0]
        labels = {label: i for i, label in enumerate(own.column("label").unique().to_pylist())}
        block = {"id": own.column("id").to_numpy(), "labels": labels,
                 "label": np.array([labels[v] for v in own.column("label").to_pylist()]),
                 "vector": matrix(own.column("vector")), "summary": matrix(own.column("summary")),
                 "low": np.full((own.num_rows, 1), LOWEST), "high": np.full((own.num_rows, 1), np.inf)}
        # At most ``positives`` rows for each anchor of the block.
        near = best_rows(table, block, True, positives).toArrow()
        if not near.num_rows:
            continue
        at = np.searchsorted(block["id"], near["anchor_id"].to_numpy()), near["rank"].to_numpy() - 1
        score = near["score"].to_numpy()
        # An anchor with fewer positives has queries left over, which nothing fits.
        block["low"], block["high"] = (np.full((own.num_rows, positives), x) for x in (np.inf, NONE))
        block["low"][at] = -(-least_percent * score // 100)
        block["high"][at] = most_percent * score // 100
        near = spark.createDataFrame(near).select(
            "anchor_id", (F.col("rank") - 1).cast("long").alias("query"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"))
        (best_rows(table, block, False, negatives).join(F.broadcast(near), ["anchor_id", "query"])
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema(RESULT).parquet(path)
