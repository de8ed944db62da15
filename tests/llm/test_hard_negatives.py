"""Hard negatives against all scores, with ties, odd vectors and small blocks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlytics.llm import hard_negatives
from bizlytics.llm.hard_negatives import LEVELS, bounds, mine_negatives, summarise

VECTORS = "vec_id long, label int, embedding array<float>"


def plain(rows, every=50):
    """Result of ``mine_negatives`` from the scores of all rows with each anchor."""
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    width = max((len(v) for _, _, v in rows), default=0)
    vectors = np.array([v + [0] * (width - len(v)) for _, _, v in rows], np.int64)
    result = []
    for i in sorted({i for i, _, _ in rows if i % every == 0}):
        at = next(n for n, r in enumerate(rows) if r[0] == i)
        scores = (vectors @ vectors[at]).tolist()
        others = sorted((-s, j, label) for s, (j, label, _) in zip(scores, rows) if j != i)
        for s, j, _ in [x for x in others if x[2] == rows[at][1]][:5]:
            fits = [x for x in others if x[2] != rows[at][1] and 50 * -s <= 100 * -x[0] <= 95 * -s]
            result += [(i, j, rank, x[1], -s, -x[0]) for rank, x in enumerate(fits[:3], 1)]
    return sorted(result)


def found(rows, every=50):
    return sorted(map(tuple, mine_negatives(rows, F.col("vec_id") % every == 0).collect()))


def test_bounds_hold_and_tighten():
    vectors = np.random.default_rng(5).integers(-256, 256, (200, 64)).astype(float) + np.arange(0, 400, 2)[:, None]
    summary = np.hstack([part for n in LEVELS for part in summarise(vectors, n)])
    exact, widths = vectors @ vectors.T, []
    for level in range(len(LEVELS)):
        low, high = bounds(summary, summary, level)
        assert (low <= exact).all() and (exact <= high).all()
        widths.append((high - low).mean())
    assert widths[1] < widths[0]


@pytest.mark.parametrize("anchors,rows", [(4096, 512), (7, 3)])
def test_equals_all_scores(spark, sf_small, monkeypatch, anchors, rows):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    vectors = spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "label", "embedding")
    result = found(vectors)
    assert result == plain([tuple(r) for r in vectors.collect()])
    assert len(result) > 50


def test_odd_vectors(spark):
    # Made-up vectors: few values, so that scores tie, beside nulls, numbers that are
    # not finite, lengths that differ and a repeated row.
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), rng.integers(-1, 2, 5).astype(float).tolist()) for i in range(200)]
    rows += [(200, None, [1.0] * 5), (None, 1, [1.0] * 5), (201, 1, None), (202, 1, [1.0, None]), rows[33],
             (210, 1, [1.0, float("nan")]), (220, 1, [float("inf")] * 5), (230, 1, []), (240, 2, [1.0] * 3),
             (250, 7, [1.0] * 5)]
    result = found(spark.createDataFrame(rows, VECTORS).repartition(3), 10)
    assert result == plain(rows, 10) and len(result) > 100
    assert found(spark.createDataFrame([], VECTORS)) == []
    assert found(spark.createDataFrame([(0, 1, [1.0]), (1, 2, [1.0])], VECTORS)) == []
