"""The model against explicit sums over state sequences, and on unseen texts."""

from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlytics.llm import hidden_markov as hm


def small_model():
    rng = np.random.default_rng(1)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    return hm.Model(norm(rng.random(hm.STATES), 0), norm(rng.random((hm.STATES, hm.STATES)), 1),
                    norm(rng.random((5, hm.STATES)), 0), {})


def test_likelihood_and_counts_equal_sums_over_all_paths():
    model, text = small_model(), np.array([3, 1, 4, 0], np.int32)
    total, counts = 0.0, np.zeros((5 + hm.STATES + 1, hm.STATES))
    for path in product(range(hm.STATES), repeat=4):
        p = model.start[path[0]] * np.prod([model.emit[x, s] for x, s in zip(text, path)])
        p *= np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        total += p
        counts[-1, path[0]] += p
        for x, s in zip(text, path):
            counts[x, s] += p
        for a, b in zip(path, path[1:]):
            counts[5 + a, b] += p
    assert model.log10_likelihood([text[:1], text, text[:2]])[1] == pytest.approx(log10(total))
    found, likelihood = model.expected_counts([text])
    assert np.allclose(found, counts / total) and likelihood == pytest.approx(np.log(total))


def test_counts_of_texts_add_up_whatever_their_lengths():
    """Each text starts once, however long it is, and none moves on into the next."""
    model, rng = small_model(), np.random.default_rng(2)
    texts = [rng.integers(0, 5, n).astype(np.int32) for n in (1, 700, 3, 129)]
    together, likelihood = model.expected_counts(texts)
    apart = [model.expected_counts([t]) for t in texts]
    assert np.allclose(together, sum(c for c, _ in apart)) and likelihood == pytest.approx(sum(x for _, x in apart))
    assert together[-1].sum() == pytest.approx(4) and together[5:-1].sum() == pytest.approx(699 + 2 + 128)


def test_late_texts_shape_the_states(spark):
    """Made-up words: two that never meet, in texts after thousands of others."""
    texts = ["a b"] * 2000 + ["c c c c c c", "d d d d d d"] * 1000
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    tried = spark.createDataFrame([(0, "c c c c c c"), (1, "c d c d c d")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in hm.score_texts(tried, table).collect()}
    assert scores[0] > scores[1] + 6


def test_scores_of_unseen_texts(documents):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    training = documents.where(~held_out)
    rows = {r.doc_id: r for r in hm.score_texts(documents, training).collect()}
    seen = Counter()
    for r in training.collect():
        seen.update([*(r.text or "").encode().lower().split(), None])
    n, v = seen.total(), len(seen)
    tested = documents.where(held_out).collect()
    for r in tested:
        words = [*(r.text or "").encode().lower().split(), None]
        got = rows[r.doc_id]
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert got.base_score == pytest.approx(sum(log10((seen[w] + .1) / (n + .1 * (v + 1))) for w in words))
    assert sum(rows[r.doc_id].score for r in tested) > 0.97 * sum(rows[r.doc_id].base_score for r in tested)


def test_odd_texts(odd_documents, no_documents):
    rows = hm.score_texts(odd_documents, odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.score < 0 for r in rows)
    untrained = hm.score_texts(odd_documents, no_documents).collect()
    assert len(untrained) == odd_documents.count()
    assert all((r.n_known, r.train_tokens, r.base_score) == (0, 0, 0) for r in untrained)
    assert hm.score_texts(no_documents, odd_documents).collect() == []
