"""Mixing: targets, limits, repeatability and the drawn rows themselves."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from bizlytics.llm.mixing import draw_mix, plan_mix, source_targets, split_quotas


def test_targets_stop_at_twice_the_size():
    assert source_targets([100, 100, 100], [5, 2, 1], 450) == [200, 500 / 3, 250 / 3]
    assert source_targets([10, 0, 1000], [5, 2, 1], 1515) == [20, 0, 1495]
    assert source_targets([], [], 0) == []


def test_quotas_share_out_every_block():
    counts = np.array([1000, 10, 0, 333])
    quotas = split_quotas(counts, 7, np.random.default_rng(1))
    assert quotas.shape == (7, 4) and (quotas.sum(axis=0) == counts).all()
    assert quotas.sum(axis=1).max() - quotas.sum(axis=1).min() <= 3


@pytest.mark.parametrize("block_words", [50_000, 500])
def test_sources_reach_their_targets(documents, block_words):
    plan = plan_mix(documents, shard_words=20_000, block_words=block_words).collect()
    assert len(plan) == documents.count()
    texts = {r.doc_id: len((r.text or "").encode().split()) for r in documents.collect()}
    taken, most, target = Counter(), Counter(), {}
    for r in plan:
        assert r["size"] == texts[r.doc_id] and 0 <= r.times <= 2 and len(r.shards) == r.times
        taken[r.source] += r["size"] * r.times
        most[r.source] = max(most[r.source], r["size"])
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(texts.values()))
    for source, words in target.items():
        assert abs(taken[source] - words) <= most[source] / 2 + 1
    again = plan_mix(documents, shard_words=20_000, block_words=block_words).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    shards = Counter(s for r in plan for s in r.shards)
    assert len(shards) > 10 and min(shards) == 0


def test_drawn_rows_are_the_planned_ones(odd_documents, no_documents):
    plan = plan_mix(odd_documents).collect()
    want = Counter()
    for r in plan:
        want[r.doc_id] += r.times
    mixed = draw_mix(odd_documents)
    assert mixed.columns == odd_documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +want
    assert plan_mix(no_documents).collect() == [] == draw_mix(no_documents).collect()
