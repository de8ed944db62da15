"""Near copies against a comparison of all pairs."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from bizlytics.llm import near_dedup
from bizlytics.llm.components import connected_components
from bizlytics.llm.near_dedup import drop_near_copies, find_near_copies, index_keys
from bizlytics.session import work_path


def plain(rows, words=4):
    sets = []
    for row in rows:
        w = (row.text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            parent[top(i)] = top(j)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(top(i), []).append(row.doc_id)
    least = {g: min((x for x in ids if x is not None), default=None) for g, ids in groups.items()}
    return sorted(repr((r.doc_id, len(sets[i]), least[top(i)], r.doc_id == least[top(i)]))
                  for i, r in enumerate(rows))


def found(table):
    return sorted(repr(tuple(r)) for r in find_near_copies(table, words=4).collect())


def test_table(documents):
    assert found(documents) == plain(documents.collect())


def test_odd_rows_and_chains(spark, odd_documents, no_documents):
    # Made-up texts: a chain in which only neighbours are similar, and a large group.
    rng, rows = random.Random(3), []
    words = [f"w{i}" for i in range(400)]
    for i in range(12):
        rows.append((100 + i, " ".join(words[i * 8:i * 8 + 120]), "en", "s", 0))
    for i in range(60):
        text = list(words[200:330])
        text[rng.randrange(130)] = f"Other{i}"
        rows.append((300 - i, " ".join(text), "en", "s", 0))
    rows += [(20, "One two", "en", "s", 0), (21, "one  TWO", "en", "s", 0), (22, "one", "en", "s", 0)]
    table = odd_documents.union(spark.createDataFrame(rows, odd_documents.schema))
    assert found(table) == plain(table.collect())
    assert found(no_documents) == []
    left = [r.doc_id for r in drop_near_copies(table, words=4).collect()]
    assert 100 in left and 101 not in left and 241 in left and 20 in left and 21 not in left


def test_drops_rows_not_ids(spark):
    """Made-up texts: near copies whose ids are null or belong to other texts too."""
    text = [f"w{i}" for i in range(100)]
    copy = lambda i: " ".join([*text[:i], "other", *text[i + 1:]])
    rows = [(1, " ".join(text)), (2, copy(0)), (2, "a clean text of its own"), (None, copy(99)),
            (None, "one more clean text"), (1, copy(50))]
    sketches = lambda: {*Path(work_path(spark, "shingle-sketches")).glob("*")}
    before = sketches()
    left = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sketches() == before  # working tables are removed
    assert sorted(map(tuple, left), key=str) == sorted([rows[0], rows[2], rows[4]], key=str)


def test_keys_are_shared_up_to_one_error_per_chunk():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**63, (1, 60), np.uint64)
    other = one.copy()
    for chunk in range(12):  # 23 errors: one chunk has one, all others two
        for place in range(1 if chunk == 5 else 2):
            other[0, chunk * 5 + place] = rng.integers(0, 2**63, dtype=np.uint64)
    assert np.intersect1d(index_keys(one), index_keys(other)).size == 1
    other[0, 5 * 5 + 3] += np.uint64(1 << 16)
    assert np.intersect1d(index_keys(one), index_keys(other)).size == 0


@pytest.mark.parametrize("edges, want", [
    ([(i, i + 1) for i in range(40)], {i: 0 for i in range(41)}),
    ([(5, 9), (9, 5), (7, 7), (8, 9), (1, 2)], {5: 5, 8: 5, 9: 5, 1: 1, 2: 1}),
    ([], {})])
def test_components(spark, edges, want):
    table = spark.createDataFrame(edges, "a long, b long")
    assert {r.node: r.component for r in connected_components(table).collect()} == want


def test_pairs_meet_once(spark):
    """Of the keys that two signatures share, just one counts as the first."""
    rng = np.random.default_rng(5)
    places = rng.integers(0, 4096, (40, near_dedup.PLACES)).astype(np.uint64)
    other = np.where(rng.random(places.shape) < np.linspace(0, 0.9, 40)[:, None], places ^ np.uint64(9), places)
    shared = near_dedup.index_keys(places) == near_dedup.index_keys(other)
    packed = lambda p: [[sum(int(x) << 12 * i for i, x in enumerate(c)) for c in row.reshape(-1, 5)] for row in p]
    rows = [(pair, place, a, b) for pair, (a, b) in enumerate(zip(packed(places), packed(other)))
            for place in np.flatnonzero(shared[pair]).tolist()]
    found = (spark.createDataFrame(rows, "pair int, place int, a array<long>, b array<long>")
             .where(near_dedup.first_shared("place", "a", "b")).select("pair", "place").collect())
    assert 5 < len(found) < 40
    assert sorted(map(tuple, found)) == [(i, int(np.argmax(s))) for i, s in enumerate(shared) if s.any()]
