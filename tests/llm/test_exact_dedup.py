"""Exact copies against a plain dictionary of texts."""

import hashlib
from collections import defaultdict

import pytest

from bizlytics.llm.exact_dedup import drop_copies, find_copies, track_arrivals
from bizlytics.llm.text import UPPER

LOWER = str.maketrans(UPPER, UPPER.lower())


def plain(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[(row.text or "").translate(LOWER)].append(row.doc_id)
    key = lambda i: (i is not None, i or 0)
    return sorted((repr(i), repr(max(ids, key=key)), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


@pytest.fixture
def stored(spark, odd_documents, tmp_path):
    # Made-up copies that differ in case, and in letters outside A-Z.
    more = [(9, "NO ID HERE", "en", "x", 10), (11, "Äb", "de", "x", 2), (12, "äb", "de", "x", 2),
            (13, "ÄB", "de", "x", 2)]
    path = str(tmp_path / "documents")
    odd_documents.union(spark.createDataFrame(more, odd_documents.schema)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("digest_chars", [64, 1])
def test_groups(stored, digest_chars):
    found = find_copies(stored, digest_chars=digest_chars).collect()
    assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.text_sha256)
                  for r in found) == plain(stored.collect())
    assert sum(r.kept for r in found) == len({r.text_sha256 for r in found})
    assert all(r.keep_id == r.doc_id for r in found if r.kept)


def test_table(documents):
    found = find_copies(documents).collect()
    assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.text_sha256)
                  for r in found) == plain(documents.collect())
    left = drop_copies(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in found if r.kept}


def test_empty_table(spark, no_documents, tmp_path):
    no_documents.write.parquet(str(tmp_path / "none"))
    assert find_copies(spark.read.parquet(str(tmp_path / "none"))).collect() == []


def test_state_goes_on_with_new_arrivals(spark, stored, tmp_path):
    home = str(tmp_path / "home")
    find_copies(stored, home=home)
    find_copies(stored.where("doc_id = 9"), home=home)
    counts = {r.last.id: r.copies for r in track_arrivals(spark, home).collect()}
    assert counts[9] == 3 and counts[1] == 1
