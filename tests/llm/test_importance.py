"""Drawing by likeness to target texts, against a version that hashes every feature."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from bizlytics.llm import importance
from bizlytics.llm.importance import rank_by_likeness

COLUMNS = ["n_words", "n_features", "weight", "score", "rank"]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(rows, targets):
    """What ``rank_by_likeness`` returns, sorted by id and text."""
    found = [(i, *features(text)) for i, text in rows]
    totals = Counter(b for _, _, buckets in found for b in buckets)
    target = Counter(b for text in targets for b in features(text)[1])
    s, t = totals.total() + 10_000, target.total() + 10_000
    result = []
    for i, words, buckets in found:
        gains = [math.floor(1000 * math.log((target[b] + 1) * s / ((totals[b] + 1) * t))) for b in buckets]
        weight = sum(gains) // max(1, len(gains))
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        result.append([i, len(words), len(buckets), weight, score, None])
    able = sorted((r for r in result if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * 25 // 100], 1):
        row[5] = rank
    return sorted(map(tuple, result), key=repr)


def found(documents, targets):
    return sorted(map(tuple, rank_by_likeness(documents, targets).collect()), key=repr)


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_version(spark, sf_small, documents, monkeypatch, small):
    if small:  # almost all features are in the tail, and texts come in many pieces
        for name, value in [("HEAD_WORDS", 5), ("HEAD_PAIRS", 5), ("PIECE", 50)]:
            monkeypatch.setattr(importance, name, value)
    targets = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    expected = plain([(r.doc_id, r.text) for r in documents.collect()], [r.text for r in targets.collect()])
    result = found(documents, targets)
    assert result == expected
    assert sum(r[5] is not None for r in result) > 100


def test_odd_documents(spark, odd_documents, no_documents):
    texts = lambda df: [(r.doc_id, r.text) for r in df.collect()]
    for targets in (odd_documents, no_documents):
        assert found(odd_documents, targets) == plain(texts(odd_documents), [t for _, t in texts(targets)])
    assert rank_by_likeness(no_documents, odd_documents).collect() == []


def test_draws_texts_like_the_targets(spark):
    # Made-up texts: every tenth document speaks of the same things as the targets.
    like, unlike = "the proof of the theorem follows from this lemma " * 4, "cheap shoes and bags for sale today " * 4
    documents = spark.createDataFrame([(i, unlike if i % 10 else like) for i in range(1000)], "doc_id long, text string")
    drawn = rank_by_likeness(documents, spark.createDataFrame([(like,)], "text string"), percent=10).where("rank > 0")
    assert drawn.count() == 100 and drawn.where("doc_id % 10 = 0").count() > 50  # 10 by chance
