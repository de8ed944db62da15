"""Line deduplication against a plain version, its filters and removed documents."""

from collections import defaultdict

import numpy as np
import pytest

from bizlytics.llm import line_dedup
from bizlytics.llm.line_dedup import (add_documents, contains, drop_repeated_lines, insert, remove,
                                      remove_documents)


def plain(rows):
    """Remaining text of each (id, text), one row at a time."""
    key = lambda line: line.encode().lower().strip().decode()
    holders = defaultdict(list)
    for i, text in rows:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(float("inf") if i is None else i)
    result = []
    for i, text in rows:
        own = float("inf") if i is None else i
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == own]
        result.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=repr)


def found(documents, home):
    return sorted((tuple(r) for r in drop_repeated_lines(documents, home).collect()), key=repr)


def pairs(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def test_filter_keeps_and_forgets_lines():
    rng = np.random.default_rng(3)
    lines = rng.integers(-2**63, 2**63 - 1, (100_000, 2))
    table = np.zeros((line_dedup.BUCKETS, line_dedup.SLOTS), np.uint16)
    assert insert(table, *lines.T)
    assert contains(table, *lines.T).all()
    others = rng.integers(-2**63, 2**63 - 1, (100_000, 2))
    assert contains(table, *others.T).mean() < 1e-3
    remove(table, *lines[:60_000].T)
    assert contains(table, *lines[60_000:].T).all()
    assert contains(table, *lines[:60_000].T).mean() < 1e-3
    remove(table, *lines[60_000:].T)
    assert not table.any()
    assert not insert(table, *rng.integers(-2**63, 2**63 - 1, (140_000, 2)).T)


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_FILTERS": 0, "BROADCAST_LINES": 0, "BROADCAST_PLACES": 0}])
def test_equals_plain_version(documents, tmp_path, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(line_dedup, name, value)
    home = str(tmp_path / "index")
    add_documents(documents, home)
    result = found(documents, home)
    assert result == plain(pairs(documents))
    assert sum(r[2] for r in result) > 100


def test_odd_documents(spark, odd_documents, no_documents, tmp_path):
    # Made-up lines that differ in case, outer blanks, length and place.
    lines = [(20, "Hello  there\r\nshort\nééééééééé\nHELLO  THERE "),
             (21, "\thello  there\nshort\nééééééééé\nhello there"), (22, "hello  there")]
    odd = odd_documents.select("doc_id", "text").union(spark.createDataFrame(lines, "doc_id long, text string"))
    add_documents(odd, str(tmp_path / "odd"))
    assert found(odd, str(tmp_path / "odd")) == plain(pairs(odd))
    add_documents(no_documents, str(tmp_path / "none"))
    assert found(no_documents, str(tmp_path / "none")) == []
    assert found(odd, str(tmp_path / "none")) == sorted(
        ((i, (t or "").count("\n") + 1, 0, t or "") for i, t in pairs(odd)), key=repr)


@pytest.mark.parametrize("shard_lines", [80_000, 20])
def test_removed_documents_give_lines_back(documents, tmp_path, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    home, some = str(tmp_path / "index"), documents.where("doc_id < 300")
    first, second = some.where("doc_id % 3 = 0"), some.where("doc_id % 3 > 0")
    add_documents(first, home)
    add_documents(second, home)
    assert found(some, home) == plain(pairs(some))
    remove_documents(first, home)
    assert found(second, home) == plain(pairs(second))
    add_documents(first, home)
    assert found(some, home) == plain(pairs(some))


def test_text_ids(spark, tmp_path):
    documents = spark.createDataFrame([("b", "one long line"), ("a", "One long line"), ("c", "x\none long line")],
                                      "name string, body string")
    add_documents(documents, str(tmp_path), "name", "body")
    left = drop_repeated_lines(documents, str(tmp_path), "name", "body")
    assert {r["name"]: r.body for r in left.collect()} == {"a": "One long line", "b": "", "c": "x"}
