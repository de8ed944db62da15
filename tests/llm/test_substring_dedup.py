"""Removed passages against a dictionary of all windows."""

import pytest

from bizlytics.llm.substring_dedup import remove_repeats


def plain(rows, length=13):
    rank = lambda r: 2**63 if r.doc_id is None else r.doc_id
    words, first = [(r.text or "").encode().split() for r in rows], {}
    for row, w in zip(rows, words):
        for i in range(len(w) - length + 1):
            key = tuple(w[i:i + length])
            first[key] = min(first.get(key, rank(row)), rank(row))
    out = []
    for row, w in zip(rows, words):
        gone = {j for i in range(len(w) - length + 1) if first[tuple(w[i:i + length])] < rank(row)
                for j in range(i, i + length)}
        left = b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        out.append(repr((row.doc_id, len(w), len(gone), left)))
    return sorted(out)


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_equals_all_windows(table, request, spark):
    table = request.getfixturevalue(table)
    if table.count() == 10:  # made-up passages that overlap, also within one text
        passage = " ".join(f"p{i}" for i in range(30))
        more = [(50, f"x {passage} y {passage}", "en", "s", 0), (40, f"{passage} z", "en", "s", 0),
                (None, f"q {passage[:70]} end", "en", "s", 0), (60, passage[3:39], "en", "s", 0)]
        table = table.union(spark.createDataFrame(more, table.schema))
    assert sorted(repr(tuple(r)) for r in remove_repeats(table).collect()) == plain(table.collect())
