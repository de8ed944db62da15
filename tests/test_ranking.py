"""Top-per-group tie rules against brute force in Python, with a hot group,
a NULL group key, NULL measures and ties."""

import itertools

import pytest

from bizlytics.operators.ranking import rank_column, top_per_group, with_rank_by_counts

ROWS = ([("hot", i % 5, f"t{i % 3}", i) for i in range(200)]
        + [(None, 3, "a", 1), (None, 3, "b", 2), (None, None, "c", 3),
           ("n", None, "x", 4), ("n", None, "y", 5),
           ("m", None, "x", 6), ("m", 2, "y", 7), ("m", 2, "a", 8)])


def _brute(rows, descending, nulls_first, ties):
    out = []
    for key, grp in itertools.groupby(sorted(rows, key=lambda r: repr(r[0])), key=lambda r: r[0]):
        grp = list(grp)
        vals = [r[1] for r in grp]
        known = [v for v in vals if v is not None]
        if (nulls_first and None in vals) or not known:
            best = None
        else:
            best = max(known) if descending else min(known)
        tied = [r for r in grp if r[1] == best]
        if ties == "one":
            tied = [min(tied, key=lambda r: (r[2], r[1] is not None, r[1] or 0, r[3]))]
        out.extend(tied)
    return sorted(out, key=repr)


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("nulls_first", [True, False])
@pytest.mark.parametrize("ties", ["one", "all"])
def test_top_per_group_matches_brute_force(spark, descending, nulls_first, ties):
    df = spark.createDataFrame(ROWS, "g string, m int, t string, v int")
    got = top_per_group(df, ["g"], "m", ties=ties, tiebreak=["t"], descending=descending,
                        nulls_first=nulls_first)
    assert got.columns == ["g", "m", "t", "v"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _brute(
        ROWS, descending, nulls_first, ties)


def test_rank_by_counts_equals_rank(spark):
    rows = spark.createDataFrame(
        [(k, v) for k in ("a", "b", None) for v in (5, 5, 3, None, 9, None, 3, 3)] + [("c", 1)], "k string, v int")
    for descending in (True, False):
        for by in ([], ["k"]):
            expected = rows.withColumn("r", rank_column("v", by, descending, "r").cast("long"))
            found = with_rank_by_counts(rows, "v", by, descending, "r")
            assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
