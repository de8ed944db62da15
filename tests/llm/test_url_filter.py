"""URL rules against a plain loop over all rules."""

from collections import Counter

import pytest

from bizlytics.llm.url_filter import DEFAULT_RULES, judge_urls, rules_table

# Made-up addresses around the rules.
URLS = [
    None, "", "no scheme", "http://", "HTTP://Example.COM/en/x", "http://www.example.com/en/",
    "http://a.www.example.com/en/1?q=/fr/", "http://example.com/en", "http://example.com?x=/en/",
    "http://badexample.com/en/", "https://x.net/es/1", "https://net/fr/", "https://x.net/de/#/fr/",
    "https://x.net:80/fr/", "ftp://a://b.net/es/", "http://user@Example.com/en/", "http://com/",
    "http://" + "a." * 300 + "net/fr/" + "y" * 5000, "https://\u00c4.net/es/\n", "http://x.org/en/",
]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
        host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
        path = rest[:next((i for i, c in enumerate(rest) if c in "?#"), len(rest))]
    fits = [(len(h + p), len(h), v == "block", h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[3], "block" if best and best[2] else "allow"


@pytest.mark.parametrize("rules", [
    DEFAULT_RULES, [],
    [("com", "/", "block"), ("example.com", "/e", "allow"), ("example.com", "/e", "block"),
     ("com", "/en/xyzabcdefg", "allow"), ("a.net", "", "block")]])
def test_rules(spark, rules):
    rows = [(i % 7 or None, u, "extra") for i, u in enumerate(URLS + URLS[4:6])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    table = (rules_table(spark, rules) if rules
             else spark.createDataFrame([], "host string, path string, verdict string"))
    got = Counter(tuple(r) for r in judge_urls(pages, table).collect())
    assert got == Counter((i, *plain(u, rules)) for i, u, _ in rows)


def test_runs_without_python(spark, sf_small):
    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    judged = judge_urls(pages, rules_table(spark, DEFAULT_RULES))
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    want = Counter((r.page_id, *plain(r.url, DEFAULT_RULES)) for r in pages.select("page_id", "url").collect())
    assert Counter(tuple(r) for r in judged.collect()) == want
