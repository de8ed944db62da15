"""Fingerprints against the exact generalised Jaccard similarity."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bizlytics.llm.fingerprints import add_fingerprints, likeness


def test_likeness_estimates_the_similarity(spark, documents):
    rows = [r.text for r in documents.limit(300).collect()]
    pairs = [(i, a, a[:len(a) * (i % 5) // 5] + b[len(b) * (i % 5) // 5:])
             for i, (a, b) in enumerate(zip(rows, rows[1:]))]
    table = spark.createDataFrame(pairs, "id long, a string, b string")
    found = add_fingerprints(table, {"a": "fa", "b": "fb"}).select("id", likeness(F.col("fa"), F.col("fb")).alias("x"))
    found = {r.id: r.x for r in found.collect()}
    errors = []
    for i, a, b in pairs:
        a, b = Counter(a.encode().split()), Counter(b.encode().split())
        errors.append(found[i] - sum((a & b).values()) / max(1, sum((a | b).values())))
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.07


def test_odd_texts(odd_documents, no_documents):
    made = add_fingerprints(odd_documents, {"text": "fingerprint"})
    assert made.columns == ["doc_id", "lang", "source", "n_chars", "fingerprint"]
    found = [r.fingerprint for r in made.collect()]
    assert {len(f) for f in found} == {128} and found[4] == found[5]
    assert found[1] == found[2] == found[3] == "00" * 64 != found[0]
    assert add_fingerprints(no_documents, {"text": "fingerprint"}).collect() == []
