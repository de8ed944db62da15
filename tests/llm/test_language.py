"""Language profiles: accuracy on documents never trained on, and odd texts."""

import numpy as np
import pytest

from bizlytics.llm import language


def test_bundles_and_scores_equal_explicit_vectors():
    grams, _ = language.trigrams([b"The end.", b"\xc3\xa9t\xc3\xa9"], language.byte_codes())
    assert len(grams) == 11
    first, second, third = language.letter_vectors()
    vector = lambda g: first[g >> 10] * second[g >> 5 & 31] * third[g & 31]
    whole = sum(map(vector, grams))
    counts = np.bincount(grams, minlength=language.GRAMS)
    assert np.allclose(language.bundle(counts), whole)
    assert language.gram_scores(whole)[grams[0]] == pytest.approx(vector(grams[0]) @ whole)


def test_held_out_documents_are_told_apart(documents):
    profiles = language.learn_profiles(documents.where(~language.is_held_out()))
    assert sorted(profiles) == ["de", "en", "es", "fr"]
    tested = documents.where(language.is_held_out())
    found = {r.doc_id: r for r in language.predict_language(tested, profiles).collect()}
    labelled = [r for r in tested.collect() if r.lang and len(r.text or "") > 40]
    right = sum(found[r.doc_id].lang_pred == r.lang for r in labelled)
    assert len(found) == tested.count() and right >= 0.97 * len(labelled)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts(spark, odd_documents, no_documents):
    profiles = language.learn_profiles(odd_documents)
    assert set(profiles) == {"en", "fr", "de"}
    rows = language.predict_language(odd_documents, profiles).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.lang_pred == "und" and r.score == 0 for r in rows if r.doc_id in (2, 3, 4))
    signs = spark.createDataFrame([(1, "12 — €!"), (2, "日")], "doc_id int, text string")
    assert [r.lang_pred == "und" for r in language.predict_language(signs, profiles).collect()] == [True, False]
    assert language.learn_profiles(no_documents) == {}
    assert {r.lang_pred for r in language.predict_language(odd_documents, {}).collect()} == {"und"}
    assert language.predict_language(no_documents, profiles).collect() == []
