"""Token counts and BPE codec against the tokenizers library, text by text."""

import hashlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from bizlytics.llm import bpe, token_counts


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_counts_equal_the_library(table, request):
    table = request.getfixturevalue(table)
    spec = token_counts.tokenizer_text("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(spec)
    want = Counter()
    for row in table.collect():
        text = row.text or ""
        n = len(tokenizer.encode(text, add_special_tokens=False).ids)
        want[row.doc_id, len(text.encode()), n, n > 2048] += 1
    assert rows_of(token_counts.count_tokens(table, spec)) == want


def test_words_beyond_the_frequent_ones_are_joined(odd_documents, monkeypatch):
    spec = token_counts.tokenizer_text("word_bpe_49k.json")
    whole = rows_of(token_counts.count_tokens(odd_documents, spec))
    monkeypatch.setattr(token_counts, "FREQUENT_WORDS", 1)
    assert rows_of(token_counts.count_tokens(odd_documents, spec)) == whole


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_codec_equals_the_library(table, request):
    table = request.getfixturevalue(table)
    spec = token_counts.tokenizer_text("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(spec)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = Counter()
    for row in table.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        want[row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(text)] += 1
    assert rows_of(bpe.round_trip(table, spec)) == want


def test_long_words_merge_like_short_ones(monkeypatch):
    codec = bpe.BytePairCodec(token_counts.tokenizer_text("byte_bpe_50k.json"))
    for word in [b"aaaaaaaaaaaaaaa", b"internationalisation", b"-=-=-=-=-=-", b"x"]:
        assert codec.merge_short([word]) == [codec.merge_long(word)]


def test_ids_that_are_no_text_decode_with_replacement(spark):
    spec = token_counts.tokenizer_text("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(spec)
    ids = [[], None, [447, 247], [447], [50256, 64, 127]]
    table = spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>")
    got = {r.doc_id: r.text for r in bpe.decode(table, spec).collect()}
    assert got == {i: tokenizer.decode(x or [], skip_special_tokens=False) for i, x in enumerate(ids)}
