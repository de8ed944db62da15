"""Word hashes against splitting the text into words."""

import random

import pytest

from bizlytics.llm import text as texts


@pytest.mark.parametrize("block", [1, 7, 64, texts.BLOCK])
def test_equal_words_have_equal_hashes_wherever_they_stand(monkeypatch, block):
    monkeypatch.setattr(texts, "BLOCK", block)
    rng = random.Random(block)
    known = {}
    for size in [*range(30), 500, 5000, 200_000]:
        text = bytes(rng.choices(b"ab\x00\x1c\xc3\xa9 \t\n\r\x0b\x0c", k=size))
        words, hashes = text.split(), texts.word_hashes(text).tolist()
        assert len(words) == len(hashes)
        for word, value in zip(words, hashes):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_words_around_the_length_of_a_block():
    for length in range(texts.BLOCK - 1, texts.BLOCK + 3):
        word = b"x" * length
        alone, = texts.word_hashes(word)
        assert texts.word_hashes(b"a " + word + b" b")[1] == alone
        assert texts.word_hashes(word + b"\n" + word).tolist() == [alone, alone]


def test_long_words_with_equal_sums_stay_apart():
    """Words laid out so that a sum over powers, taken modulo 2**64, can't tell them apart."""
    first, second = b"a", b"b"
    for _ in range(11):
        first, second = first + second, second + first
    for size in (1024, 2048):
        one, other = texts.word_hashes(first[:size] + b" " + second[:size])
        assert one != other
