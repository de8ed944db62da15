import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up texts with nulls, blanks, repeated rows and ids, and long words.
ODD_TEXTS = [
    (1, "The cat's hat, and   the DOG.\n\nIt'll do 12 things!", "en", "a"),
    (2, None, "en", "a"),
    (3, "", None, None),
    (4, " \t\n ", "de", "b"),
    (5, "na\u00efve caf\u00e9 \u2014 \u00dcber stra\u00dfe \u65e5\u672c\u8a9e \U0001f600\xa0x", "fr", "b"),
    (5, "na\u00efve caf\u00e9 \u2014 \u00dcber stra\u00dfe \u65e5\u672c\u8a9e \U0001f600\xa0x", "fr", "b"),
    (None, "no id here", "en", None),
    (None, None, None, None),
    (7, "x" * 5000 + " " + "ab " * 4000, "en", "c"),
    (8, "a<|endoftext|>b <|startoftext|> c", "en", "c"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in ODD_TEXTS]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def documents(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet")
