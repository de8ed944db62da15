"""Turn raw documents into a mixed, tokenised training corpus.

``run`` applies the stages in order. Each one reads what its predecessor kept, as
Parquet, and all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizlytics.llm import bpe, exact_dedup, language, mixing, near_dedup
from bizlytics.llm.text import BATCH_BYTES, BATCH_SETTING, stored
from bizlytics.llm.token_counts import tokenizer_text
from bizlytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no language: those that are null or have no letter. Others without
    a language get the predicted one, if any document has a label to learn from."""
    return language.fill_languages(docs, language.learn_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of each set of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its shingles."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for."""
    return mixing.draw_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to. Decoding
    happens when the result is written, so the session keeps the small batches."""
    tokenizer = tokenizer_text("byte_bpe_50k.json")
    # Written in between, so that encoders and decoders don't share an executor's memory.
    encoded = stored(bpe.encode(docs, tokenizer), "token-ids")
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return bpe.decode(encoded, tokenizer)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
