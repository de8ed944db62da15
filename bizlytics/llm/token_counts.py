"""Count a document's tokens without encoding the document.

The tokenizer drops white space and never joins characters across it, so the
tokens of a text are those of its words. Each distinct word of the corpus is
encoded once; a document's count is the sum over its own word frequencies.

The most frequent words are few and make up most of the text: their counts
travel to every task in a table of fixed size. Only the rare words of each
document are joined with the full word table, so no join key is hot.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.text import slices, stored, with_row_key
from bizlytics.sources.tables import read_table

FREQUENT_WORDS = 300_000  # most words whose counts are sent to all tasks
FREQUENT_BYTES = 64  # longest of them; bounds the table to some 15 MB


def word_frequencies(documents: DataFrame, text_col: str = "text", lower: bool = False) -> DataFrame:
    """Distinct words of all texts and how often each occurs; ``lower`` takes
    A-Z in lower case."""

    def count(batches):
        for _, texts in slices(batches, text_col, 32 << 20):
            seen = Counter()
            for text in texts:
                seen.update(text.lower().split() if lower else text.split())
            yield pa.record_batch({"word": pa.array(seen.keys(), pa.binary()).cast(pa.string()),
                                   "n": pa.array(seen.values(), pa.int64())})

    return (documents.select(text_col).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def count_pieces(words: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each word once: ``words`` with the number of its tokens."""

    def encode(batches):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                encoded = tokenizer.encode_batch_fast(part.column("word").to_pylist(),
                                                      add_special_tokens=False)
                yield part.append_column("pieces", pa.array(map(len, encoded), pa.int64()))

    return words.mapInArrow(encode, "word string, n long, pieces long")


def frequent_words(words: DataFrame) -> DataFrame:
    """The most frequent words, ``FREQUENT_WORDS`` at most: all those above a
    frequency that a histogram of some hundred classes gives."""
    words = (words.where(F.octet_length("word") <= FREQUENT_BYTES)
             .withColumn("class", F.floor(F.log2("n") * 16)))
    least, total = None, 0
    for row in sorted(words.groupBy("class").count().collect(), reverse=True):
        total += row["count"]
        if total > FREQUENT_WORDS:
            break
        least = row["class"]
    return words.where(F.lit(False) if least is None else F.col("class") >= least)


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    ``tokenizer_json`` is the content of a tokenizer file whose pre-tokenizer
    removes white space. A null text counts as empty: no bytes, no tokens.
    There is one result row per input row, also for repeated or null ids; other
    columns are ignored, so their names cannot clash.
    """
    documents = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = stored(count_pieces(word_frequencies(documents), tokenizer_json), "word-pieces")
    known = documents.sparkSession.sparkContext.broadcast(
        {w.encode(): n for w, n in frequent_words(pieces).select("word", "pieces").collect()})

    def per_document(batches):
        table = known.value
        for batch, texts in slices(batches, "text"):
            rows = batch.column("row_key").to_pylist()
            # A blank never occurs in a word, so a document's own row joins nothing.
            keys, words, times, totals = [], [f" {r}".encode() for r in rows], [], []
            for row, text in zip(rows, texts):
                total = 0
                for word, n in Counter(text.split()).items():
                    if (size := table.get(word)) is not None:
                        total += n * size
                    else:
                        keys.append(row)
                        words.append(word)
                        times.append(n)
                totals.append(total)
            own, rest = len(rows), len(keys)
            yield pa.record_batch({
                "row_key": pa.array(rows + keys, pa.int64()),
                "id": pa.concat_arrays([batch.column("id"), pa.nulls(rest, batch.column("id").type)]),
                "n_bytes": pa.array([*map(len, texts)] + [None] * rest, pa.int64()),
                "n_tokens": pa.array(totals + [None] * rest, pa.int64()),
                "word": pa.array(words, pa.binary()).cast(pa.string()),
                "times": pa.array([None] * own + times, pa.int64())})

    kind = documents.schema["id"].dataType.simpleString()
    counted = with_row_key(documents).mapInArrow(
        per_document, f"row_key long, id {kind}, n_bytes long, n_tokens long, word string, times long")
    tokens = F.sum(F.coalesce("n_tokens", F.col("times") * F.col("pieces")))
    return (counted.join(pieces.select("word", "pieces"), "word", "left")
            .groupBy("row_key").agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"),
                                    tokens.alias("n_tokens"))
            .drop("row_key").withColumn("over_limit", F.col("n_tokens") > limit))


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document of a data folder."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json"))
