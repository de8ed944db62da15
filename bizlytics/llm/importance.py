"""Draw documents whose words resemble a collection of target texts.

Features are single words and pairs of neighbouring words, hashed into buckets. A
bucket gains weight by how much more often the targets fall into it than all
documents do; a document weighs as much as its features on average. Adding random
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their likeness to the targets.

Frequent words and pairs form the head of the vocabulary: every task gets the words'
checksums and the pairs' buckets. A pair's checksum goes on from its first word's, so
features of the tail take little more than one step. Which features are in the head
matters only for speed; each counts in its bucket exactly either way.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.llm.text import slices, stored
from bizlytics.operators.ranking import with_rank_by_counts
from bizlytics.sources.tables import read_table

HEAD_WORDS, HEAD_PAIRS = 20_000, 100_000
LONGEST_HEAD = 40  # bytes of a word in the head, which bounds what all tasks get
PIECE = 1 << 20  # bytes of a text whose words are held at a time

# Letters and digits, A-Z in lower case, and all bytes of other characters; the rest parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in pieces. Each piece starts with the last word before it
    (an empty one at first), so that pairs can be taken within pieces."""
    text, start, last = text.translate(WORD_BYTES), 0, b""
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        if words := text[start:end].split():
            yield [last, *words]
            last = words[-1]
        start = end


class Words(dict):
    """Checksum of each head word; that of any other is computed."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class Pairs(dict):
    """Bucket of each head pair; that of any other goes on from its first word."""

    def __init__(self, words: Words, buckets: int, pairs=()):
        super().__init__()
        self.words, self.buckets = words, buckets
        self.update((pair, self[pair]) for pair in pairs)

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(pair[1], crc32(b" ", self.words[pair[0]])) % self.buckets


def feature_buckets(words: list[bytes], head: Pairs) -> np.ndarray:
    """Buckets of all features that end in a piece of words (see ``words_of``)."""
    single = np.fromiter(map(head.words.__getitem__, words[1:]), np.int64, len(words) - 1) % head.buckets
    if not words[0]:
        words = words[1:]
    pairs = np.fromiter(map(head.__getitem__, zip(words, words[1:])), np.int64, len(words) - 1)
    return np.concatenate([single, pairs])


def frequent(texts: DataFrame, buckets: int) -> Pairs:
    """The head of the vocabulary: the words and pairs found most often. Each task
    counts all its texts but forgets what is rare so far, so its memory is bounded."""
    def trim(counts, most):
        return Counter(dict(counts.most_common(most))) if len(counts) > 4 * most else counts

    def count(batches):
        words, pairs = Counter(), Counter()
        for _, texts in slices(batches, "text"):
            for text in texts:
                for piece in words_of(text):
                    words.update(piece[1:])
                    pairs.update(zip(piece, piece[1:]))
            words, pairs = trim(words, HEAD_WORDS), trim(pairs, HEAD_PAIRS)
        found = [((word,), n) for word, n in words.most_common(HEAD_WORDS)]
        found += [(pair, n) for pair, n in pairs.most_common(HEAD_PAIRS) if pair[0]]
        found = [(words, n) for words, n in found if max(map(len, words)) <= LONGEST_HEAD]
        yield pa.record_batch({"words": pa.array([list(words) for words, _ in found], pa.list_(pa.binary())),
                               "n": pa.array([n for _, n in found], pa.int64())})

    counts = texts.mapInArrow(count, "words array<binary>, n long").groupBy("words").agg(F.sum("n").alias("n"))
    counts = stored(counts, "frequent-words")
    most = lambda size, k: [tuple(map(bytes, r.words)) for r in
                            counts.where(F.size("words") == size).orderBy(F.desc("n"), "words").limit(k).collect()]
    words = Words((word, crc32(word)) for word, in most(1, HEAD_WORDS))
    return Pairs(words, buckets, most(2, HEAD_PAIRS))


def bucket_totals(texts: DataFrame, head) -> np.ndarray:
    """Number of features of all texts in each bucket."""
    def count(batches):
        own = head.value
        totals = np.zeros(own.buckets, np.int64)
        for _, texts in slices(batches, "text"):
            for text in texts:
                for words in words_of(text):
                    totals += np.bincount(feature_buckets(words, own), minlength=own.buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": used, "n": totals[used]})

    totals = np.zeros(head.value.buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(totals: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share of the targets to its share of
    all documents, each bucket counted once more than found."""
    n, all_, all_target = len(totals), int(totals.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_ + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(totals.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, head, gains: np.ndarray) -> DataFrame:
    """``id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def run(batches):
        own, gains = head.value, shared.value
        for batch, texts in slices(batches, "text"):
            found = []
            for text in texts:
                n_words = n = total = 0
                for words in words_of(text):
                    buckets = feature_buckets(words, own)
                    n_words, n, total = n_words + len(words) - 1, n + len(buckets), total + int(gains[buckets].sum())
                found.append((n_words, n, total // max(n, 1)))
            columns = np.array(found, np.int64).T.copy()
            yield pa.record_batch([batch.column("id"), *columns], ["id", "n_words", "n_features", "weight"])

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long")


def rank_by_likeness(documents: DataFrame, targets: DataFrame, percent: int = 25, least_words: int = 20,
                     buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Id, n_words, n_features, weight, score and rank of every document.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn, rounded down: those with the highest scores, ties going to the smaller id.
    They get the ranks 1, 2, 3 and so on, all others null. ``seed`` and the id decide
    on the noise, so a rerun draws the same documents; repeated rows with one id share
    their noise. A null text has no words and weighs 0; a null id comes last in a tie.
    Without targets, words that are rare among the documents weigh most. Other columns
    are ignored.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias("text")
    documents = documents.select(F.col(id_col).alias("id"), text(text_col))
    targets = targets.select(text(text_col))
    head = documents.sparkSession.sparkContext.broadcast(frequent(documents.select("text"), buckets))
    gains = bucket_gains(bucket_totals(documents.select("text"), head), bucket_totals(targets, head))

    noise = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    noise = (F.conv(F.left(noise, F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))
    scored = stored(weigh(documents, head, gains).withColumn("score", score), "likeness-scores")

    # Few scores are distinct, so those above are counted per score; only documents of
    # the same score are put in order.
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    ranked = with_rank_by_counts(able, "score", name="first_rank")
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.col("id").asc_nulls_last()))
    rank = F.col("first_rank") + within - 1
    high = ranked.where(F.col("first_rank") <= drawn).withColumn("rank", F.when(rank <= drawn, rank).cast("long"))
    low = ranked.where(F.col("first_rank") > drawn).unionByName(
        scored.where(F.col("n_words") < least_words), allowMissingColumns=True)
    return (high.unionByName(low.withColumn("rank", F.lit(None).cast("long"))).drop("first_rank")
            .withColumnRenamed("id", id_col))


def rank_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of a data folder's documents by likeness to its benchmark texts."""
    documents, targets = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return rank_by_likeness(documents, targets).drop("n_words")
