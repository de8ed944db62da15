"""Tell the language of documents with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A letter trigram is bound from its
letters' vectors, each shifted by its place, and a text is the sum of its
trigrams. A language's prototype bundles all labelled texts of that language; a
document gets the language whose prototype has the largest cosine with it.

A dot product with a sum is the sum of the dot products, so a document is
compared through one table of trigram scores per language, never built as a
vector. Trigram vectors are as good as orthogonal, which gives its norm.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.text import slices
from bizlytics.sources.tables import read_table

DIMENSIONS = 2048
LETTERS = 32  # 0: no letter; 1-26: a-z; 27-31: bytes of all other letters
GRAMS = LETTERS**3
UNKNOWN = "und"
KIND = [("lang_pred", pa.string()), ("score", pa.float64())]


def byte_codes() -> np.ndarray:
    """Letter code of each UTF-8 byte, A-Z in lower case."""
    codes = np.zeros(256, np.int32)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1] = np.arange(1, 27)
    codes[128:] = 27 + np.arange(128) % 5
    return codes


def letter_vectors(seed: int = 1) -> list[np.ndarray]:
    """Vectors of all letters for the first, second and third place."""
    letters = np.random.default_rng(seed).choice([-1.0, 1.0], (LETTERS, DIMENSIONS))
    return [np.roll(letters, place, axis=1) for place in range(3)]


def bundle(counts: np.ndarray) -> np.ndarray:
    """Sum of the trigram vectors, each taken ``counts`` times."""
    first, second, third = letter_vectors()
    inner = (counts.reshape(-1, LETTERS) @ third).reshape(LETTERS, LETTERS, DIMENSIONS)
    return ((inner * second).sum(axis=1) * first).sum(axis=0)


def gram_scores(prototype: np.ndarray) -> np.ndarray:
    """Dot product of every trigram's vector with a prototype."""
    first, second, third = letter_vectors()
    outer = ((first * prototype)[:, None] * second).reshape(-1, DIMENSIONS)
    return (outer @ third.T).ravel()


def trigrams(texts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigram numbers of all texts and the text that each comes from. Other
    characters than letters part words; a word's ends count as one of them."""
    joined = codes[np.frombuffer(b"\0" + b"\0".join(texts) + b"\0", np.uint8)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32),
                      np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    middle = np.flatnonzero(joined[1:-1])
    grams = (joined[middle] * LETTERS + joined[middle + 1]) * LETTERS + joined[middle + 2]
    return grams, owner[middle]


def learn_profiles(documents: DataFrame, text_col: str = "text",
                   lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One prototype per language, from every document with a label.

    Tasks send one vector per language; the driver gets as many numbers as there
    are languages times ``DIMENSIONS``.
    """
    def count(batches):
        codes, counts = byte_codes(), defaultdict(lambda: np.zeros(GRAMS))
        for batch, texts in slices(batches, "text", 2 << 20):
            by_lang = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                by_lang[lang].append(text)
            for lang, own in by_lang.items():
                counts[lang] += np.bincount(trigrams(own, codes)[0], minlength=GRAMS)
        for lang, n in counts.items():
            yield pa.record_batch({
                "lang": pa.array([lang] * DIMENSIONS), "place": pa.array(range(DIMENSIONS), pa.int32()),
                "value": pa.array(bundle(n).round().astype(np.int64))})

    rows = (documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, place int, value long")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).collect())
    profiles = defaultdict(lambda: np.zeros(DIMENSIONS))
    for row in rows:
        profiles[row.lang][row.place] = row.value
    return dict(sorted(profiles.items()))


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(text: Column, spark: SparkSession, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang_pred`` and ``score`` for a text; see ``predict_language``. Only the
    text goes to Python, whatever other columns its table has."""
    known = {lang: p / norm for lang, p in profiles.items() if (norm := np.linalg.norm(p))}
    names = [*known, UNKNOWN]
    table = np.stack([*map(gram_scores, known.values()), np.zeros(GRAMS)], axis=1) / np.sqrt(DIMENSIONS)
    shared = spark.sparkContext.broadcast(table.astype(np.float32))

    def predict(text: pa.Array, lettered: pa.Array) -> pa.Array:
        codes, scores, found = byte_codes(), shared.value, []
        for batch, texts in slices([pa.record_batch([text, lettered], ["text", "lettered"])], "text", 2 << 20):
            grams, owner = trigrams(texts, codes)
            keys = np.sort(owner.astype(np.int64) * GRAMS + grams)
            starts = np.flatnonzero(np.diff(keys, prepend=-1))
            times = np.diff(starts, append=len(keys)).astype(np.float64)
            owner, grams = keys[starts] // GRAMS, keys[starts] % GRAMS
            n = len(texts)
            norm = np.sqrt(np.bincount(owner, times**2, minlength=n))
            cosine = np.stack([np.bincount(owner, times * scores[grams, i], minlength=n)
                               for i in range(len(names))], axis=1) / np.maximum(norm, 1)[:, None]
            has = batch.column("lettered").to_numpy(zero_copy_only=False)
            best = np.where(has & (len(names) > 1), cosine[:, :max(1, len(names) - 1)].argmax(axis=1), len(names) - 1)
            found.append(pa.StructArray.from_arrays(
                [pa.array([names[i] for i in best], pa.string()),
                 pa.array(np.clip(cosine[np.arange(n), best], 0, 1).astype(np.float64))], ["lang_pred", "score"]))
        return pa.concat_arrays(found) if found else pa.array([], pa.struct(KIND))

    # Not deterministic for Spark, lest it predict twice where a filter uses the result.
    run = F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()
    return run(text, has_letter(text))


def predict_language(documents: DataFrame, profiles: dict[str, np.ndarray],
                     keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` of every document.

    The score is the cosine with the language's prototype, from 0 to 1. A text
    that is null or has no letter gets ``und`` and 0, as does every text if
    there are no profiles. Of equal scores the first language in code point
    order wins. There is one result row per input row.
    """
    found = language_of(F.col(text_col), documents.sparkSession, profiles)
    return documents.select(*keep, found.alias("found")).select(*keep, "found.*")


def fill_languages(documents: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """``documents`` in a language, with that predicted where none was given.

    Texts that are null or have no letter are in no language and go. Without profiles
    the others stay without one. All other columns stay as they are.
    """
    found = language_of(F.col(text_col), documents.sparkSession, profiles)
    rows = documents.select(F.struct("*").alias("document"), found.alias("found"))
    rows = rows.where((F.col("found.lang_pred") != UNKNOWN) | has_letter(F.col("document")[text_col]))
    lang = F.coalesce(F.col("document")[lang_col], F.nullif("found.lang_pred", F.lit(UNKNOWN)))
    return rows.select(*[lang.alias(c) if c == lang_col else F.col("document")[c].alias(c) for c in documents.columns])


def is_held_out(id_col: str = "doc_id"):
    """A quarter of all documents, by checksum of the id, never trained on."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 4 == 2


def identify_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents that are not held out; predict all."""
    documents = read_table(spark, folder, "documents")
    profiles = learn_profiles(documents.where(~is_held_out()))
    return (predict_language(documents, profiles)
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
