"""A hidden Markov language model over words.

Frequent words have an emission probability of their own in every hidden state.
All others fall into classes by their last two bytes; a state emits the class, and
the class its words by their smoothed frequency. Every text ends with an end token.

Baum-Welch starts from random emissions, which break the symmetry between states.
Each round runs over whole texts and sums their expected counts across tasks. The
first rounds see a sixteenth of the texts, then a quarter, which gets close at little
cost; the last ones see all. Each part ends when the likelihood stops improving. Texts
are stored once as class numbers, in order of length, since texts of a batch advance
together and one long text would hold up many short ones. Scoring runs the
scaled forward recursion over each whole text, so the likelihood is exact.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.text import slices, stored, with_row_key
from bizlytics.llm.token_counts import frequent_words, word_frequencies
from bizlytics.sources.tables import read_table

STATES = 8
OWN_WORDS = 50_000  # most words with their own emission probabilities
ENDINGS = 512  # classes of all other words
LEAST_GAIN = 1e-4  # share of the log likelihood that a round must gain for another one
PARTS = (16, 4, 1)  # the first rounds see every 16th text
TASK_TOKENS = 50_000_000  # most tokens of a training task, more or less
BATCH_TOKENS = 500_000  # that advance together
PRIOR = 0.1  # added to the count of every word, seen or not


def ending(word: bytes) -> int:
    return 1 + zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Model:
    start: np.ndarray  # per state
    move: np.ndarray  # from state to state
    emit: np.ndarray  # class by state; class 0 is the end, then the endings, then words
    own: dict[bytes, int]  # classes of frequent words

    def classes(self, words: list[bytes]) -> np.ndarray:
        found = [*map(self.own.get, words), 0]
        if None in found:
            found = [ending(w) if c is None else c for w, c in zip([*words, b""], found)]
        return np.array(found, np.int32)

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Forward recursion over all texts at once, the longest first."""
        sizes = np.array([*map(len, texts)])
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        sizes = sizes[order]
        at = np.cumsum(sizes) - sizes
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")
        state, total = np.tile(self.start, (len(texts), 1)), np.zeros(len(texts))
        for t, n in enumerate(active.tolist()):
            now = (state[:n] @ self.move if t else state[:n]) * self.emit[flat[at[:n] + t]]
            scale = now.sum(axis=1)
            state[:n] = now / scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, float]:
        """Expected emissions, then moves, then starts, summed over whole texts, and
        the log likelihood of the texts. All texts advance at once, the longest first."""
        sizes = np.array([*map(len, texts)])
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        step = np.concatenate([*map(np.arange, sizes)])
        seen = np.concatenate([texts[i] for i in order])[np.argsort(step, kind="stable")]
        ends = np.cumsum(np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), "right")).tolist()
        spans = [*zip([0, *ends], ends)]
        emit, scale = self.emit[seen], np.empty((len(seen), 1))
        ahead, moves = np.empty_like(emit), np.zeros((STATES, STATES))
        now = np.tile(self.start, (len(texts), 1))
        for t, (a, b) in enumerate(spans):
            now = (now[:b - a] @ self.move if t else now) * emit[a:b]
            now /= now.sum(axis=1, keepdims=True, out=scale[a:b])
            ahead[a:b] = now
        emit /= scale
        back = np.ones((len(texts), STATES))  # of a text's last token until the text is reached
        for (c, _), (a, b) in zip(spans[-2::-1], spans[:0:-1]):
            later = emit[a:b] * back[:b - a]
            moves += ahead[c:c + b - a].T @ later
            ahead[a:b] *= back[:b - a]
            back[:b - a] = later @ self.move.T
        ahead[:len(texts)] *= back
        emitted = np.stack([np.bincount(seen, ahead[:, s], len(self.emit)) for s in range(STATES)], axis=1)
        return np.vstack([emitted, moves * self.move, ahead[:len(texts)].sum(axis=0)]), float(np.log(scale).sum())

    def updated(self, counts: np.ndarray, shares: np.ndarray) -> Model:
        """The model with parameters from expected counts, slightly smoothed."""
        size = len(self.emit)
        emit = counts[:size] + shares[:, None] * 20
        move, start = counts[size:size + STATES] + 0.1, counts[-1] + 0.1
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), self.own)


def encode(documents: DataFrame, model: Model, tokens: int) -> DataFrame:
    """``classes`` of every text, stored in order of length within each task's share."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch, texts in slices(batches, "text"):
            found = [shared.value.classes(text.lower().split()) for text in texts]
            yield pa.record_batch({"row_key": batch.column("row_key"), "classes": pa.array(found, pa.list_(pa.int32()))})

    tasks = max(documents.sparkSession.sparkContext.defaultParallelism, -(-tokens // TASK_TOKENS))
    return stored(with_row_key(documents.select("text")).mapInArrow(run, "row_key long, classes array<int>")
                  .repartition(tasks, "row_key").sortWithinPartitions(F.size("classes"), "row_key"), "word-classes")


def token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Texts of about ``BATCH_TOKENS`` tokens, one text at least."""
    texts, total = [], 0
    for batch in batches:
        lists = batch.column("classes")
        ends, flat = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            texts.append(flat[start:end])
            total += end - start
            if total >= BATCH_TOKENS:
                yield texts
                texts, total = [], 0
    if texts:
        yield texts


def train(documents: DataFrame, own: dict[bytes, int], shares: np.ndarray, tokens: int, seed: int = 3) -> Model:
    """Baum-Welch on the texts of ``documents``; ``shares`` are the classes'
    shares of all ``tokens``."""
    rng = np.random.default_rng(seed)
    emit = shares[:, None] * rng.gamma(2.0, size=(len(shares), STATES))
    move = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
    model = Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0), own)
    encoded = encode(documents, model, tokens)
    columns = [f"s{i}" for i in range(STATES)]
    size = len(shares) + STATES + 1

    def expected(texts: DataFrame, model: Model) -> tuple[np.ndarray, float]:
        shared = documents.sparkSession.sparkContext.broadcast(Model(model.start, model.move, model.emit, {}))

        def count(batches):
            counts = np.zeros((size + 1, STATES))
            for texts in token_batches(batches):
                found, likelihood = shared.value.expected_counts(texts)
                counts[:size] += found
                counts[size, 0] += likelihood
            rows = np.flatnonzero(counts.any(axis=1))
            yield pa.record_batch([pa.array(rows.astype(np.int32)), *map(pa.array, counts[rows].T.copy())],
                                  ["row", *columns])

        summed = (texts.select("classes").mapInArrow(count, "row int, " + ", ".join(f"{c} double" for c in columns))
                  .groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())
        shared.destroy()  # else the models of all rounds stay on the executors' disks
        counts = np.zeros((size + 1, STATES))
        counts[summed["row"].to_numpy()] = np.stack([summed[c].to_numpy() for c in columns], axis=1)
        return counts[:size], counts[size, 0]

    for part in PARTS:
        texts, before = encoded.where(F.pmod(F.xxhash64("row_key"), F.lit(part)) == 0), -np.inf
        while True:
            counts, likelihood = expected(texts, model)
            if not counts.any():
                break
            model = model.updated(counts, shares)
            if likelihood - before <= LEAST_GAIN * abs(likelihood):
                break
            before = likelihood
    return model


def score_texts(documents: DataFrame, training: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Learn from the texts of ``training`` and score all ``documents``.

    Returns one row per document: id, n_tokens (words and the end), n_known (those
    seen in training), train_tokens, base_score (log10 probability by smoothed word
    frequency alone) and score (log10 probability of the text under the model). A-Z
    count as lower case; null is an empty text. Repeated rows each get a result row. A
    text is taken whole by one task, however long it is. Without training texts all
    words are equally likely. Other columns are ignored.
    """
    training = training.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = stored(word_frequencies(training, lower=True), "vocabulary")
    ends = training.count()
    frequent = frequent_words(words).select("word", "n").toArrow()
    counts = {w.encode(): n for w, n in zip(frequent["word"].to_pylist(), frequent["n"].to_pylist())}
    own = sorted(counts, key=lambda w: (-counts[w], w))[:OWN_WORDS]

    # Smoothed totals of the classes of other words; each has one word not yet seen.
    last = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % ENDINGS + 1
    totals, n, distinct = np.full(ENDINGS + 1, PRIOR), ends, int(ends > 0)
    for row in words.groupBy(last.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[row["class"]] += row.n + PRIOR * row.words
        n, distinct = n + row.n, distinct + row.words
    for word in own:
        totals[ending(word)] -= counts[word] + PRIOR
    totals = np.maximum(totals, PRIOR)
    shares = np.concatenate([[ends + PRIOR], totals[1:], [counts[w] for w in own]])
    model = train(training, {w: ENDINGS + 1 + i for i, w in enumerate(own)}, shares / shares.sum(), n)
    logs = {w: float(np.log10(c + PRIOR)) for w, c in counts.items()}
    shared = documents.sparkSession.sparkContext.broadcast((model, logs, np.log10(totals).tolist()))
    unit = float(np.log10(n + PRIOR * (distinct + 1)))
    end = float(np.log10((ends if ends else 0) + PRIOR))

    def score(batches):
        model, logs, totals = shared.value
        for batch, texts in slices(batches, "text", 32 << 20):
            texts = [t.lower().split() for t in texts]
            likelihood = model.log10_likelihood([model.classes(t) for t in texts])
            rows = batch.column("row_key").to_pylist()
            # A blank never occurs in a word, so a document's own row joins nothing.
            keys, rare, times, known, base = [], [f" {r}".encode() for r in rows], [], [], []
            for i, (row, text) in enumerate(zip(rows, texts)):
                seen, value = int(ends > 0), end
                for word, k in Counter(text).items():
                    if (part := logs.get(word)) is not None:
                        part *= k
                        value += part
                        seen += k
                    else:
                        part = 0.0
                        keys.append(row)
                        rare.append(word)
                        times.append(k)
                    if word not in model.own:
                        likelihood[i] += part - k * totals[ending(word)]
                known.append(seen)
                base.append(value - unit * (len(text) + 1))
            rest = [None] * len(keys)
            yield pa.record_batch({
                "row_key": pa.array(rows + keys, pa.int64()),
                "id": pa.concat_arrays([batch.column("id"), pa.nulls(len(keys), batch.column("id").type)]),
                "n_tokens": pa.array([len(t) + 1 for t in texts] + rest, pa.int64()),
                "n_known": pa.array(known + rest, pa.int64()), "base": pa.array(base + rest, pa.float64()),
                "model": pa.array([*likelihood.tolist(), *rest], pa.float64()),
                "word": pa.array(rare, pa.binary()).cast(pa.string()),
                "times": pa.array([None] * len(rows) + times, pa.int64())})

    rows = with_row_key(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"row_key long, id {kind}, n_tokens long, n_known long, base double, "
                                    "model double, word string, times long").join(words, "word", "left")
    value = F.when(F.col("times").isNotNull(), F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + PRIOR))
    return (scored.groupBy("row_key").agg(
        F.max("id").alias(id_col), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("n").isNotNull(), F.col("times")), F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), F.sum(F.coalesce("base", value)).alias("base_score"),
        F.sum(F.coalesce("model", value)).alias("score")).drop("row_key"))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a data folder by a model of nine tenths of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    scores = score_texts(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
