"""Remove passages that an earlier document already has.

A window is a run of ``length`` words. Texts are first cut into passages of some
thirty windows, at places that their words alone decide, so that a copied part is
cut alike wherever it stands. A passage that a smaller id has too is settled as a
whole; whatever it holds also stands in the first document that has it.

The windows left are compared one by one. Each is represented by one short anchor
in it, chosen by hash, so equal windows have equal anchors and only about one word
in four starts one. Anchors found in a single document settle most of the corpus.
Windows around the others are compared by 128-bit hashes: the smallest id that has
a window keeps it.

Which anchors repeat is sent to all tasks as a bitmap of fixed size. On a corpus
that fills it, more windows are compared, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.near_dedup import NUMBERS
from bizlytics.llm.text import mix, slices, stored, word_hashes
from bizlytics.sources.tables import read_table

ANCHOR = 7  # words of an anchor; shorter ones repeat by chance
MAP_WORDS = 1 << 21  # 64-bit words of the bitmap
BASES = int(NUMBERS[1]), int(NUMBERS[2])
ITEM = ["item", "check"]  # the two halves of a hash
CUT = 8  # a passage ends at one of so many changes of the anchor
BROADCAST_SPANS = 6_000_000  # numbers of 8 bytes that go to all tasks


def joined(ids: np.ndarray, length: int, base: int) -> np.ndarray:
    """Polynomial hash of every run of ``length`` words, put together from halves."""
    if length == 1:
        return ids
    half = length // 2
    part = joined(ids, half, base)
    both = part[:-half] * np.uint64(pow(base, half, 1 << 64)) + part[half:]
    return both[:-1] * np.uint64(base) + ids[length - 1:] if length % 2 else both


def runs(ids: np.ndarray, length: int, half: int = 0) -> np.ndarray:
    """Half of the hash of every run of ``length`` words."""
    return mix(joined(ids, length, BASES[half]))


def window_anchors(ids: np.ndarray, length: int) -> np.ndarray:
    """The smallest anchor hash in every window."""
    least, width, all_ = runs(ids, ANCHOR), 1, length - ANCHOR + 1
    while width < all_:
        step = min(width, all_ - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def passages(ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both halves of the hash and span of the passages of a text. A span is the number of windows
    in the upper, the first one in the lower half of a 64-bit number."""
    anchors = window_anchors(ids, length)
    ends = (anchors[1:] != anchors[:-1]) & ((anchors[1:] >> 20) % CUT == 0)
    starts = np.concatenate([[0], np.flatnonzero(ends) + 1])
    sizes = np.diff(starts, append=len(anchors))
    # Sums over the windows; one more mix keeps windows from trading places unnoticed.
    item, check = (np.add.reduceat(mix(runs(ids, length, half)), starts) for half in (0, 1))
    return item, check, (sizes << 32) + starts


def covered(spans: pa.ListScalar, size: int, beyond: int = 0) -> np.ndarray:
    """Which of ``size`` places are in a span or up to ``beyond`` places after it."""
    change = np.zeros(size + 1, np.int64)
    if spans.is_valid:
        spans = spans.values.to_numpy()
        starts = spans & 0xFFFFFFFF
        np.add.at(change, starts, 1)
        np.add.at(change, starts + (spans >> 32) + beyond, -1)
    return np.cumsum(change[:-1]) > 0


def find_items(documents: DataFrame, length: int, pick) -> DataFrame:
    """``item``, ``check``, ``span``, ``rank`` and ``text_key`` of what ``pick`` finds in the
    word ids of a text and the spans settled before."""
    def run(batches):
        for batch, texts in slices(batches, "text"):
            columns = [[np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]]
            counts = np.zeros(len(texts), np.int64)
            for i, (text, settled) in enumerate(zip(texts, batch.column("spans"))):
                if len(ids := word_hashes(text)) >= length:
                    for column, values in zip(columns, pick(ids, settled)):
                        column.append(values)
                    counts[i] = len(columns[0][-1])
            yield pa.record_batch({
                **{c: pa.array(np.concatenate(values).view(np.int64)) for c, values in zip([*ITEM, "span"], columns)},
                **{c: pa.array(np.repeat(batch.column(c).to_numpy(), counts)) for c in ("rank", "text_key")}})

    return (documents.select("text", "spans", "rank", "text_key")
            .mapInArrow(run, "item long, check long, span long, rank long, text_key long"))


def seen_before(found: DataFrame) -> DataFrame:
    """``text_key`` and ``span`` of the items that a smaller id also has."""
    first = stored(found.groupBy(*ITEM).agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
                   .where("low < high").select(*ITEM, "low"), "first-owners")
    # Written first, so that Spark can split an item that many documents have.
    return found.join(first, ITEM).where("low < rank").select("text_key", "span")


def merged(spans: pa.ListScalar) -> np.ndarray:
    """The same places in as few spans as possible."""
    spans = spans.values.to_numpy()
    spans = spans[np.argsort(spans & 0xFFFFFFFF)]
    starts = spans & 0xFFFFFFFF
    ends = np.maximum.accumulate(starts + (spans >> 32))
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts, ends = starts[np.append(0, gaps + 1)], ends[np.append(gaps, len(ends) - 1)]
    return (ends - starts << 32) + starts


def with_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """``documents`` with the list of their spans, null if they have none."""
    def run(batches):
        for batch in batches:
            lists = pa.array([*map(merged, batch.column("spans"))], pa.list_(pa.int64()))
            yield pa.record_batch({"text_key": batch.column("text_key"), "spans": lists})

    listed = stored(spans.groupBy("text_key").agg(F.collect_set("span").alias("spans"))
                    .mapInArrow(run, "text_key long, spans array<long>"), "spans")
    numbers = listed.agg(F.sum(F.size("spans") + 4)).first()[0] or 0
    return documents.join(F.broadcast(listed) if numbers <= BROADCAST_SPANS else listed, "text_key", "left")


def repeated_anchors(documents: DataFrame, length: int) -> np.ndarray:
    """Bitmap of the anchors that more than one document has outside its spans."""
    def pick(ids, settled):
        anchors = window_anchors(ids, length)
        found = np.unique(anchors[~covered(settled, len(anchors))])
        # What other anchors are taken for repeated only costs comparisons.
        return found, np.zeros_like(found), np.zeros(len(found), np.int64)

    place = F.col("item").bitwiseAND(MAP_WORDS - 1).alias("place")
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(item, 58) as int))")
    bits = (find_items(documents, length, pick)
            .groupBy("item").agg(F.min("rank").alias("low"), F.max("rank").alias("high"))
            .where("low < high").groupBy(place).agg(F.bit_or(bit).alias("bits")).toArrow())
    bitmap = np.zeros(MAP_WORDS, np.int64)
    bitmap[bits["place"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap.view(np.uint64)


def repeated_spans(documents: DataFrame, length: int) -> DataFrame:
    """``text_key`` and ``span`` of the windows that a smaller id also has."""
    unsettled = documents.withColumn("spans", F.lit(None).cast("array<long>"))
    found = stored(find_items(unsettled, length, lambda ids, _: passages(ids, length)), "passages")
    settled = stored(seen_before(found), "repeated-passages")
    documents = with_spans(documents, settled)
    shared = documents.sparkSession.sparkContext.broadcast(repeated_anchors(documents, length))

    def pick(ids, settled):
        bitmap, anchors = shared.value, window_anchors(ids, length)
        hit = (bitmap[anchors & (MAP_WORDS - 1)] >> (anchors >> 58) & 1).astype(bool)
        hit = np.flatnonzero(hit & ~covered(settled, len(anchors)))
        return runs(ids, length)[hit], runs(ids, length, 1)[hit], hit + (1 << 32)

    windows = stored(find_items(documents, length, pick), "windows")
    return settled.union(seen_before(windows))


def remove_repeats(documents: DataFrame, length: int = 13, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Id, n_words, n_removed and the remaining text of every document.

    A word goes if any window over it also starts in a document with a smaller
    id; windows are judged on the input. The other words are joined by a blank.
    Ids are whole numbers. A null text has no words; a null id counts as larger than any. Repeated rows
    each get a result row and do not remove each other. Other columns are ignored.
    """
    rank = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    documents = documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        rank.alias("rank"), F.xxhash64(rank, F.col(text_col)).alias("text_key"))
    marked = with_spans(documents, repeated_spans(documents.drop("id"), length))

    def run(batches):
        for batch, texts in slices(batches, "text"):
            total, removed, kept = [], [], []
            for text, spans in zip(texts, batch.column("spans")):
                words = text.split()
                total.append(len(words))
                if spans.is_valid:
                    gone = covered(spans, len(words), length - 1)
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(total, pa.int64()),
                                   "n_removed": pa.array(removed, pa.int64()),
                                   "text": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = documents.schema["id"].dataType.simpleString()
    return (marked.select("id", "text", "spans")
            .mapInArrow(run, f"id {kind}, n_words long, n_removed long, text string")
            .withColumnsRenamed({"id": id_col, "text": text_col}))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what is left of every document of a data folder."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
