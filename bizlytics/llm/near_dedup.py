"""Find near copies of documents with a multi-index over MinHash signatures.

A document is the set of its word shingles; two are linked if their Jaccard
similarity is at least a given share. Signatures hold 60 short minhashes, cut into
12 chunks of 5. For each chunk a document is indexed under 5 keys, each leaving
out one minhash: two signatures share a key exactly when a chunk has at most one
error. By the pigeonhole principle that finds every pair whose signatures differ
in up to 23 places; a pair at 0.8 is expected to differ in 12, and fewer than one
in a million such pairs shares no key.

Texts with equal sets are one class from the start. In each key's bucket the
classes are first compared with the most typical one only, which ties large groups
together; then just those pairs are compared that are still in different groups,
with longer signatures of single bits, so that near misses drop out at once, and
each pair only at the first key it shares. All links are confirmed on the full
shingle sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.components import connected_components
from bizlytics.llm.text import mix, passing_tables, slices, stored, with_row_key, word_hashes
from bizlytics.sources.sinks import materialise
from bizlytics.sources.tables import read_table

CHUNKS, CHUNK = 12, 5
PLACES = CHUNKS * CHUNK
PLACE_BITS = 12  # kept of each minhash; a chunk fits into a 64-bit number
LOWEST_BITS = sum(1 << PLACE_BITS * i for i in range(CHUNK))
LEAST_EQUAL = 31  # equal minhashes of 60; a pair at 0.8 has fewer once in a million
BITS = 2048  # of the long signatures; a pair at 0.8 differs in 205
MOST_DIFFERENT = 273  # bits; such a pair differs in more once in a million
BROADCAST_ROWS = 500_000  # text keys (16 bytes each) sent to all tasks
NUMBERS = np.random.default_rng(11).integers(0, 2**63, 256 + BITS, np.uint64) * 2 + 1


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words, A-Z in
    lower case. A shorter text is one shingle; one without words has none."""
    ids = word_hashes(text.lower())
    width = min(words, len(ids))
    if not width:
        return ids
    parts = [ids[i:len(ids) - width + 1 + i] * NUMBERS[i + 1] for i in range(width)]
    return np.unique(mix(sum(parts[1:], parts[0]) + np.uint64(width)))


def signature(items: np.ndarray, factors: np.ndarray = NUMBERS[64:64 + PLACES]) -> np.ndarray:
    """Smallest value of the items under each of the hash functions."""
    return np.minimum.reduce([(items[i:i + 512, None] * factors).min(axis=0)
                              for i in range(0, len(items), 512)])


def index_keys(places: np.ndarray) -> np.ndarray:
    """The 60 keys of each signature: every chunk without each of its places."""
    parts = places * NUMBERS[128:128 + PLACES]
    chunks = parts.reshape(-1, CHUNKS, CHUNK)
    rest = chunks.sum(axis=2, keepdims=True) - chunks
    return mix(rest.reshape(-1, PLACES) + NUMBERS[190:190 + PLACES])


def sketch(documents: DataFrame, words: int) -> DataFrame:
    """Number of shingles, digest of the set, keys and packed signature."""
    def run(batches):
        for batch, texts in slices(batches, "text"):
            sets = [shingles(t, words) for t in texts]
            places = np.zeros((len(sets), PLACES), np.uint64)
            for row, items in zip(places, sets):
                if len(items):
                    row[:] = signature(items) >> 16 & (1 << PLACE_BITS) - 1
            keys = index_keys(places).view(np.int64).ravel()
            shifts = np.arange(CHUNK, dtype=np.uint64) * PLACE_BITS
            chunks = (places.reshape(-1, CHUNK) << shifts).sum(axis=1).view(np.int64)
            listed = lambda values, n: pa.ListArray.from_arrays(
                pa.array(np.arange(0, len(values) + 1, n), pa.int32()), pa.array(values))
            columns = {c: batch.column(c) for c in ("row_key", "id", "text_key")}
            yield pa.record_batch(columns | {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "keys": listed(keys, PLACES), "signature": listed(chunks, CHUNKS)})

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"row_key long, id {kind}, text_key string, n_shingles long, "
                                     "set_key binary, keys array<long>, signature array<long>")


def errors(difference: Column) -> Column:
    """Number of places with a bit set in the exclusive or of two chunks."""
    for shift in (6, 3, 1, 1):  # gathers the bits of each place in its lowest one
        difference = difference.bitwiseOR(F.shiftrightunsigned(difference, shift))
    return F.bit_count(difference.bitwiseAND(F.lit(LOWEST_BITS)))


def differences(a: str, b: str) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def equal_places(a: str, b: str) -> Column:
    """Equal minhashes of two signatures."""
    return F.lit(PLACES) - F.aggregate(differences(a, b), F.lit(0), lambda n, d: n + errors(d))


def first_shared(place: str, a: str, b: str) -> Column:
    """Whether two signatures that share the key of ``place`` share none before it.
    Equal chunks share all their keys, chunks with one error only that without it."""
    chunk = F.floor(F.col(place) / CHUNK).cast("int")
    before = F.exists(F.slice(differences(a, b), F.lit(1), chunk), lambda d: errors(d) <= 1)
    same = F.element_at(a, chunk + 1) == F.element_at(b, chunk + 1)
    return ((F.col(place) % CHUNK == 0) | ~same) & ~before


def similar_sizes(a: str, b: str, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def texts_of(nodes: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the given classes, for each copy of a text."""
    wanted = materialise(classes.select("node", "text_key").join(nodes.distinct(), "node"))
    few = wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return (documents.select("text_key", "text")
            .join(F.broadcast(wanted) if few else wanted, "text_key").select("node", "text"))


def long_signatures(texts: DataFrame, words: int) -> DataFrame:
    """A bit for each of ``BITS`` minhashes, as the long columns bits0, bits1, ..."""
    columns = [f"bits{i}" for i in range(BITS // 64)]

    def run(batches):
        for batch, own in slices(batches, "text"):
            bits = np.empty((len(own), BITS // 8), np.uint8)
            for row, text in zip(bits, own):  # packed at once, at a 64th of the minima's size
                row[:] = np.packbits((signature(shingles(text, words), NUMBERS[256:]) >> 20).astype(np.uint8) & 1)
            bits = bits.view(np.int64)
            yield pa.record_batch([batch.column("node"), *map(pa.array, bits.T.copy())], ["node", *columns])

    made = texts.mapInArrow(run, "node long, " + ", ".join(f"{c} long" for c in columns))
    return stored(made, "long-signatures").dropDuplicates(["node"])


def confirm(pairs: DataFrame, classes: DataFrame, documents: DataFrame, words: int,
            percent: int) -> DataFrame:
    """Those pairs of classes whose full shingle sets are similar enough."""
    pairs = materialise(pairs)

    def run(batches):
        for batch, texts in slices(batches, "text"):
            sets = [shingles(t, words).view(np.int64) for t in texts]
            yield pa.record_batch({"node": batch.column("node"), "items": pa.array(sets, pa.list_(pa.int64()))})

    # Each side is reduced on its own, before any shuffle of a row for each pair.
    nodes = pairs.select(F.col("a").alias("node")).distinct().union(pairs.select("b").distinct())
    texts = texts_of(nodes, classes, documents)
    # Copies of a text give the same set; one of them is enough.
    sets = stored(texts.mapInArrow(run, "node long, items array<long>"), "shingle-sets").dropDuplicates(["node"])
    side = lambda name: sets.select(F.col("node").alias(name), F.col("items").alias(f"{name}_items"))
    both = F.size(F.array_intersect("a_items", "b_items"))
    union = F.size("a_items") + F.size("b_items") - both
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(both * 100 >= union * percent).select("a", "b"))


def find_near_copies(documents: DataFrame, words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, n_shingles, component_id and kept of every document.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or more
    are linked; component_id is the smallest id that links lead to, and kept
    tells whether that is the document itself. A text that is null or has no
    word is linked with nothing. A null id is never smallest unless all are
    null. Repeated rows each get a result row. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    documents = documents.select(
        F.col(id_col).alias("id"), text.alias("text"),
        F.concat_ws(" ", F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("text_key"))
    rows = stored(sketch(with_row_key(documents), words), "shingle-sketches")
    members = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("row_key").alias("node"))
    members = materialise(members)
    classes = rows.join(members.select("node"), F.col("row_key") == F.col("node"))

    entries = classes.select("node", "n_shingles", F.posexplode("keys").alias("place", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    entries = stored(entries.join(shared, "key"), "shared-keys")
    # The text that copies were made from shares more keys with them than they do
    # with each other, so it is the best one to compare all of a bucket with.
    shares = entries.groupBy("node").agg(F.sum("n").alias("shares"))
    first = (entries.join(shares, "node").groupBy("key")
             .agg(F.max(F.struct("shares", "node")).alias("first")).select("key", "first.node"))
    signatures = classes.select("node", "n_shingles", "signature")

    def look_up(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.join(signatures.select(F.col("node").alias(name), F.col("n_shingles").alias(f"{name}_n"),
                                            F.col("signature").alias(f"{name}_sig")), name)

    alike = (similar_sizes("a_n", "b_n", percent)
             & (equal_places("a_sig", "b_sig") >= LEAST_EQUAL))
    stars = (entries.join(first.withColumnRenamed("node", "a"), "key").where("a <> node")
             .select("a", F.col("node").alias("b")).distinct())
    stars = look_up(look_up(stars, "a"), "b").where(alike).select("a", "b")
    links = materialise(confirm(stars, classes, documents, words, percent))
    groups = materialise(connected_components(links))

    # Buckets that still hold several groups: compare across the groups.
    placed = (entries.join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    mixed = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    open_ = materialise(placed.join(mixed, "key").select("key", "place", "node", "component", "n_shingles"))
    bits = long_signatures(texts_of(open_.select("node"), classes, documents), words)
    open_ = open_.join(bits.join(signatures.select("node", "signature"), "node"), "node")
    side = lambda name: open_.withColumnsRenamed({c: f"{name}_{c}" for c in open_.columns if c != "key"})
    different = sum((F.bit_count(F.col(f"a_bits{i}").bitwiseXOR(F.col(f"b_bits{i}")))
                     for i in range(BITS // 64)), F.lit(0))
    across = (side("a").join(side("b"), "key")
              .where((F.col("a_node") < F.col("b_node")) & (F.col("a_component") != F.col("b_component"))
                     & similar_sizes("a_n_shingles", "b_n_shingles", percent) & (different <= MOST_DIFFERENT)
                     & first_shared("a_place", "a_signature", "b_signature"))
              .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    links = links.union(confirm(across, classes, documents, words, percent))
    groups = materialise(connected_components(links))

    placed = rows.join(members, "set_key", "left").join(groups, "node", "left")
    # Rows without a word stand alone: their own number, which no class has.
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).otherwise(F.col("row_key"))
    placed = placed.select("id", "n_shingles", group.alias("group"))
    least = placed.groupBy("group").agg(F.min("id").alias("component_id"))
    return (placed.join(least, "group")
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``documents`` with one row of each group: that with the smallest id, and of
    equal ids the first. A null id comes last. All columns stay as they are."""
    # Written once with their numbers, so that these hold for whatever made the rows.
    numbered = stored(with_row_key(documents.select(F.struct("*").alias("document"))), "numbered-documents")
    own_id = F.col("document")[id_col]
    place = F.struct(own_id.isNull().alias("no_id"), own_id.alias("id"), F.col("row_key").alias("row"))
    with passing_tables(documents.sparkSession):
        found = find_near_copies(numbered.select(place.alias("id"), F.col("document")[text_col].alias("text")),
                                 id_col="id", text_col="text", **options)
        dropped = materialise(found.where("not kept").select(F.col("id.row").alias("row_key")))
    few = dropped.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return numbered.join(F.broadcast(dropped) if few else dropped, "row_key", "left_anti").select("document.*")


def near_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of a data folder that share four-word shingles."""
    return find_near_copies(read_table(spark, folder, "documents"), words=4)
