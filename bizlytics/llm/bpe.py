"""Byte-level BPE encoding and decoding of whole texts.

Encoding speculates and verifies. Words that were not seen before are joined and
cut greedily into the longest vocabulary entries in one pass. Such a proposal is
the true encoding exactly when every two neighbouring tokens would stay apart if
BPE merged their bytes, which one vectorised check decides for all neighbours at
once. Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import itertools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlytics.llm.text import slices
from bizlytics.llm.token_counts import tokenizer_text
from bizlytics.sources.tables import read_table

NEVER = np.iinfo(np.int32).max
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The split pattern for text of Latin letters, with their classes spelt out, which
# the faster regular expressions can handle; any other text needs Unicode tables.
LETTER, NUMBER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", r"0-9\xb2\xb3\xb9\xbc-\xbe"
SPLIT = (r" ?[{L}]+| ?[{N}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+")
LATIN = re.compile(r"[\x00-\u024f\u2010-\u2027]*")
LATIN_SPLIT = re.compile(SPLIT.format(L=LETTER, N=NUMBER, S=SPACE))
MEMO_WORDS = 150_000  # encoded words that a task remembers
MEMO_CHARS = 100  # longest word remembered
SHORT_WORD = 24  # bytes; longer words are merged one by one


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if
    visible, else one from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def token_table(spec: dict) -> list[bytes]:
    """The bytes of every token of a vocabulary file, by id."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokens = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    tokens.update((t["id"], t["content"].encode()) for t in spec["added_tokens"])
    return [tokens.get(i, b"") for i in range(max(tokens) + 1)]


class BytePairCodec:
    """Encoder and decoder of one byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        from tokenizers import pre_tokenizers

        spec = json.loads(tokenizer_json)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = token_table(spec)
        size = len(self.token_bytes)
        self.special_split = self.special and re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.library_split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

        # Which two tokens each token was merged from, and when (-1: a byte).
        self.rank = np.full(size, -1, np.int32)
        self.left, self.right = np.zeros((2, size), np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        twice = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            pair, made = (vocab[a], vocab[b]), vocab[a + b]
            self.merges[pair] = rank, made
            if self.rank[made] >= 0:
                twice.append(made)
            else:
                self.rank[made], self.left[made], self.right[made] = rank, *pair
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.size, self.pair_keys = size, keys[order]
        self.pair_ranks = np.array([r for r, _ in self.merges.values()], np.int32)[order]
        self.made = np.array([made for _, made in self.merges.values()], np.int64)

        # A token is sound if BPE makes it from its own bytes.
        made = np.flatnonzero(self.rank >= 0)
        apart = self.stay_apart(self.left[made], self.right[made], whole=False)
        self.sound = np.ones(size, bool)
        self.sound[twice] = False
        for i, ok in sorted(zip(made.tolist(), apart.tolist()), key=lambda x: self.rank[x[0]]):
            self.sound[i] &= ok and self.sound[self.left[i]] and self.sound[self.right[i]]

        self.longest = ahocorasick.Automaton()
        for i in vocab.values():
            self.longest.add_word(self.token_bytes[i].decode("latin-1"), i)
        self.longest.make_automaton()
        self.byte_ids = [vocab[c] for c in byte_characters()]
        self.memo: dict[str, bytes] = {}
        self.known_pairs = np.zeros(0, np.int64)
        self.known_apart = np.zeros(0, bool)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, whole: bool = True) -> np.ndarray:
        """For pairs of tokens: does BPE leave the border between them closed?

        Takes back the merges that made both tokens, latest first, and looks at
        the two pieces that meet at the border each time. They would have merged
        if their own merge comes before the one that used up either piece.
        ``whole=False`` leaves out the merge of the two whole tokens.
        """
        a, b, apart = a.copy(), b.copy(), np.ones(len(a), bool)
        a_used, b_used = np.full((2, len(a)), NEVER, np.int64)
        live = np.arange(len(a))
        while live.size:
            if whole:
                merge = self.merge_rank(a[live], b[live])
                joined = (merge < a_used[live]) & (merge <= b_used[live])
                apart[live[joined]] = False
                live = live[~joined]
            whole = True
            made_a, made_b = self.rank[a[live]], self.rank[b[live]]
            more = (made_a >= 0) | (made_b >= 0)
            live, made_a, made_b = live[more], made_a[more], made_b[more]
            # Equal merges run from left to right, so the right one is taken back first.
            first = made_a > made_b
            i, j = live[first], live[~first]
            a_used[i], b_used[j] = made_a[first], made_b[~first]
            a[i], b[j] = self.right[a[i]], self.left[b[j]]
        return apart

    def pairs_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``stay_apart`` with results remembered for pairs seen before."""
        keys, back = np.unique(a * self.size + b, return_inverse=True)
        if not keys.size:
            return np.zeros(0, bool)
        new = keys[~np.isin(keys, self.known_pairs, assume_unique=True)]
        if new.size:
            if len(self.known_pairs) > 1_000_000:
                self.known_pairs, new = np.zeros(0, np.int64), keys
                self.known_apart = np.zeros(0, bool)
            pairs = np.concatenate([self.known_pairs, new])
            apart = np.concatenate([self.known_apart,
                                    self.stay_apart(new // self.size, new % self.size)])
            order = np.argsort(pairs, kind="stable")
            self.known_pairs, self.known_apart = pairs[order], apart[order]
        return self.known_apart[np.searchsorted(self.known_pairs, keys)][back]

    def merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (b >= 0), self.pair_ranks[at], NEVER)

    def merge_short(self, words: list[bytes]) -> list[bytes]:
        """Plain BPE on many short words at once: in every round each word
        applies its earliest merge, the leftmost of equal ones."""
        size = np.array([*map(len, words)])
        width = size.max() + 1
        ids = np.full((len(words), width), -1, np.int64)
        ids[np.arange(width) < size[:, None]] = np.array(self.byte_ids)[
            np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.merge_rank(ids[:, :-1], ids[:, 1:])
        out, live, columns = np.zeros_like(ids), np.arange(len(words)), np.arange(width)
        while live.size:
            rows = np.arange(len(live))
            at = ranks.argmin(axis=1)
            rank = ranks[rows, at]
            done = rank == NEVER
            if done.any():
                out[live[done]] = ids[done]
                live, ids, ranks, at, rank = (x[~done] for x in (live, ids, ranks, at, rank))
                rows = rows[:len(live)]
            if not live.size:
                break
            ids[rows, at] = self.made[rank]
            shift = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids = np.take_along_axis(ids, shift, axis=1)
            ranks = np.take_along_axis(ranks, np.minimum(shift[:, :-1], width - 2), axis=1)
            ids[:, -1], ranks[:, -1] = -1, NEVER
            ranks[rows, at] = self.merge_rank(ids[rows, at], ids[rows, at + 1])
            inner = rows[at > 0]
            before = at[inner] - 1
            ranks[inner, before] = self.merge_rank(ids[inner, before], ids[inner, before + 1])
        return [row[:n].tobytes() for row, n in zip(out.astype(np.int32), (out >= 0).sum(axis=1))]

    def merge_long(self, word: bytes) -> bytes:
        """The same for one word of any length, with a queue of merges."""
        ids = [self.byte_ids[b] for b in word]
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = []

        def offer(i, j):
            if i >= 0 and j >= 0 and (merge := self.merges.get((ids[i], ids[j]))):
                heapq.heappush(queue, (merge[0], i, merge[1], ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while queue:
            _, i, made, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue  # an earlier merge used up one of the two
            ids[i], ids[j] = made, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i, after[i])
            offer(before[i], i)
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Token ids, as int32 bytes, of words that the split pattern made."""
        raw = [w.encode() for w in words]
        joined = "\u0100".join([*[r.decode("latin-1") for r in raw], ""])
        found = np.fromiter(itertools.chain.from_iterable(self.longest.iter_long(joined)),
                            np.int64).reshape(-1, 2)
        ends, ids = found[:, 0], found[:, 1]
        word_ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)) + 1)
        word_of = np.searchsorted(word_ends, ends, "right")
        bounds = np.searchsorted(word_of, np.arange(len(raw) + 1))
        near = np.flatnonzero(word_of[1:] == word_of[:-1])
        wrong = near[~self.pairs_apart(ids[near], ids[near + 1])]
        failed = np.union1d(word_of[wrong], word_of[~self.sound[ids]])
        flat, cuts = ids.astype(np.int32).tobytes(), (bounds * 4).tolist()
        encoded = {w: flat[s:e] for w, s, e in zip(words, cuts, cuts[1:])}
        short = [i for i in failed.tolist() if len(raw[i]) <= SHORT_WORD]
        if short:
            encoded.update(zip([words[i] for i in short], self.merge_short([raw[i] for i in short])))
        encoded.update((words[i], self.merge_long(raw[i]))
                       for i in failed.tolist() if len(raw[i]) > SHORT_WORD)
        return encoded

    def split_text(self, text: str) -> list[str]:
        if text.isascii() or LATIN.fullmatch(text):
            return LATIN_SPLIT.findall(text)
        return [text[s:e] for _, (s, e) in self.library_split(text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as int32 bytes."""
        words = []
        for text in texts:
            if self.special and any(s in text for s in self.special):
                parts = self.special_split.split(text)
                words.append([w for p in parts for w in
                              ([p] if p in self.special else self.split_text(p))])
            else:
                words.append(self.split_text(text))
        memo = self.memo
        if len(memo) > MEMO_WORDS:
            memo.clear()
        memo.update((s, np.int32(i).tobytes()) for s, i in self.special.items())
        new = [*set().union(*words).difference(memo)]
        if new:
            memo.update(self.encode_words(new))
        ids = [b"".join(map(memo.__getitem__, ws)) for ws in words]
        for word in new:
            if len(word) > MEMO_CHARS:
                del memo[word]
        return ids


def encode(documents: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Id and token ids (``ids``) of every document, one row per input row.

    A null text counts as empty and has no tokens. Special strings inside a text
    become their special token; none are added. Other columns are ignored.
    """
    def run(batches):
        codec = BytePairCodec(tokenizer_json)
        for batch, texts in slices(batches, "text", 1 << 20):
            encoded = codec.encode([t.decode("utf-8", "replace") for t in texts])
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            values = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.record_batch({"id": batch.column("id"), "ids": ids})

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
           ids_col: str = "ids") -> DataFrame:
    """``id_col``, ``ids_col`` and the ``text`` that the ids stand for, special
    tokens included. Null ids give an empty text; bytes that are not UTF-8 are
    replaced by U+FFFD."""
    def run(batches):
        tokens = token_table(json.loads(tokenizer_json))
        blob = np.frombuffer(b"".join(tokens), np.uint8)
        length = np.array([*map(len, tokens)], np.int64)
        start = np.cumsum(length) - length
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                lists = part.column("ids")
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                sizes = length[ids]
                ends = np.cumsum(sizes)
                data = blob[np.repeat(start[ids] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
                counts = [0 if n is None else n for n in lists.value_lengths().to_pylist()]
                cuts = np.concatenate([[0], ends])[np.cumsum([0, *counts])].tolist()
                texts = [data[s:e].decode("utf-8", "replace") for s, e in zip(cuts, cuts[1:])]
                yield pa.record_batch({"id": part.column("id"), "ids": lists,
                                       "text": pa.array(texts, pa.string())})

    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, ids array<int>, text string")
            .withColumnsRenamed({"id": id_col, "ids": ids_col}))


def round_trip(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids
    (decimal, joined by commas) and of the decoded text."""
    decoded = decode(encode(documents, tokenizer_json), tokenizer_json)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document of a data folder."""
    return round_trip(read_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"))
