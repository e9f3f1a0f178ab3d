"""Byte-level byte-pair encoding with given ranks, and decoding.

A long word's merges are found with a segment tree over its byte positions. A leaf holds the rank
of the pair that starts there; an inner node the lowest rank below it, so the leftmost lowest
pair is one walk down from the root, and a merge changes three leaves. A word of n bytes takes
n log n steps, also when it is a megabyte long. For the usual short words a plain search of all
pairs is several times faster. Spark deals the texts out; the words that a Python worker has met
lately are remembered up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from repotrace.llm.common import documents
from repotrace.llm.pieces import parts
from repotrace.llm.word_arrays import chunks

# the split pattern that belongs to the rank files
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NONE = 1 << 62
REMEMBERED = 400_000
# up to so many bytes, searching all pairs for each merge is faster than keeping a tree
SHORT = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def merge_short_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_word`` in steps that grow with the square of the length."""
    rank = ranks.get
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [rank(word[i:i + 2], NONE) for i in range(len(word) - 1)]
    while pairs and (low := min(pairs)) != NONE:
        i = pairs.index(low)
        parts[i:i + 2] = [joined := parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = rank(joined + parts[i + 1], NONE)
        if i:
            pairs[i - 1] = rank(parts[i - 1] + joined, NONE)
    return [ranks[part] for part in parts]


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: merge the leftmost pair of lowest rank until none is left."""
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    if n <= SHORT:
        return merge_short_word(word, ranks)
    size = 1 << (n - 1).bit_length()
    tree = [NONE] * (2 * size)
    rank = ranks.get
    for i in range(n - 1):
        tree[size + i] = rank(word[i:i + 2], NONE)
    for i in range(size - 1, 0, -1):
        left, right = tree[2 * i], tree[2 * i + 1]
        tree[i] = left if left <= right else right
    # the live parts are a linked list over their first positions
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))

    while (low := tree[1]) != NONE:
        i = 1
        while i < size:
            i *= 2
            if tree[i] != low:
                i += 1
        i -= size
        gone = after[i]
        end = after[i] = after[gone]
        left = before[i]
        tree[size + gone] = NONE
        if end < n:
            before[end] = i
            tree[size + i] = rank(word[i:after[end]], NONE)
        else:
            tree[size + i] = NONE
        if left >= 0:
            tree[size + left] = rank(word[left:end], NONE)
        else:
            left = i
        # bring the three changed leaves' ancestors up to date; their paths soon meet
        a, b, c = size + left >> 1, size + i >> 1, size + gone >> 1
        while b:
            x, y = tree[2 * b], tree[2 * b + 1]
            tree[b] = x if x <= y else y
            if a != b:
                x, y = tree[2 * a], tree[2 * a + 1]
                tree[a] = x if x <= y else y
            if c != b:
                x, y = tree[2 * c], tree[2 * c + 1]
                tree[c] = x if x <= y else y
            a >>= 1
            b >>= 1
            c >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


class Encoder(dict):
    """Maps a text part to its ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {i: token for token, i in ranks.items()}
        self.older: dict[str, bytes] = {}

    def __missing__(self, part: str) -> bytes:
        packed = self.older.get(part)
        if packed is None:
            packed = self.merged(part)
        if len(part) <= 64:
            # parts that were not met since the last change are forgotten, the common ones stay
            if len(self) >= REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
            self[part] = packed
        return packed

    def merged(self, part: str) -> bytes:
        words = self.split(part)
        if words == [part]:
            ids = merge_word(part.encode("utf-8"), self.ranks)
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join([self[word] for word in words])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, parts(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_encoders: dict[tuple[str, str], Encoder] = {}


def _encoder(file_name: str, pattern: str) -> Encoder:
    """One encoder for each Python worker, kept between tasks."""
    if (file_name, pattern) not in _encoders:
        _encoders[file_name, pattern] = Encoder(read_ranks(SparkFiles.get(file_name)), pattern)
    return _encoders[file_name, pattern]


def ship(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(df: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """One row (id, ids, decoded) for each input row: the token ids of the whole text, and the
    bytes they decode to. NULL text counts as empty and has no ids. Other columns of the input
    are ignored, whatever their names; repeated rows give repeated results."""
    name = ship(df.sparkSession, ranks_path)

    def run(batches):
        encoder = _encoder(name, pattern)
        for batch in batches:
            at = 0
            # ids and bytes take several times the room of the text, so they leave in small batches
            for texts in chunks(batch.column(1)):
                ids, decoded = [], []
                for text in texts:
                    packed = encoder.encode(text.as_py() or "")
                    ids.append(np.frombuffer(packed, "<i4"))
                    decoded.append(encoder.decode(packed))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(decoded, pa.binary())], [id_col, "ids", "decoded"])
                at += len(texts)

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, ids array<int>, decoded binary")


def encoding_digests(df: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """One row (id, n_tokens, ids_sha256, decoded_sha256) for each input row: how many tokens
    its text has, and digests of the ids (little-endian unsigned 32-bit) and of the bytes
    they decode to. Only the digests leave the Python workers. NULL text counts as empty."""
    name = ship(df.sparkSession, ranks_path)

    def run(batches):
        encoder = _encoder(name, pattern)
        for batch in batches:
            counts, ids, decoded = [], [], []
            for text in batch.column(1):
                packed = encoder.encode(text.as_py() or "")
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(packed)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the 50k byte-level vocabulary."""
    return encoding_digests(documents(spark, folder),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
