"""Words of text columns as 64-bit ids, for operators that count words or phrases.

A column's bytes are read in blocks of about a megabyte that end between two words, so memory
grows with the longest word, never with the longest text. A word's id is a hash of its bytes
with A-Z lower-cased; it is the same in every process, so tasks agree on it without sharing a
vocabulary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from repotrace.llm.word_arrays import ODD, mixed, powers

BLOCK_BYTES = 1 << 20
WHITE = b" \t\n\x0b\x0c\r"
_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)


@dataclass
class Block:
    """Some words in text order. ``joined`` tells that nothing but blanks lies between a word and
    the one before it, also when that one ended the previous block."""

    row: np.ndarray
    ids: np.ndarray
    joined: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def words(self, at: np.ndarray) -> pa.Array:
        """The lower-cased words at some positions."""
        sizes = self.end[at] - self.start[at]
        offsets = np.zeros(len(at) + 1, np.int32)
        np.cumsum(sizes, out=offsets[1:])
        place = np.arange(offsets[-1]) + np.repeat(self.start[at] - offsets[:-1], sizes)
        raw = (_LOWER[self.data[place]] - np.uint64(1)).astype(np.uint8)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(raw))


class WordReader:
    """Cuts text columns into blocks of words that ``blanks`` and ``breaks`` separate."""

    def __init__(self, blanks: bytes = WHITE, breaks: bytes = b"", size: int = BLOCK_BYTES):
        self.kind = np.zeros(256, np.uint8)
        self.kind[list(blanks)] = 1
        self.kind[list(breaks)] = 2
        self.size = size
        self._grow(size)

    def _grow(self, n: int) -> None:
        self.up = powers(n + 1)
        down = np.full(n + 1, _INVERSE)
        down[:1] = 1
        self.down = np.multiply.accumulate(down)

    def blocks(self, text: pa.Array) -> Iterator[Block]:
        """All words of a text column. NULL counts as empty."""
        raw = pc.fill_null(text, "").cast(pa.large_string())
        if not len(raw):
            return
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        if first == last:
            return
        data, offsets = np.frombuffer(raw.buffers()[2], np.uint8)[first:last], offsets - first
        at, row, open_ = 0, -1, False
        while at < len(data):
            stop = self._between_words(data, offsets, at + self.size)
            block = self._block(data[at:stop], offsets, at)
            if len(block.ids):
                block.joined[0] &= open_ and block.row[0] == row
                row = block.row[-1]
                open_ = not (self.kind[block.data[block.end[-1]:]] == 2).any()
                yield block
            elif (self.kind[block.data] == 2).any():
                open_ = False
            at = stop

    def _between_words(self, data: np.ndarray, offsets: np.ndarray, at: int) -> int:
        """The first position from ``at`` on that is not inside a word."""
        if at >= len(data):
            return len(data)
        stop = int(offsets[np.searchsorted(offsets, at)])
        width = 256
        while at < stop:
            free = np.flatnonzero(self.kind[data[at:min(at + width, stop)]])
            if len(free):
                return at + int(free[0])
            at, width = min(at + width, stop), 2 * width
        return stop

    def _block(self, data: np.ndarray, offsets: np.ndarray, at: int) -> Block:
        if len(data) >= len(self.up):
            self._grow(len(data))
        kind = self.kind[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 0
        edge = inside[1:] != inside[:-1]
        # a text that starts right after another text's last word parts two words
        cuts = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, at + len(data))] - at
        both = np.unique(cuts[inside[cuts] & inside[cuts + 1]])
        start = np.sort(np.concatenate([np.flatnonzero(edge & inside[1:]), both]))
        end = np.sort(np.concatenate([np.flatnonzero(edge & inside[:-1]), both]))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LOWER[data] * self.up[:len(data)], out=total[1:])
        ids = mixed((total[end] - total[start]) * self.down[start])
        row = np.searchsorted(offsets, start + at, "right") - 1
        joined = np.ones(len(ids), bool)
        if len(ids):
            breaks = np.cumsum(kind == 2)
            joined[1:] = (row[1:] == row[:-1]) & (breaks[start[1:]] == breaks[end[:-1] - 1])
            joined[0] = not breaks[start[0]]
        return Block(row, ids, joined, start, end, data)


def text_ids(texts: list[str]) -> np.ndarray:
    """A 64-bit number for each of some short texts, such as languages."""
    digests = {t: hashlib.blake2b(t.encode("utf-8"), digest_size=8).digest() for t in set(texts)}
    return np.frombuffer(b"".join([digests[t] for t in texts]), np.uint64)


class WordCounts:
    """Counts of words that a task has met, held up to ``most`` different words."""

    def __init__(self, most: int = 400_000):
        self.most = most
        self.held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
        self.rows = 0

    def add(self, block: Block, weights: np.ndarray) -> None:
        """Count a block's words; ``weights`` has one row for each word and one column for each
        count kept."""
        ids, first, which = np.unique(block.ids, return_index=True, return_inverse=True)
        sums = np.stack([np.bincount(which, weights[:, i], len(ids)) for i in range(weights.shape[1])], 1)
        self.held.append((ids, sums.astype(np.int64), block.words(first)))
        self.rows += len(ids)
        if self.rows > 2 * self.most:
            self.held = [self._merged()]
            self.rows = len(self.held[0][0])

    def full(self) -> bool:
        return self.rows > self.most and len(self.held) == 1

    def take(self) -> tuple[np.ndarray, np.ndarray, pa.Array] | None:
        """(ids, counts, words) met since the last call; None if there are none."""
        out = self._merged() if self.held else None
        self.held, self.rows = [], 0
        return out

    def _merged(self) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        ids, sums, words = zip(*self.held)
        unique, first, which = np.unique(np.concatenate(ids), return_index=True, return_inverse=True)
        order = np.argsort(which, kind="stable")
        starts = np.searchsorted(which[order], np.arange(len(unique)))
        return (unique, np.add.reduceat(np.concatenate(sums)[order], starts, axis=0),
                pa.concat_arrays(words).take(pa.array(first)))
