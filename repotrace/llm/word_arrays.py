"""Texts as arrays of word numbers, for operators that work on whole batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


@dataclass
class WordArrays:
    """The words of some texts in order. ``codes`` numbers equal words alike, ``doc`` is the
    row of each word and ``first`` the position of each row's first word (one more at the end)."""

    codes: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    distinct: pa.Array


def chunks(text: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``size`` bytes; a longer text is a run alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(text):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield text.slice(start, stop - start)
        start = stop


def word_arrays(text: pa.Array) -> WordArrays:
    """Split at ASCII white space. NULL and blank texts have no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(text, ""))
    words, doc = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    full = pc.greater(pc.binary_length(words), 0)
    if not pc.all(full).as_py():
        words, doc = words.filter(full), doc[full.to_numpy(zero_copy_only=False)]
    coded = words.dictionary_encode()
    first = np.zeros(len(text) + 1, np.int64)
    np.cumsum(np.bincount(doc, minlength=len(text)), out=first[1:])
    return WordArrays(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), doc, first,
                      coded.dictionary)


ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over the whole number."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """ODD to the powers 0 to n - 1, modulo 2 to the 64th."""
    out = np.full(n, ODD)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every process."""
    raw = pc.binary_join_element_wise(words, "\x01", "").cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat(data * powers(int(sizes.max()))[place], starts))
