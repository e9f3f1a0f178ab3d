"""Quality rules on repetition inside a document, from a suffix array over its words.

The suffixes of a batch of documents are sorted together by prefix doubling; a mark that
occurs once ends each document, so no match crosses documents. The common prefix of two
neighbours in that order bounds an interval of suffixes that share a repeated passage. The
longest repeat that starts at a word is its larger common prefix with either neighbour, and the
union of these spans is the part of the document that occurs more than once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from repotrace.llm.common import documents
from repotrace.llm.word_arrays import WordArrays, chunks, word_arrays

SYMBOLS = r"[#*$%&|<>]"


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions in suffix order, and for each depth 1, 2, 4 ... a rank by that many leading
    codes (equal where they are equal). The last code must occur once."""
    order = np.argsort(codes, kind="stable")
    ordered = codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, len(codes))))
    levels, depth = [rank], 1
    lone = new & np.append(new[1:], True)
    open_at = np.flatnonzero(~lone)
    while len(open_at):
        at = order[open_at]
        group = rank[at]
        key = group * len(codes) + rank[at + depth]
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[open_at] = at
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        rank = rank.copy()
        rank[at] = np.repeat(open_at[starts], np.diff(np.append(starts, len(at))))
        levels.append(rank)
        open_at = open_at[~(new & np.append(new[1:], True))]
        depth *= 2
    return order, levels


def longest_repeats(words: WordArrays) -> np.ndarray:
    """For each word, the length in words of the longest passage that starts there and also
    starts elsewhere in the same document."""
    n, docs = len(words.codes), len(words.first) - 1
    if not n:
        return np.zeros(0, np.int64)
    # number words anew in each document, and end each document with a mark of its own
    place = np.arange(n) + words.doc
    codes = np.empty(n + docs, np.int64)
    codes[place] = words.doc * np.int64(words.codes.max() + 1) + words.codes
    codes[words.first[1:] + np.arange(docs)] = -1 - np.arange(docs)
    order, levels = suffix_order(codes)
    p, q = order[:-1], order[1:]
    near = np.flatnonzero(levels[0][p] == levels[0][q])
    p, q = p[near], q[near]
    same = np.zeros(len(near), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        same += (levels[depth][p + same] == levels[depth][q + same]).astype(np.int64) << depth
    longest = np.zeros(n + docs, np.int64)
    np.maximum.at(longest, p, same)
    np.maximum.at(longest, q, same)
    return longest[place]


def covered(longest: np.ndarray, at_least: int, length: int | None = None) -> np.ndarray:
    """Which words lie in a repeated passage of ``at_least`` words; with ``length``, only that
    many words of each passage count."""
    starts = np.flatnonzero(longest >= at_least)
    edges = np.zeros(len(longest) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + (length or longest[starts]), -1)
    return np.cumsum(edges[:-1]) > 0


def _per_row(words: WordArrays, values: np.ndarray) -> np.ndarray:
    return np.bincount(words.doc, values, len(words.first) - 1).astype(np.int64)


def repetition_measures(
        text: pa.Array) -> tuple[dict[str, np.ndarray], WordArrays, np.ndarray]:
    """Word, symbol, line and repetition counts of each text; its words, and for each of them
    the longest repeat that starts there."""
    text = pc.fill_null(text, "")
    words = word_arrays(text)
    longest = longest_repeats(words)
    longest_of_row = np.zeros(len(text), np.int64)
    np.maximum.at(longest_of_row, words.doc, longest)
    lines = pc.split_pattern(text, "\n")
    row, lines = pc.list_parent_indices(lines), lines.flatten()
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    row = row.filter(full).to_numpy(zero_copy_only=False)
    lines = lines.filter(full).dictionary_encode()
    line = row * np.int64(len(lines.dictionary) + 1) + lines.indices.to_numpy(zero_copy_only=False)
    _, seen_first = np.unique(line, return_index=True)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_row(words, pc.utf8_length(words.distinct)
                               .to_numpy(zero_copy_only=False)[words.codes]),
        "n_symbols": pc.count_substring_regex(text, SYMBOLS).to_numpy(zero_copy_only=False),
        "n_dup_lines": (np.bincount(row, minlength=len(text))
                        - np.bincount(row[seen_first], minlength=len(text))),
        "n_repeat_words": _per_row(words, covered(longest, 3, 3)),
        "longest_repeat": longest_of_row,
    }, words, longest


def repetition_rules(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     passage: int = 8, max_covered: float = 0.3, max_longest: int = 60,
                     min_words: int = 50) -> DataFrame:
    """One row for each input row with its counts and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than half of the words lie in
    three-word windows that occur twice or more. ``kept`` also asks that repeated passages of
    ``passage`` words or more cover at most the share ``max_covered`` of the words, and that
    none is longer than ``max_longest`` words. NULL text has no words and fails. Other columns
    are ignored, whatever their names; repeated rows give repeated results.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        for batch in batches:
            at = 0
            for text in chunks(batch.column(1)):
                m, words, longest = repetition_measures(text)
                in_passage = _per_row(words, covered(longest, passage))
                failed = (m["n_words"] < min_words) | (
                    100 * m["n_repeat_words"] > 50 * m["n_words"])
                kept = (~failed & (in_passage <= max_covered * m["n_words"])
                        & (m["longest_repeat"] <= max_longest))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(text)),
                     *[pa.array(m[n], pa.int64()) for n in names], pa.array(failed),
                     pa.array(kept), pa.array(in_passage, pa.int64()),
                     pa.array(m["longest_repeat"], pa.int64())],
                    [id_col, *names, "base_failed", "kept", "n_passage_words", "longest_repeat"])
                at += len(text)

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names)
        + ", base_failed boolean, kept boolean, n_passage_words long, longest_repeat long")


def run_document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict of every document."""
    return repetition_rules(documents(spark, folder))
