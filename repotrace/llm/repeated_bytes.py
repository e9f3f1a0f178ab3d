"""Removing long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes has an anchor, the position of its smallest hashed sub-string;
equal windows have equal anchors. Neighbouring windows with one anchor form a stretch, so the
corpus becomes one narrow row for about a hundred bytes. Stretches that are equal as a whole are
repeats without a look at the text. Only stretches that share an anchor and differ, at the edges
of copied passages, are cut out and compared: their windows are put into suffix order by prefix
doubling, where every repeat stands beside a match. A passage with different text around it in very
many documents gives its anchor more stretches than one task can hold; their windows are hashed one
by one and counted by all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.llm.common import documents, hash_map, in_hash_map, small_side, written
from repotrace.llm.word_arrays import ODD, chunks, mixed, powers

# hashing takes some hundred times these bytes in every Python worker
BATCH_BYTES = 1 << 18
# sorting windows takes some hundred times their bytes
COMPARED_BYTES = 1 << 18
# an anchor with more different stretches than this is not compared in one task
CROWD = 1_000
_INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ODD and of its inverse, kept between batches."""
    if len(_tables.get("up", ())) < n:
        down = np.full(n, _INVERSE)
        down[:1] = 1
        _tables["up"], _tables["down"] = powers(n), np.multiply.accumulate(down)
    return _tables["up"], _tables["down"]


def _bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column in a row, and the offsets of its values."""
    raw = text.cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def stretches(text: pa.Array, length: int, part: int) -> tuple[np.ndarray, ...]:
    """(row, start, last, anchor, content): runs of windows with one anchor. ``start`` and
    ``last`` are the first and last window's positions, ``anchor`` the hash of the anchoring
    sub-string of ``part`` bytes, ``content`` a hash of all bytes of the run."""
    data, offsets = _bytes(text)
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    up, down = _powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:n], out=total[1:])
    h = mixed((total[part:] - total[:-part]) * down[:n - part + 1])
    # the low bits of each hash make room for its position, so a minimum tells both
    below = np.uint64((1 << int(n).bit_length()) - 1)
    low = (h & ~below) | np.arange(len(h), dtype=np.uint64)
    width, span = length - part + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    at = (low & below).astype(np.int64)
    row = np.repeat(np.arange(len(text)), np.diff(offsets))
    whole = np.flatnonzero(row[:len(at)] == row[length - 1:length - 1 + len(at)])
    at = at[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (at[1:] != at[:-1]) | (row[whole[1:]] != row[whole[:-1]])
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(whole))[:len(begin)] - 1
    start, last = whole[begin], whole[end]
    first = offsets[row[start]]
    return (row[start], start - first, last - first, h[at[begin]],
            mixed((total[last + length] - total[start]) * down[start]))


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows of ``length`` bytes (256 to 512) at ``starts`` occur at two or more
    of them. The positions are ranked by their first 8 bytes, then 16, 32 and so on, which
    sorts the windows like a suffix array; repeats are neighbours there."""
    padded = np.concatenate([data, np.zeros(512, np.uint8)])
    lead = np.zeros(len(data) + 256, np.uint64)
    for k in range(8):
        lead = (lead << np.uint64(8)) | padded[k:k + len(lead)]
    rank, depth = np.unique(lead, return_inverse=True)[1], 8
    while depth < 256:
        pair = rank[:-depth] * np.int64(len(rank)) + rank[depth:]
        rank, depth = np.unique(pair, return_inverse=True)[1], 2 * depth
        rank = np.concatenate([rank, np.zeros(depth // 2, np.int64)])
    key = rank[starts] * np.int64(len(rank)) + rank[starts + length - 256]
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice


def _runs(at: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive positions of one owner."""
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    return begin, np.append(begin[1:], len(at))[:len(begin)] - 1


def _parts(text: pa.Array, length: int) -> Iterator[tuple[int, int, pa.Array]]:
    """(first row, position, texts): a column in runs of about ``BATCH_BYTES``. A longer text comes in
    parts that overlap by ``length`` - 1 bytes, so every window lies in one part."""
    at = 0
    for run in chunks(text.cast(pa.binary()), BATCH_BYTES):
        size = pc.binary_length(run[0]).as_py() if len(run) == 1 else 0
        if size > 2 * BATCH_BYTES:
            data = memoryview(run[0].as_buffer())
            for start in range(0, size - length + 1, BATCH_BYTES):
                yield at, start, pa.array([bytes(data[start:start + BATCH_BYTES + length - 1])])
        else:
            yield at, 0, run
        at += len(run)


def _small_batches(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes in one column."""
    for batch in batches:
        at = 0
        for run in chunks(batch.column(column), size):
            yield batch.slice(at, len(run))
            at += len(run)


def _find_stretches(texts: DataFrame, length: int, part: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for at, position, text in _parts(batch.column(1), length):
                row, start, last, anchor, content = stretches(text, length, part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(text)).take(pa.array(row)),
                     pa.array(position + start, pa.int32()), pa.array(position + last, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    ["name", "start", "last", "anchor", "content"])

    return texts.select("name", "text").mapInArrow(
        run, "name struct<hash:long,size:int>, start int, last int, anchor long, content long")


def _cut_out(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each text's ``pieces``, an array of (anchor, start, last)."""
    def run(batches):
        for batch in _small_batches(batches, 1, BATCH_BYTES):
            names, anchors, starts, cut = [], [], [], []
            for i, (text, pieces) in enumerate(zip(batch.column(1), batch.column(2))):
                data = text.as_py().encode("utf-8")
                for p in pieces.as_py():
                    names.append(i)
                    anchors.append(p["anchor"])
                    starts.append(p["start"])
                    cut.append(data[p["start"]:p["last"] + length])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(names, pa.int64())), pa.array(anchors, pa.int64()),
                 pa.array(starts, pa.int32()), pa.array(cut, pa.binary())],
                ["name", "anchor", "start", "bytes"])

    return texts.select("name", "text", "pieces").mapInArrow(
        run, "name struct<hash:long,size:int>, anchor long, start int, bytes binary")


def _compare(cut: DataFrame, length: int) -> DataFrame:
    """(name, first, end): the bytes covered by windows that two stretches share. Rows come
    sorted by anchor; a batch ends between two anchors."""
    def matches(rows: pa.Table):
        rows = rows.combine_chunks()
        data, offsets = _bytes(rows["bytes"].chunk(0))
        windows = np.diff(offsets) - length + 1
        owner = np.repeat(np.arange(len(rows)), windows)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        twice = np.flatnonzero(repeated_windows(data, offsets[owner] + inner, length))
        owner, inner = owner[twice], inner[twice]
        begin, end = _runs(inner, owner)
        first = rows["start"].to_numpy()[owner[begin]]
        return pa.RecordBatch.from_arrays(
            [rows["name"].chunk(0).take(pa.array(owner[begin])),
             pa.array(first + inner[begin], pa.int32()),
             pa.array(first + inner[end] + length, pa.int32())], ["name", "first", "end"])

    def run(batches):
        held, size = [], 0
        for batch in _small_batches(batches, 3, COMPARED_BYTES):
            anchor = batch.column(1).to_numpy()
            before = held[-1].column(1)[-1].as_py() if held else None
            changes = np.flatnonzero(np.append(anchor[:1] != before, anchor[1:] != anchor[:-1]))
            if held and size >= COMPARED_BYTES and len(changes):
                held.append(batch.slice(0, changes[-1]))
                yield matches(pa.Table.from_batches(held))
                batch = batch.slice(changes[-1])
                held, size = [], 0
            held.append(batch)
            size += pc.sum(pc.binary_length(batch.column(3))).as_py() or 0
        if size:
            yield matches(pa.Table.from_batches(held))

    return (cut.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "name struct<hash:long,size:int>, first int, end int"))


def window_hashes(pieces: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """(row, position, one, two) of every window of some byte strings. The two hashes are
    independent, so together they stand for the window's bytes."""
    data, offsets = _bytes(pieces)
    up, down = _powers(len(data) + 1)
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(pieces)), windows)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at, hashes = offsets[owner] + inner, []
    for values in (np.arange(1, 257, dtype=np.uint64), mixed(np.arange(1, 257, dtype=np.uint64))):
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:len(data)], out=total[1:])
        hashes.append(mixed((total[at + length] - total[at]) * down[at]))
    return owner, inner, *hashes


def _count_windows(cut: DataFrame, length: int) -> DataFrame:
    """(name, first, end) like ``_compare``, for anchors of any number of stretches: equal windows
    meet by their hashes, which spread one anchor over all tasks."""
    def run(batches):
        for batch in _small_batches(batches, 3, BATCH_BYTES):
            owner, inner, one, two = window_hashes(batch.column(3), length)
            rows = pa.array(owner)
            start = batch.column(2).take(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), start,
                 pc.add(start, pa.array(inner.astype(np.int32))),
                 pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                ["name", "start", "at", "one", "two"])

    windows = cut.mapInArrow(run, "name struct<hash:long,size:int>, start int, at int, "
                                  "one long, two long")
    twice = written(windows.groupBy("one", "two").agg(F.count("*").alias("n"))
                    .where(F.col("n") > 1).select("one", "two"), "repeated-windows")
    # all windows of a stretch hold its anchor, so they overlap and cover one span
    return windows.join(small_side(twice), ["one", "two"], "left_semi").groupBy(
        "name", "start").agg(F.min("at").alias("first"), (F.max("at") + length).alias("end")).select(
        "name", "first", "end")


def _with_anchors(rows: DataFrame, side: DataFrame) -> DataFrame:
    """Stretches joined by anchor with a written table. Where the table is too large to broadcast, a bit
    map of its anchors keeps most other stretches out of the shuffle."""
    near = small_side(side)
    if near is side:
        bits = hash_map(side, "anchor")

        @F.pandas_udf("boolean")
        def listed(anchors: pd.Series) -> pd.Series:
            return pd.Series(in_hash_map(bits, anchors.to_numpy().view(np.uint64)))

        rows = rows.where(listed("anchor"))
    return rows.join(near, "anchor")


def _with_texts(texts: DataFrame, side: DataFrame, every_text: bool = False) -> DataFrame:
    """Texts joined by name with a written table, which has a name once. Where the table is too large to
    broadcast, a bit map of its names tells which texts must be shuffled; the others stay in place.
    ``every_text`` keeps texts without a match, with NULLs."""
    near, how = small_side(side), "left" if every_text else "inner"
    if near is not side:
        return texts.join(near, "name", how)
    bits = hash_map(side.select("name.hash"), "hash")

    @F.pandas_udf("boolean")
    def listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_hash_map(bits, hashes.to_numpy().view(np.uint64)))

    marked = texts.withColumn("listed", listed(F.col("name.hash")))
    met = marked.where("listed").drop("listed").join(side, "name", how)
    return met.unionByName(marked.where(~F.col("listed")).drop("listed"), allowMissingColumns=True
                           ) if every_text else met


def repeated_spans(texts: DataFrame, length: int = 400, part: int = 160) -> DataFrame:
    """(name, spans) for each text in which bytes are covered by a string of ``length`` bytes that
    also starts elsewhere. ``texts`` has (name, text), equal texts having equal names."""
    rows = written(_find_stretches(texts, length, part), "stretches")
    shared = written(rows.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ"))
        .where(F.col("n") > 1).select("anchor", "differ"), "anchors")
    rows = written(_with_anchors(rows, shared), "shared-stretches")
    whole = written(rows.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.first("differ").alias("differ"),
        F.min(F.struct("name", "start", "last")).alias("at")), "contents")
    equal = rows.join(small_side(whole.where(F.col("n") > 1).select("anchor", "content")),
                      ["anchor", "content"]).select(
        "name", F.col("start").alias("first"), (F.col("last") + length).alias("end"))
    pieces = written(whole.where("differ").groupBy("at.name").agg(F.collect_list(
        F.struct("anchor", "at.start", "at.last")).alias("pieces")), "pieces")
    # one text for each name is enough
    cut = _with_texts(texts, pieces)
    cut = written(_cut_out(cut, length).dropDuplicates(["name", "anchor", "start"]), "cuts")
    crowded = written(cut.groupBy("anchor").agg(F.count("*").alias("n"))
                      .where(F.col("n") > CROWD).select("anchor"), "crowded-anchors")
    found = equal.unionByName(_compare(
        cut.join(F.broadcast(crowded), "anchor", "left_anti").select(*cut.columns), length))
    if not crowded.isEmpty():
        found = found.unionByName(_count_windows(
            cut.join(F.broadcast(crowded), "anchor", "left_semi").select(*cut.columns), length))
    return found.distinct().groupBy("name").agg(
        F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))


def remove_repeats(df: DataFrame, length: int = 400, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_removed, n_spans, kept) for each input row. ``kept`` is what is left
    of the text's UTF-8 bytes without those that a string of ``length`` bytes covers which also
    starts anywhere else in the table, the same text included.

    Strings are judged on the input, so all copies go. NULL counts as empty. Rows with equal text
    have equal results, and are copies of each other. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    named = df.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "name", F.struct(F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size")))
    spans = written(repeated_spans(named.where(F.col("name.size") >= length), length), "repeats")

    def run(batches):
        for batch in _small_batches(batches, 1, BATCH_BYTES):
            out = []
            for text, own in zip(batch.column(1), batch.column(2)):
                data, kept, at, removed, runs = text.as_py().encode("utf-8"), [], 0, 0, 0
                last = -1
                for s in own.as_py() or ():
                    first, end = max(s["first"], at), s["end"]
                    if end > at:
                        runs += s["first"] > last
                        kept.append(data[at:first])
                        removed += end - first
                        at = last = end
                kept.append(data[at:])
                out.append((len(data), removed, runs, b"".join(kept)))
            sizes, removed, runs, kept = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = df.schema[id_col].dataType.simpleString()
    return _with_texts(named, spans, every_text=True).select("id", "text", "spans").mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def run_document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
