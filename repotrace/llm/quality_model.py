"""A quality classifier with supervised subword embeddings.

Every word stands for itself and for its character n-grams; each of these has a learned vector
in a table of hashed rows. A document is the average of its vectors, and a softmax layer turns
that into a probability. Training is stochastic gradient descent over a bounded sample of
labelled documents on the driver. As the layers are linear, scoring needs one number for each
table row, which is what the executors receive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.llm.common import documents
from repotrace.llm.word_arrays import ODD, WordArrays, chunks, mixed, powers, word_arrays

NGRAMS = (2, 3, 4)
# scoring holds some fifty times this in arrays, in every Python worker
CHUNK_BYTES = 1 << 20


def subwords(words: pa.Array, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """(word, table row) of every feature of some words: the word itself and the n-grams of its
    UTF-8 bytes between a start and an end mark."""
    raw = pc.binary_join_element_wise("\x02", words, "\x03", "").cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64)
    offsets = offsets - offsets[0]
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    left = offsets[1:][owner] - np.arange(len(data))
    power = powers(int(np.diff(offsets).max()))[np.arange(len(data)) - offsets[owner]]
    whole = np.add.reduceat((data + np.uint64(1)) * power, offsets[:-1])
    who, what = [np.arange(len(words))], [mixed(whole)]
    h = data + np.uint64(1)
    for n in range(2, max(NGRAMS) + 1):
        h = h[:-1] * ODD + data[n - 1:] + np.uint64(1)
        if n in NGRAMS:
            inside = np.flatnonzero(left[:len(h)] >= n)
            who.append(owner[inside])
            what.append(mixed(h[inside] + np.uint64(n)))
    return np.concatenate(who), (np.concatenate(what) % np.uint64(rows - 1)).astype(np.int64) + 1


def repeats_previous(words: WordArrays) -> np.ndarray:
    """Words equal to the word before them; they add the feature of table row 0."""
    same = np.zeros(len(words.codes), bool)
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (words.doc[1:] == words.doc[:-1])
    return same


@dataclass
class QualityModel:
    """``margin`` is each table row's share in the logit of label 1, ``bias`` the constant,
    ``examples`` the number of documents learned from."""

    margin: np.ndarray
    bias: float
    examples: int = 0

    def score(self, text: pa.Array) -> np.ndarray:
        words = word_arrays(text)
        total, count = np.zeros(len(text)), np.zeros(len(text))
        if len(words.codes):
            who, row = subwords(words.distinct, len(self.margin))
            n = len(words.distinct)
            value = np.bincount(who, self.margin[row], n)[words.codes]
            again = repeats_previous(words)
            total = np.bincount(words.doc, value + again * self.margin[0], len(text))
            count = np.bincount(words.doc, np.bincount(who, minlength=n)[words.codes] + again,
                                len(text))
        return 1 / (1 + np.exp(-(self.bias + total / np.maximum(count, 1))))


def train(text: pa.Array, labels: np.ndarray, rows: int = 1 << 16, size: int = 8,
          passes: int = 5, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit the vectors and the softmax layer by stochastic gradient descent, one document a
    step. With no labelled documents the model scores everything 0.5."""
    rng = np.random.default_rng(seed)
    examples, at = [], 0
    for run in chunks(text, CHUNK_BYTES):
        words = word_arrays(run)
        if len(words.codes):
            who, row = subwords(words.distinct, rows)
            order = np.argsort(who, kind="stable")
            row, again = row[order], repeats_previous(words)
            # row[by[w]:by[w + 1]] are the features of distinct word w
            by = np.searchsorted(who[order], np.arange(len(words.distinct) + 1))
            for i in range(len(run)):
                lo, hi = words.first[i], words.first[i + 1]
                if hi > lo:
                    codes, times = np.unique(words.codes[lo:hi], return_counts=True)
                    spans = by[codes + 1] - by[codes]
                    inner = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
                    features = row[np.repeat(by[codes], spans) + inner]
                    features = np.append(features, 0)
                    weights = np.append(np.repeat(times, spans), again[lo:hi].sum())
                    features, where = np.unique(features, return_inverse=True)
                    weights = np.bincount(where, weights)
                    examples.append((features.astype(np.int32),
                                     (weights / weights.sum()).astype(np.float32),
                                     int(labels[at + i])))
        at += len(run)
    table = rng.uniform(-1 / size, 1 / size, (rows, size)).astype(np.float32)
    out, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, passes * len(examples)), 0
    for _ in range(passes):
        for k in rng.permutation(len(examples)):
            features, weights, label = examples[k]
            step = rate * (1 - done / steps)
            vectors = table[features]
            hidden = weights @ vectors
            logit = hidden @ out + bias
            p = np.exp(logit - logit.max())
            p /= p.sum()
            p[label] -= 1
            # a document's features share its gradient by weight, scaled to the vector count
            back = out @ p
            table[features] = vectors - step * np.outer(weights / weights.max(), back)
            out -= step * np.outer(hidden, p)
            bias -= step * 0.1 * p
            done += 1
    return QualityModel((table @ (out[:, 1] - out[:, 0])).astype(np.float64),
                        float(bias[1] - bias[0]), len(examples))


def held_out(doc_id) -> F.Column:
    """One document in four is never trained on: crc32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 3_000,
                      sample_chars: int = 15_000_000) -> QualityModel:
    """Train on at most ``sample_rows`` labelled documents with at most ``sample_chars``
    characters together, taken in the order of a hash of the id; a text that no longer fits is
    left out, and later ones that fit are taken. Held-out documents, NULL labels and NULL texts are
    left out. ``docs`` has (doc_id, text), ``labels`` (doc_id,
    quality); nothing else is read."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select(
        "doc_id", "quality").distinct()
    chosen = known.orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows)
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id")
            .select(F.xxhash64("doc_id").alias("k"), "text", "quality"))
    sizes = rows.groupBy("k", F.length("text").alias("n")).count().orderBy("k", "n").collect()
    taken, fitting = 0, []
    for k, n, times in sizes:
        if taken + n * times <= sample_chars:
            taken += n * times
            fitting.append((k, n))
    if len(fitting) < len(sizes):
        fits = docs.sparkSession.createDataFrame(fitting, "k long, n int")
        rows = rows.withColumn("n", F.length("text")).join(
            F.broadcast(fits), ["k", "n"], "left_semi").select("k", "text", "quality")
    sample = rows.toArrow().combine_chunks().sort_by([("k", "ascending"), ("text", "ascending")])
    text = sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string())
    if isinstance(text, pa.ChunkedArray):
        text = pa.concat_arrays(text.chunks)
    return train(text, sample["quality"].to_numpy())


def score_quality(df: DataFrame, model: QualityModel, threshold: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, score, predicted) for each input row. The score is the probability of
    label 1, from the text alone; NULL and blank texts get the model's constant. Other columns
    are ignored, whatever their names; repeated rows give repeated results."""
    shared = df.sparkSession.sparkContext.broadcast((model.margin.astype(np.float32), model.bias))

    def run(batches):
        fitted = QualityModel(*shared.value)
        for batch in batches:
            parts = [fitted.score(text) for text in chunks(batch.column(1), CHUNK_BYTES)]
            score = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score, pa.float64()),
                 pa.array((score >= threshold).astype(np.int32))], [id_col, "score", "predicted"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, score double, predicted int")


def drop_low_quality(df: DataFrame, model: QualityModel, threshold: float = 0.7,
                     text_col: str = "text") -> DataFrame:
    """The input rows whose text scores ``threshold`` or more, with all their columns. A model that
    had nothing to learn from rejects nothing."""
    if not model.examples:
        return df
    shared = df.sparkSession.sparkContext.broadcast((model.margin.astype(np.float32), model.bias))
    column = df.columns.index(text_col)

    def run(batches):
        fitted = QualityModel(*shared.value)
        for batch in batches:
            at = 0
            for text in chunks(batch.column(column), CHUNK_BYTES):
                yield batch.slice(at, len(text)).filter(pa.array(fitted.score(text) >= threshold))
                at += len(text)

    return df.mapInArrow(run, df.schema)


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the labelled documents that are not held out, and score every document."""
    docs = documents(spark, folder)
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
