"""Log probability of texts under a subword lattice.

The pieces come from an existing tokenizer vocabulary. A word can be cut into pieces in many ways;
its probability is the sum over all of them, found by a forward recursion over its bytes in log
space. Piece probabilities start from the order of the vocabulary's scores and are re-estimated on
the different words of the training texts by expected counts. A word that the training texts hold is
also a piece of its own, weighted by its count; together, the words' own pieces leave as much
probability to the others as new words took in training. A text's probability is the product over
its words and one end mark.

Work on texts follows the frequencies of words. A word that makes up one in ``HOT`` of all tokens or
more is looked up where the text is read; there can be ``HOT`` such words at most, whatever the size
of the corpus. All other words meet their scores in a join.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repotrace.llm.common import documents, written
from repotrace.llm.word_ids import WordCounts, WordReader

HOT = 1 << 22
# longer words are trained on in parts of this many bytes; they are scored whole
TRAINED_BYTES = 4096
TASK_WORDS = 50_000
LN10 = math.log(10)


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a sentencepiece file from best to worst score, A-Z lower-cased, with a blank for
    the mark of a word's start. All single bytes are among them, so every word can be cut."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    normal = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i)
                                                   or model.is_unknown(i) or model.is_unused(i))]
    normal.sort(key=model.get_score, reverse=True)
    texts = [model.id_to_piece(i).replace("▁", " ").encode("utf-8").lower() for i in normal]
    return list(dict.fromkeys(texts + [bytes([b]) for b in range(256)]))


def starting_scores(pieces: list[bytes]) -> np.ndarray:
    """Natural logs of probabilities that fall with the place in the vocabulary."""
    weights = 1 / np.arange(10, len(pieces) + 10)
    return np.log(weights / weights.sum())


class Lattice:
    """All ways to cut words into pieces."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.found = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(zip(pieces, scores.tolist())):
            self.found.add_word(piece.decode("latin-1"), (i, len(piece), score))
        self.found.make_automaton()

    def log_probability(self, word: bytes) -> float:
        """Natural log of the summed probability of all ways to cut one word."""
        text = " " + word.decode("latin-1")
        total = [0.0] + [-math.inf] * len(text)
        exp, log1p = math.exp, math.log1p
        for last, (_, size, score) in self.found.iter(text):
            new, old = total[last + 1 - size] + score, total[last + 1]
            total[last + 1] = (new + log1p(exp(old - new)) if new > old
                               else old + log1p(exp(new - old)))
        return total[-1]

    def add_expected(self, word: bytes, sums: list[float]) -> None:
        """Add how often each piece is expected in a word."""
        text = " " + word.decode("latin-1")
        ahead = [0.0] + [-math.inf] * len(text)
        exp, log1p = math.exp, math.log1p
        steps = []
        for last, (piece, size, score) in self.found.iter(text):
            new, old = ahead[last + 1 - size] + score, ahead[last + 1]
            ahead[last + 1] = (new + log1p(exp(old - new)) if new > old
                               else old + log1p(exp(new - old)))
            steps.append((last + 1 - size, last + 1, piece, score))
        # a piece's share: all ways to its start, times it, times all ways from its end
        behind = [0.0] * len(ahead)
        behind[-1] = 1.0
        whole = ahead[-1]
        for start, end, piece, score in reversed(steps):
            share = exp(ahead[start] + score - ahead[end]) * behind[end]
            behind[start] += share
            sums[piece] += share


def _expected_counts(words: DataFrame, pieces: list[bytes], scores: np.ndarray) -> np.ndarray:
    def run(batches):
        lattice, sums = Lattice(pieces, scores), [0.0] * len(pieces)
        for batch in batches:
            for word in batch.column(0).cast(pa.binary()).to_pylist():
                for at in range(0, len(word), TRAINED_BYTES):
                    lattice.add_expected(word[at:at + TRAINED_BYTES], sums)
        sums = np.array(sums)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sums[used])],
                                         ["piece", "n"])

    rows = (words.where("trained > 0").select("word").mapInArrow(run, "piece int, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(len(pieces))
    out[rows["piece"].to_numpy()] = rows["n"].to_numpy()
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """(id, word, n, trained) for every different word of (text, trains): occurrences in all texts
    and in those to train on."""
    def run(batches):
        reader, counts = WordReader(), WordCounts()

        def rows():
            ids, sums, words = counts.take()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids.view(np.int64)), words, pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                ["id", "word", "n", "trained"])

        for batch in batches:
            trains = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in reader.blocks(batch.column(0)):
                counts.add(block, np.stack([np.ones(len(block.row), np.int64), trains[block.row]], 1))
                if counts.full():
                    yield rows()
        if counts.held:
            yield rows()

    return (texts.select("text", "trains").mapInArrow(run, "id long, word string, n long, trained long")
            .groupBy("id", "word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")))


def _word_scores(words: DataFrame, pieces: list[bytes], scores: np.ndarray) -> DataFrame:
    def run(batches):
        lattice = Lattice(pieces, scores)
        for batch in batches:
            logs = [lattice.log_probability(w) for w in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(logs, pa.float64())],
                ["id", "n", "trained", "score"])

    return words.select("id", "word", "n", "trained").mapInArrow(
        run, "id long, n long, trained long, score double")


def _text_sums(texts: DataFrame, hot: pa.Table) -> DataFrame:
    """One row for each text: its words, the sums over its hot words, and its other words."""
    order = np.argsort(hot["id"].to_numpy())
    table = texts.sparkSession.sparkContext.broadcast(
        [hot[c].to_numpy()[order] for c in ("id", "trained", "score")])

    def run(batches):
        ids, trained, scores = table.value
        seen, logs = trained > 0, np.log10(trained + 1.0)
        reader = WordReader()
        for batch in batches:
            n = len(batch)
            sums, rest = np.zeros((4, n)), [np.zeros((2, 0), np.int64)]
            for block in reader.blocks(batch.column(2)):
                row, own = block.row, block.ids.view(np.int64)
                sums[0] += np.bincount(row, minlength=n)
                if len(ids):
                    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                    hit = ids[at] == own
                    at, hot_row = at[hit], row[hit]
                    for i, values in enumerate((seen, logs, scores), 1):
                        sums[i] += np.bincount(hot_row, values[at], n)
                    row, own = row[~hit], own[~hit]
                rest.append(np.stack([row, own]))
            row, own = np.concatenate(rest, axis=1)
            order = np.lexsort([own, row])
            row, own = row[order], own[order]
            first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (own[1:] != own[:-1]))[:len(row)])
            ends = np.searchsorted(row[first], np.arange(n + 1)).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                [pa.array(own[first]), pa.array(np.diff(np.append(first, len(row))))], ["id", "n"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sums[0].astype(np.int64)),
                 pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3]), others],
                ["at", "kept", "n_words", "known", "base", "score", "others"])

    schema = T.StructType([T.StructField("at", T.LongType()), texts.schema["kept"]]
                          + T._parse_datatype_string(
                              "n_words long, known long, base double, score double, "
                              "others array<struct<id:long,n:long>>").fields)
    return texts.select("at", "kept", "text").mapInArrow(run, schema)


def score_texts(df: DataFrame, pieces: list[bytes], trains: Column, text_col: str = "text",
                keep: tuple[str, ...] = ("doc_id",), rounds: int = 2) -> DataFrame:
    """One row for each input row: the ``keep`` columns, then ``n_tokens`` (words and one end mark),
    ``n_known`` (those that the training texts hold), ``train_tokens`` (all tokens of these),
    ``base_score`` (log10 probability by word frequencies plus one) and ``score`` (log10 probability
    by the lattice).

    ``trains`` marks the rows to learn from. A-Z count as lower case. NULL and blank texts are an end
    mark alone; NULL in ``trains`` counts as false. Without any row to learn from, the vocabulary's
    own scores are used. Repeated rows are scored each. Other columns are ignored.
    """
    rows = df.select(F.struct(*[F.col(c) for c in keep]).alias("kept"), F.col(text_col).alias("text"),
                     F.coalesce(trains, F.lit(False)).alias("trains"))
    n_texts = rows.where("trains").count()
    words = written(count_words(rows), "word-counts")
    n_all, n_trained, n_different = words.agg(
        F.sum("n"), F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    n_all, tokens = n_all or 0, (n_trained or 0) + n_texts

    types = n_different + (n_texts > 0)
    # a word takes long for its size, so the words are dealt out by number
    words = words.repartition(words.count() // TASK_WORDS + 1, "id")

    scores = starting_scores(pieces)
    for _ in range(rounds if n_different else 0):
        expected = _expected_counts(words, pieces, scores) + 1
        scores = np.log(expected / expected.sum())
    # new words took ``types`` of the training tokens; one more each for new words and
    # the end mark keeps all shares above zero
    own = F.col("trained") / (tokens + types + 2)
    new = (types + 1) / (tokens + types + 2)
    scored = written(_word_scores(words, pieces, scores).withColumn(
        "score", F.when(own > 0, F.log(own) + F.log1p(F.exp(F.col("score") + math.log(new) - F.log(own))))
        .otherwise(F.col("score") + math.log(new))), "word-scores")
    end = math.log((n_texts + 1) / (tokens + types + 2))
    hot = scored.where(F.col("n") * HOT >= n_all).select("id", "trained", "score").toArrow()

    # the numbered rows are written, so each row keeps its number
    sums = written(_text_sums(rows.withColumn("at", F.monotonically_increasing_id()), hot), "text-sums")
    n = F.col("other.n")
    others = (sums.select("at", F.explode("others").alias("other"))
              .join(scored.select("id", "trained", F.col("score").alias("own")), F.col("other.id") == F.col("id"))
              .groupBy("at").agg(F.sum(F.when(F.col("trained") > 0, n).otherwise(0)).alias("known_"),
                                 F.sum(n * F.log10(F.col("trained") + 1.0)).alias("base_"),
                                 F.sum(n * F.col("own")).alias("score_")))

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(F.col(name + "_"), F.lit(0))

    n_tokens = F.col("n_words") + 1
    return (sums.drop("others").join(others, "at", "left").select(
        "kept.*", n_tokens.alias("n_tokens"),
        (both("known") + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") + math.log10(n_texts + 1) - n_tokens * math.log10(tokens + types + 1)).alias("base_score"),
        ((both("score") + end) / LN10).alias("score")))


def run_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = documents(spark, folder).withColumn("held_out", held_out)
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return score_texts(docs, pieces, ~F.col("held_out"), keep=("doc_id", "held_out"))
