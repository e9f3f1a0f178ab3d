"""Phrases whose words stand together more often than their parts suggest.

The texts are read three times: to count words; to add up pairs of frequent words by a short hash,
which tells the pairs that can be frequent; to count the phrases of up to five words in which every
pair can. A phrase can only be frequent if all its parts are, and a bit map of fixed size tells which
parts may be; a false hit adds work, never a result. Words and phrases are counted exactly.

A task counts phrases in hash containers under a trie of word ids. A container that grows too large
bursts into one for each next word. When the trie is full, its largest subtrees leave as sorted
runs, one for each partition of the trie's prefixes, and the runs of one partition are merged by one
task. A prefix that holds a large share of all words is split by the words after it, so no partition
grows with a common word or pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from repotrace.llm.common import documents, hash_map, in_hash_map, written
from repotrace.llm.word_arrays import ODD, mixed
from repotrace.llm.word_ids import WordCounts, WordReader, text_ids

BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
# a prefix with more than one in so many words is split by its next word
SHARES = 1_000
BURST, FULL = 20_000, 600_000
PARTITION_WORDS = 2_000_000
# pairs that a task holds before it counts them
HELD_PAIRS = 4_000_000


class PhraseTrie:
    """Counts of phrases of one length. Inner nodes map a word id to a child; a leaf is a hash container
    from the packed ids of the remaining words to a count."""

    def __init__(self, words: int):
        self.words = words
        self.root: dict[bytes, dict | Counter] = {}
        self.size = 0

    def add(self, phrases: np.ndarray) -> None:
        """Count the rows of an array of word ids."""
        phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
        first = np.flatnonzero(np.append(True, phrases[1:, 0] != phrases[:-1, 0])[:len(phrases)])
        heads = _packed(phrases[first, :1])
        rests = _packed(phrases[:, 1:])
        for head, start, stop in zip(heads, first.tolist(), first[1:].tolist() + [len(phrases)]):
            self._insert(head, rests[start:stop])

    def _insert(self, head: bytes, rests: list[bytes]) -> None:
        child = self.root.get(head)
        if child is None:
            child = self.root[head] = Counter()
        if isinstance(child, Counter):
            before = len(child)
            child.update(rests)
            self.size += len(child) - before
            if len(child) > BURST and self.words > 2:
                self.root[head] = _burst(child)
        else:
            for rest in rests:
                container = child.setdefault(rest[:8], Counter())
                self.size += rest[8:] not in container
                container[rest[8:]] += 1

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out the largest subtrees until ``keep`` phrases are left: the phrases, one row of word
        ids each, and their counts."""
        # (first words, packed rest of the phrases, phrases, counts) by the number of first words
        taken = {1: ([], [], [], []), 2: ([], [], [], [])}
        for head in sorted(self.root, key=lambda h: _entries(self.root[h]), reverse=True):
            if self.size <= keep:
                break
            child = self.root.pop(head)
            parts = [(head, child)] if isinstance(child, Counter) else [
                (head + word, container) for word, container in child.items()]
            heads, rests, sizes, counts = taken[len(parts[0][0]) // 8]
            for prefix, container in parts:
                heads.append(prefix)
                rests.append(b"".join(container))
                sizes.append(len(container))
                counts.extend(container.values())
            self.size -= sum(len(container) for _, container in parts)
        ids = [np.hstack([np.repeat(_unpacked(heads, words), sizes, axis=0),
                          _unpacked(rests, self.words - words)])
               for words, (heads, rests, sizes, _) in taken.items() if heads]
        counts = taken[1][3] + taken[2][3]
        return np.concatenate([np.zeros((0, self.words), np.uint64), *ids]), np.array(counts, np.int64)


def _packed(ids: np.ndarray) -> list[bytes]:
    wide = np.ascontiguousarray(ids, "<u8")
    return wide.view(f"V{8 * ids.shape[1]}").ravel().tolist()


def _unpacked(packed: list[bytes], words: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<u8").reshape(-1, words)


def _entries(child: dict | Counter) -> int:
    return len(child) if isinstance(child, Counter) else sum(map(len, child.values()))


def _burst(container: Counter) -> dict[bytes, Counter]:
    """One container for each next word. All keys of a container hold two words or more."""
    children: dict[bytes, Counter] = {}
    for rest, n in container.items():
        children.setdefault(rest[:8], Counter())[rest[8:]] = n
    return children


def phrase_hash(ids: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of word ids."""
    out = ids[:, 0]
    for column in ids.T[1:]:
        out = mixed(out * ODD + column)
    return out


def _partition(ids: np.ndarray, heavy: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each phrase: by its shortest prefix that is not heavy, or by all its words.
    ``heavy`` has the low 32 bits of ids and hashes; a prefix that shares them is split as well."""
    prefix, out = ids[:, 0], ids[:, 0].copy()
    for column in ids.T[1:]:
        prefix = mixed(prefix * ODD + column)
        out = np.where(np.isin(out.astype(np.uint32), heavy), prefix, out)
    return (mixed(out) % np.uint64(partitions)).astype(np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """(id, lang, word, n) for every different word of each language in (text, lang)."""
    def run(batches):
        reader, by_lang = WordReader(BLANKS, BREAKS), {}

        def rows(lang):
            ids, sums, words = by_lang[lang].take()
            return pa.RecordBatch.from_arrays(
                [pa.array((ids ^ text_ids([lang])[0]).view(np.int64)),
                 pa.array([lang]).take(pa.array(np.zeros(len(ids), np.int64))), words, pa.array(sums[:, 0])],
                ["id", "lang", "word", "n"])

        for batch in batches:
            for lang in batch.column(1).unique().to_pylist():
                counts = by_lang.setdefault(lang, WordCounts())
                for block in reader.blocks(batch.column(0).filter(pc.equal(batch.column(1), lang))):
                    counts.add(block, np.ones((len(block.ids), 1), np.int64))
                    if counts.full():
                        yield rows(lang)
            # many languages share the room of a few
            if sum(c.rows for c in by_lang.values()) > 1_600_000:
                yield from [rows(lang) for lang, c in by_lang.items() if c.held]
        yield from [rows(lang) for lang, c in by_lang.items() if c.held]

    return (texts.select("text", "lang").mapInArrow(run, "id long, lang string, word string, n long")
            .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")))


def _word_links(batches: Iterator[pa.RecordBatch], reader: WordReader, words: np.ndarray,
                keep: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each block of (text, lang): the ids of its words, after the last ``keep`` of the block before;
    whether each word and the next are frequent and in one stretch; the number of words before."""
    for batch in batches:
        langs = text_ids(batch.column(1).to_pylist())
        last = np.zeros(0, np.uint64), np.zeros(0, bool)
        for block in reader.blocks(batch.column(0)):
            ids = np.concatenate([last[0], block.ids ^ langs[block.row]])
            joined = np.concatenate([last[1], block.joined])
            good = in_hash_map(words, ids)
            yield ids, joined[1:] & good[1:] & good[:-1], len(last[0])
            last = ids[-keep:], joined[-keep:]


def _pair_hashes(texts: DataFrame, words: np.ndarray, partitions: int, least: int) -> DataFrame:
    """(hash, n) for 32-bit hashes that pairs of frequent words have ``least`` times or more in all.
    ``words`` is a bit map of the frequent ones."""
    known = texts.sparkSession.sparkContext.broadcast(words)
    bounds = ((np.arange(1, partitions) << 32) // partitions).astype(np.uint32)

    def count(batches):
        def run():
            hashes, n = np.unique(np.concatenate(held), return_counts=True)
            cuts = pa.array(np.concatenate([[0], np.searchsorted(hashes, bounds), [len(n)]]), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(partitions), pa.int32()),
                 pa.ListArray.from_arrays(cuts, pa.array(hashes.view(np.int32))),
                 pa.ListArray.from_arrays(cuts, pa.array(n.astype(np.int32)))], ["part", "hashes", "counts"])

        held, size = [], 0
        for ids, linked, _ in _word_links(batches, WordReader(BLANKS, BREAKS), known.value, 1):
            at = np.flatnonzero(linked)
            held.append(phrase_hash(np.stack([ids[at], ids[at + 1]], 1)).astype(np.uint32))
            size += len(at)
            if size > HELD_PAIRS:
                yield run()
                held, size = [], 0
        if size:
            yield run()

    def merge(batches):
        runs = [[batch[c].flatten().to_numpy() for c in ("hashes", "counts")] for batch in batches]
        if runs:
            hashes, counts = map(np.concatenate, zip(*runs))
            hashes, which = np.unique(hashes, return_inverse=True)
            n = np.bincount(which, counts, len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[n >= least]), pa.array(n[n >= least])], ["hash", "n"])

    return (texts.select("text", "lang").mapInArrow(count, "part int, hashes array<int>, counts array<int>")
            .repartitionById(partitions, F.col("part")).mapInArrow(merge, "hash int, n long"))


def _count_phrases(texts: DataFrame, lengths: range, words: np.ndarray, pairs: np.ndarray,
                   heavy: np.ndarray, partitions: int, least: int) -> DataFrame:
    """(ids, n) for the phrases of some lengths that occur ``least`` times or more. ``words`` and
    ``pairs`` are bit maps of those that may be frequent."""
    maps = texts.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches):
        words, pairs = maps.value
        reader, tries = WordReader(BLANKS, BREAKS), {k: PhraseTrie(k) for k in lengths}

        def runs(keep):
            for k, trie in tries.items():
                ids, n = trie.spill(keep)
                if not len(n):
                    continue
                part = _partition(ids, heavy, partitions)
                order = np.lexsort([*ids.T[::-1], part])
                ids, n, part = ids[order], n[order], part[order]
                first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
                cuts = list(zip(first.tolist(), first[1:].tolist() + [len(part)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[first]), pa.array(np.full(len(first), k, np.int32)),
                     pa.array([ids[a:b].tobytes() for a, b in cuts], pa.binary()),
                     pa.array([n[a:b].astype("<i8").tobytes() for a, b in cuts], pa.binary())],
                    ["part", "length", "ids", "counts"])

        for ids, linked, old in _word_links(batches, reader, words, lengths.stop - 2):
            linked &= in_hash_map(pairs, mixed(ids[:-1] * ODD + ids[1:]))
            whole = np.ones(len(ids), bool)
            for k in lengths:
                whole = whole[:-1] & linked[k - 2:]
                # phrases that end among the old words are counted already
                at = np.flatnonzero(whole)
                at = at[at + k > old]
                if len(at):
                    tries[k].add(np.stack([ids[at + i] for i in range(k)], 1))
            if sum(trie.size for trie in tries.values()) > FULL:
                yield from runs(FULL // 4 // len(tries))
        yield from runs(0)

    def merge(batches):
        def merged(held):
            k = held[0][1]
            ids = np.frombuffer(b"".join(h[2] for h in held), "<u8").reshape(-1, k)
            n = np.frombuffer(b"".join(h[3] for h in held), "<i8")
            order = np.lexsort(ids.T[::-1])
            ids, n = ids[order], n[order]
            first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(axis=1)))
            n = np.add.reduceat(n, first)
            ids, n = ids[first[n >= least]], n[n >= least]
            ends = np.arange(0, k * len(n) + 1, k, dtype=np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.ravel().view(np.int64))), pa.array(n)],
                ["ids", "n"])

        held = []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if held and held[0][:2] != row[:2]:
                    yield merged(held)
                    held = []
                held.append(row)
        if held:
            yield merged(held)

    return (texts.select("text", "lang").mapInArrow(
        count, "part int, length int, ids binary, counts binary")
        .repartitionById(partitions, F.col("part")).sortWithinPartitions("part", "length")
        .mapInArrow(merge, "ids array<long>, n long"))


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Words (id, lang, word, n), and phrases (ids, n) of two words or more with ``least`` occurrences
    or more, both written."""
    words = written(count_words(texts), "words")
    total = words.agg(F.sum("n")).first()[0] or 0
    partitions = total // PARTITION_WORDS + 1

    def heavy(table, column):
        found = table.where(F.col("n") * SHARES > total).select(column).toArrow()
        return found[column].to_numpy().astype(np.uint32)

    word_map = hash_map(words.where(F.col("n") >= least), "id")
    pairs = written(_pair_hashes(texts, word_map, partitions, least), "pairs")
    phrases = written(_count_phrases(
        texts, range(2, max(longest, 2) + 1), word_map, hash_map(pairs, "hash"),
        np.concatenate([heavy(words, "id"), heavy(pairs, "hash")]), partitions, least), "phrases")
    return words, phrases


def collocations(df: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 100,
                 longest: int = 5, scale: int = 1000, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has 2 to ``longest`` words of one stretch without punctuation or line ends, A-Z
    lower-cased, and occurs ``a`` times, ``least`` or more. Cut in two, its parts occur l and r times;
    score is scale * a * n / (l * r), rounded down, with n the language's words, at the cut that gives
    the lowest score (then the earliest). Phrases that only occur inside one longer phrase are left
    out. Ties rank by ``a``, then by phrase.

    NULL text counts as empty and a NULL language as ``und``. Repeated rows count each. Other columns
    are ignored. A table without frequent phrases gives no rows.
    """
    texts = df.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    words, phrases = frequent_phrases(texts, least, longest)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.where(F.col("n") >= least)

    # a phrase with as many occurrences as one that is a word longer only occurs inside it
    size = F.size("ids")
    inside = phrases.where(size > 2).select(F.explode(F.array(
        F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), "n").distinct()
    kept = phrases.join(inside, ["ids", "n"], "left_anti")

    counts = phrases.unionByName(known.select(F.array("id").alias("ids"), "n"))
    cuts = kept.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("*", F.slice("ids", F.lit(1), F.col("cut")).alias("head"),
                        F.slice("ids", F.col("cut") + 1, size - F.col("cut")).alias("tail"))
    parts = (parts.join(counts.select(F.col("ids").alias("head"), F.col("n").alias("l")), "head")
             .join(counts.select(F.col("ids").alias("tail"), F.col("n").alias("r")), "tail"))
    first_word = known.select(F.col("id").alias("first"), "lang").join(totals, "lang")
    wide = "decimal(19,0)"
    score = F.expr(f"(cast({scale} * a as {wide}) * cast(n as {wide})) "
                   f"div (cast(l as {wide}) * cast(r as {wide}))")
    scored = (parts.join(first_word, parts["ids"][0] == F.col("first")).withColumn("score", score)
              .groupBy("ids", "lang", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low")))

    # the words' texts are needed for the rows that can still be among the first, ties included
    close = scored.withColumn("place", F.rank().over(
        W.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a")))).where(F.col("place") <= top)
    named = (close.select("*", F.posexplode("ids").alias("at", "id"))
             .join(known.select("id", "word"), "id")
             .groupBy("ids", "lang", "a", "n", "low").agg(F.array_join(F.transform(F.sort_array(
                 F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("low.score"), F.desc("a"), "phrase"))
    return named.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "low.l", "low.r", "n", "low.score")


def run_document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(documents(spark, folder))
