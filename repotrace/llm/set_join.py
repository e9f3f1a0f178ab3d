"""Groups of documents whose sets of word n-grams are nearly equal (Jaccard similarity).

A size-aware join. Small sets enumerate every subset that a similar set must contain. Large
sets are dealt by hash into parts, one more than the number of elements in which two similar sets
of that size can differ, so that one part is equal in both; each part's content is a key of an
inverted list. The size that separates the two is the one with the lowest cost. Sets on the same
list are candidates: a bitmap bound removes most false ones, the rest compare their n-grams.

Equal sets become one node first. A list of many near copies is never paired off: each set is
compared with two leaders of its lists, then with leaders that are still in another group, and only
members that are in different groups after that are compared with each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from repotrace.llm.common import documents, small_side, written
from repotrace.llm.word_arrays import ODD, chunks, mixed, powers, word_arrays, word_hashes
from repotrace.operators.graph import connected_components

BITS = 512
LONGS = BITS // 64
# Parts without elements would put unrelated sets on one list, so they are left out, and parts
# with a single element too where a set has MANY_PARTS. Two similar sets then still share about
# a third of their parts. With less than FEW_PARTS parts a pair at the very threshold could share
# an empty one only (2 in 1,000), so these sets are dealt into parts a second time.
FEW_PARTS, MANY_PARTS = 16, 64


def shingle_sets(text: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct n-grams of each text, sorted. A text with fewer words is one
    n-gram; only A to Z are lower-cased."""
    words = word_arrays(pc.ascii_lower(text))
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = word_hashes(words.distinct)[words.codes]
    count = np.diff(words.first)
    power = powers(words_each + 1)
    total = np.zeros(len(h), np.uint64)
    for k in range(words_each):
        # beyond the end of a short text there is nothing to add
        inside = np.flatnonzero(words.first[words.doc + 1] - np.arange(len(h)) > k)
        total[inside] += h[inside + k] * power[k + 1]
    last = words.first[words.doc] + np.maximum(count[words.doc] - words_each, 0)
    starts = np.arange(len(h)) <= last
    row, h = words.doc[starts], mixed(total[starts])
    order = np.lexsort((h, row))
    row, h = row[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1])
    return row[new], h[new]


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of unsigned 64-bit values by index, modulo 2 to the 64th (exact, in two halves)."""
    half = np.uint64(32)
    low = np.bincount(at, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
    high = np.bincount(at, (values >> half).astype(np.float64), size)
    return low.astype(np.uint64) + (high.astype(np.uint64) << half)


class SizePlan:
    """How sets of each size look for similar ones, for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int, posting_cost: float = 4.0, largest: int = 60):
        self.percent = percent
        subsets = lambda n: sum(len(list(combinations(range(n), k))) for k in range(
            n * (100 - percent) // 100 + 1)) if n * (100 - percent) // 100 < 3 else 1e9
        costs = {}
        for b in range(1, largest):
            light = sum(subsets(n) for n in range(1, b * 100 // percent + 1))
            heavy = sum(posting_cost * 2 * (self.most_apart(n) + 1) for n in range(b + 1, largest))
            costs[b] = light + heavy
        self.boundary = min(costs, key=costs.get)
        self.subset_limit = self.boundary * 100 // percent

    def most_apart(self, n: int) -> int:
        """In how many elements a set of n elements and a similar one at least as large can
        differ."""
        return n * (100 - self.percent) // self.percent

    def bands(self, most: int) -> np.ndarray:
        """First sizes of consecutive bands; similar sets are in one band or in neighbours."""
        edges = [self.boundary + 1]
        while edges[-1] <= most:
            edges.append(edges[-1] * 100 // self.percent + 1)
        return np.array(edges + [edges[-1] * 100 // self.percent + 1])


def set_keys(row: np.ndarray, h: np.ndarray, count: np.ndarray, plan: SizePlan
             ) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every list that each set is on."""
    value = mixed(h ^ ODD)
    rows, keys = [], []
    first = np.cumsum(count) - count
    for r in np.flatnonzero((count > 0) & (count <= plan.subset_limit)):
        own = value[first[r]:first[r] + count[r]]
        whole = own.sum(dtype=np.uint64)
        subsets = [np.array([whole])]
        for k in range(1, count[r] * (100 - plan.percent) // 100 + 1):
            left_out = np.array(list(combinations(range(count[r]), k)))
            subsets.append(whole - own[left_out].sum(axis=1, dtype=np.uint64))
        subsets = np.concatenate(subsets)
        rows.append(np.full(len(subsets), r))
        keys.append(mixed(subsets))
    edges = plan.bands(int(count.max(initial=0)))
    band = np.searchsorted(edges, count, "right") - 1
    for shift, deal in ((0, 0), (1, 0), (0, 1), (1, 1)):
        # with the sets of its own band and the next, then with those of the band before
        b = band - shift
        parts = np.where(b >= 0, (edges[np.maximum(b, 0) + 1] - 1) * (100 - plan.percent)
                         // plan.percent + 1, 0)
        if deal:
            parts[parts >= FEW_PARTS] = 0
        start = np.cumsum(parts) - parts
        big = parts[row] > 0
        mix = mixed(h[big] + np.uint64(deal)) >> np.uint64(20)
        part = start[row[big]] + (mix % parts[row[big]].astype(np.uint64)).astype(np.int64)
        total = int(parts.sum())
        sums, filled = _sums(part, value[big], total), np.bincount(part, minlength=total)
        owner = np.repeat(np.arange(len(count)), parts)
        number = np.arange(len(owner)) - start[owner]
        label = ((b[owner] * 2 + deal) * np.int64(1 << 32) + number + 1).astype(np.uint64)
        own = filled >= np.where(parts[owner] >= MANY_PARTS, 2, 1)
        rows.append(owner[own])
        keys.append(mixed(sums + mixed(label))[own])
    return np.concatenate(rows), np.concatenate(keys)


def _lists(row: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    order = np.argsort(row, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(values[order].view(np.int64)))


def _names(row: np.ndarray, h: np.ndarray, size: int) -> list[pa.Array]:
    """The two-part name of each set, equal for equal sets."""
    return [pa.array(_sums(row, mixed(h + np.uint64(k)), size).view(np.int64)) for k in (1, 2)]


def set_features(df: DataFrame, words_each: int) -> DataFrame:
    """(id, n, a, b, bits) for each (id, text): the set's size, name and parity bitmap."""
    def run(batches):
        for batch in batches:
            at = 0
            for text in chunks(batch.column(1)):
                size = len(text)
                row, h = shingle_sets(text, words_each)
                odd = np.bincount(row * BITS + (h & np.uint64(BITS - 1)).astype(np.int64),
                                  minlength=size * BITS) & 1
                bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, size),
                     pa.array(np.bincount(row, minlength=size), pa.int64()), *_names(row, h, size),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(size + 1) * LONGS, pa.int32()), pa.array(bits))],
                    ["id", "n", "a", "b", "bits"])
                at += size

    kind = df.schema["id"].dataType.simpleString()
    return df.select("id", "text").mapInArrow(
        run, f"id {kind}, n long, a long, b long, bits array<long>")


def set_lists(df: DataFrame, words_each: int, percent: int) -> DataFrame:
    """(a, b, keys) for each (id, text): the set's name and the lists it is on."""
    def run(batches):
        plan = SizePlan(percent)
        for batch in batches:
            for text in chunks(batch.column(0)):
                row, h = shingle_sets(text, words_each)
                count = np.bincount(row, minlength=len(text))
                yield pa.RecordBatch.from_arrays(
                    [*_names(row, h, len(text)),
                     _lists(*set_keys(row, h, count, plan), len(text))], ["a", "b", "keys"])

    return df.select("text").mapInArrow(run, "a long, b long, keys array<long>")


def set_members(df: DataFrame, words_each: int) -> DataFrame:
    """(a, b, grams) for each (id, text): the set's name and its n-gram hashes."""
    def run(batches):
        for batch in batches:
            for text in chunks(batch.column(0)):
                row, h = shingle_sets(text, words_each)
                yield pa.RecordBatch.from_arrays(
                    [*_names(row, h, len(text)), _lists(row, h, len(text))], ["a", "b", "grams"])

    return df.select("text").mapInArrow(run, "a long, b long, grams array<long>")


def _may_link(x: str, y: str, percent: int) -> Column:
    """Necessary for similarity: close sizes, and no more odd bits than elements may differ."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    apart = sum((F.bit_count(F.col(f"{x}.w{i}").bitwiseXOR(F.col(f"{y}.w{i}")))
                 for i in range(LONGS)), F.lit(0))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * apart <= (100 - percent) * (n + m)))


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   words_each: int = 5, percent: int = 80) -> DataFrame:
    """One row (id, n_shingles, component_id) for each input row: the size of its set and the
    smallest id that links reach from it, itself included. Two documents link when their sets
    have a Jaccard similarity of ``percent`` / 100 or more.

    NULL and blank texts have no n-grams and link with nothing. A row without an id takes part
    and gets the smallest id of its group, NULL if there is none. Repeated rows give repeated
    results; other columns are ignored. An empty table gives no rows.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = written(set_features(texts, words_each), "sets")
    node = F.struct("a", "b").alias("node")
    sets = written(features.where(F.col("n") > 0).groupBy("a", "b").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "nodes")

    def texts_of(nodes: DataFrame) -> DataFrame:
        """A text for each set of a table, found by its smallest id."""
        return texts.alias("t").join(
            small_side(nodes.select("id")).alias("f"),
            F.col("t.id").eqNullSafe(F.col("f.id")), "left_semi")

    # members of lists with two different sets or more, each with two leaders of its list
    on_list = W.partitionBy("key")
    turn = F.struct(F.xxhash64("key", "a", "b").alias("turn"), "a", "b")
    leader = lambda c: F.struct(F.col(f"{c}.a").alias("a"), F.col(f"{c}.b").alias("b")).alias(c)
    shared = written(
        set_lists(texts_of(sets), words_each, percent)
        .select("a", "b", F.explode("keys").alias("key"))
        .withColumn("one", F.min(turn).over(on_list)).withColumn("two", F.max(turn).over(on_list))
        .where(F.col("one") != F.col("two")).select("key", node, leader("one"), leader("two")),
        "set-lists")
    about = sets.select(node, "id", "n",
                        *[F.get("bits", F.lit(i)).alias(f"w{i}") for i in range(LONGS)])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (x, y) whose n-grams are similar enough."""
        pairs = written(pairs, "set-pairs")
        ends = pairs.select(F.explode(F.array("x", "y")).alias("node")).distinct()
        wanted = written(about.join(ends, "node").select("node", "id"), "set-ends")
        grams = (set_members(texts_of(wanted), words_each).select(node, "grams")
                 .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]))
        grams = written(grams, "set-grams")
        both = (pairs.join(grams.select(F.col("node").alias("x"), F.col("grams").alias("g")), "x")
                .join(grams.select(F.col("node").alias("y"), F.col("grams").alias("h")), "y"))
        common = F.size(F.array_intersect("g", "h"))
        return both.where(100 * common >= percent * (F.size("g") + F.size("h") - common)
                          ).select("x", "y")

    def grouped(links: DataFrame) -> DataFrame:
        ends = links.select(F.struct("x", "y").alias("link"),
                            F.explode(F.array("x", "y")).alias("node"))
        return written(connected_components(ends, "node", "link"), "set-groups")

    def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
        """The groups after more links; only links between different groups go through rounds."""
        side = lambda c: groups.select(F.col("node").alias(f"{c}_node"),
                                       F.col("component").alias(f"{c}_group"))
        between = (links.join(side("x"), F.col("x") == F.col("x_node"), "left")
                   .join(side("y"), F.col("y") == F.col("y_node"), "left")
                   .select(F.coalesce("x_group", "x").alias("x"), F.coalesce("y_group", "y").alias("y"))
                   .where(F.col("x") != F.col("y")).distinct())
        between = written(between, "set-between")
        if between.isEmpty():
            return groups
        top = grouped(between).select(
            F.col("node").alias("part"), F.col("component").alias("whole"))
        # a part that is no group yet is a set without earlier links
        return written(groups.join(top, F.col("component") == F.col("part"), "full").select(
            F.coalesce("node", "part").alias("node"),
            F.coalesce("whole", "component").alias("component")), "set-groups")

    def near(pairs: DataFrame) -> DataFrame:
        """The links among pairs of (node, leader)."""
        ends = pairs.select(F.least("node", "leader").alias("x"), F.greatest("node", "leader").alias("y"))
        return written(linked(
            ends.distinct().join(about.alias("p"), F.col("x") == F.col("p.node"))
            .join(about.alias("q"), F.col("y") == F.col("q.node"))
            .where(_may_link("p", "q", percent)).select("x", "y")), "set-links")

    def open_lists(groups: DataFrame) -> DataFrame:
        """(key, node, component) of the lists whose members are still in different groups."""
        placed = shared.select("key", "node").join(groups, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        return placed.withColumn("low", F.min("component").over(on_list)).withColumn(
            "high", F.max("component").over(on_list)).where(F.col("low") != F.col("high"))

    # near copies are on many lists together; two leaders for each set, which most of a crowd agree
    # on, join them without a comparison for every list
    rank = F.struct(F.xxhash64("leader").alias("rank"), "leader")
    first = (shared.select("node", F.explode(F.array("one", "two")).alias("leader"))
             .where(F.col("node") != F.col("leader"))
             .groupBy("node").agg(F.min(rank).alias("low"), F.max(rank).alias("high"))
             .select("node", F.explode(F.array("low.leader", "high.leader")).alias("leader")))
    groups = grouped(near(first))

    # then a leader from each other group that is on one of the set's open lists
    turn = F.struct(F.xxhash64("key", "node").alias("turn"), "node", "component")
    others = (open_lists(groups).withColumn("one", F.min(turn).over(on_list))
              .withColumn("two", F.max(turn).over(on_list))
              .select("node", "component", F.explode(F.array("one", "two")).alias("other"))
              .where(F.col("component") != F.col("other.component"))
              .groupBy("node", "other.component").agg(
                  F.min(F.struct(F.xxhash64("other.node").alias("rank"), "other.node")).alias("other"))
              .select("node", F.col("other.node").alias("leader")))
    groups = merged(groups, near(others))

    # what is left is compared across the groups
    sides = written(open_lists(groups).select("key", "node", "component").join(about, "node"), "set-open")
    across = (sides.alias("p").join(sides.alias("q"), (F.col("p.key") == F.col("q.key"))
                                    & (F.col("p.component") < F.col("q.component"))
                                    & _may_link("p", "q", percent))
              .select(F.col("p.node").alias("x"), F.col("q.node").alias("y")).distinct())
    groups = merged(groups, written(linked(across), "set-links"))

    named = sets.select(node, "id").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("id").alias("smallest"))
    labels = named.join(smallest, "component").select(
        F.col("node.a").alias("la"), F.col("node.b").alias("lb"), "smallest")
    own = sets.select("a", "b", F.col("id").alias("own")).join(
        labels, (F.col("a") == F.col("la")) & (F.col("b") == F.col("lb")), "left").select(
        F.col("a").alias("la"), F.col("b").alias("lb"), F.coalesce("smallest", "own").alias("c"))
    return features.join(own, (F.col("a") == F.col("la")) & (F.col("b") == F.col("lb"))
                         & (F.col("n") > 0), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("c")).otherwise(F.col("id")).alias("component_id"))


def drop_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_each: int = 5, percent: int = 80) -> DataFrame:
    """The input rows with one document of each group of similar ones, the one with the smallest
    id, with all their columns. Documents without words stay. A repeated id counts as one document
    where its rows are equal. Rows without an id stay if no row of their group has one."""
    groups = written(similar_groups(df, id_col, text_col, words_each, percent), "set-result")
    first = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).groupBy(
        F.col(id_col).alias("stays")).agg(F.count("*").alias("n"))
    first = written(first, "set-first")
    stays = small_side(first.select("stays"))
    kept = df.join(stays, df[id_col].eqNullSafe(stays["stays"]), "left_semi")
    return kept if first.where(F.col("n") > 1).isEmpty() else kept.distinct()


def run_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(documents(spark, folder), words_each=3, percent=90)
