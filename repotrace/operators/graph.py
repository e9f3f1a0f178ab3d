"""Iterative graph algorithms on DataFrames: chain following and connected components.

Both loop on the driver over rounds, but every round is a distributed join or aggregate over
the whole edge set; the driver only checks whether another round is needed. Every round's
working table is written as Parquet to the shared folder and read back, which cuts the
lineage: a lost executor recomputes from the last written round, never from round one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrace.session import run_folder

# labels of up to so many items are broadcast in every round
FEW_ITEMS = 100_000


class _Rounds:
    """Working tables of one run of an iterative algorithm, written as Parquet below the
    shared folder and read back, so every round starts from written data. Tables of earlier
    rounds that nothing reads any more are removed; they were made by this run."""

    def __init__(self, spark, job: str):
        self.spark = spark
        self.root = run_folder(spark, job)
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def write_split(self, df: DataFrame, name: str, flag: str) -> tuple[DataFrame, DataFrame]:
        """Write a table in one job, in one folder per value of a boolean column, and read
        back the rows where it is true and where it is false as two separate tables."""
        path = f"{self.root}/{name}"
        df.write.partitionBy(flag).parquet(path)
        schema = df.drop(flag).schema
        fs = self._path(path).getFileSystem(self._conf)

        def part(value: str) -> DataFrame:
            folder = f"{path}/{flag}={value}"
            if not fs.exists(self._path(folder)):
                # every row had the other value; an empty table of the same columns
                return self.spark.createDataFrame([], schema)
            return self.spark.read.schema(schema).parquet(folder)

        return part("true"), part("false")

    def remove(self, name: str) -> None:
        p = self._path(f"{self.root}/{name}")
        fs = p.getFileSystem(self._conf)
        if fs.exists(p):
            fs.delete(p, True)


def _jump_ahead(rounds: _Rounds, links: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Follow all links at once, doubling the distance each round.

    ``links`` has one row per id: ``next`` (an id of the table or NULL), ``found`` (its value),
    ``hops`` and ``last``. After each round a row covers twice as many nodes: ``next`` is the
    node behind them, ``found`` the first value among them at a distance of ``hops``, ``last``
    the last of them. Returns the rows whose path ended, and those on a path into a cycle.

    While any path that ends is still open, each round closes some rows. So a round that closes
    none leaves only paths into cycles, and they are complete once the distance has reached the
    number of open rows.
    """
    done, going = rounds.write_split(links.withColumn("__done", F.col("next").isNull()),
                                     f"{name}-0", "__done")
    left, span, only_cycles = going.count(), 1, False
    number = 0
    while left and not (only_cycles and span >= left):
        ahead = done.unionByName(going).select(*[F.col(c).alias(f"__{c}") for c in done.columns])
        number += 1
        ended, still = rounds.write_split(
            going.join(ahead, F.col("next") == F.col("__id")).select(
                "id", F.col("__next").alias("next"),
                F.coalesce("found", "__found").alias("found"),
                F.coalesce("hops", F.col("__hops") + F.lit(span)).alias("hops"),
                F.col("__last").alias("last"), F.col("__next").isNull().alias("__done")),
            f"{name}-{number}", "__done")
        rounds.remove(f"{name}-{number - 1}/__done=false")
        done, going, span = done.unionByName(ended), still, 2 * span
        now = going.count()
        only_cycles, left = now == left, now
    return done, going


def follow_chains(nodes: DataFrame, node: str, parent: str, value: str) -> DataFrame:
    """For every node, walk node -> parent -> parent's parent ... until a NULL or unknown
    parent or a repeat (cycle). Returns (node, value, hops, root): ``value`` is the first
    non-NULL value on the path, ``hops`` the links followed to reach it (NULL when none),
    ``root`` the last node on the path. One row per input row; rows with the same id count as one
    node, which takes its value and parent from the smallest row that has a value.

    The number of rounds grows with the logarithm of the longest chain. A path into a cycle
    visits the whole cycle, so it ends at the node before the one where it entered. A row without an
    id is on no path but its own, and has no result if that enters a cycle.
    """
    rounds = _Rounds(nodes.sparkSession, "chains")
    ids = F.col(node).alias("id")
    chosen = F.min(F.struct(F.col(value).isNull().alias("none"), F.col(value).alias("found"),
                            F.col(parent).isNull().alias("top"), F.col(parent).alias("parent"))).alias("own")
    table = rounds.write(nodes.groupBy(ids).agg(chosen).select("id", "own.found", "own.parent"),
                         "nodes")
    links = rounds.write(
        table.join(table.select(F.col("id").alias("next")), F.col("parent") == F.col("next"), "left")
        .select("id", "next", "found", F.when(F.col("found").isNotNull(), F.lit(0).cast("long"))
                .alias("hops"), F.col("id").alias("last")), "links")
    ended, circling = _jump_ahead(rounds, links, "paths")
    if not circling.isEmpty():
        # a long enough jump lands on a cycle, and reaches every node of it
        on_cycle = rounds.write(circling.select(F.col("next").alias("ring")).distinct(), "cycles")
        own = links.join(circling.select("id"), "id", "left_semi").join(
            on_cycle, F.col("id") == F.col("ring"), "left")
        before = own.where(F.col("ring").isNotNull()).select(
            F.col("next").alias("entry"), F.col("id").alias("root"))
        entries, _ = _jump_ahead(rounds, own.select(
            "id", F.when(F.col("ring").isNull(), F.col("next")).alias("next"), "found", "hops",
            "last"), "entries")
        roots = entries.join(before, F.col("last") == F.col("entry")).select("id", "root")
        ended = ended.unionByName(circling.drop("last").join(roots, "id").withColumnRenamed(
            "root", "last"))
    return nodes.select(ids.alias("__node")).join(
        ended, F.col("__node").eqNullSafe(F.col("id")), "left").select(
        F.col("__node").alias(node), F.col("found").alias(value),
        F.col("hops").cast("int").alias("hops"), F.col("last").alias("root"))


def connected_components(memberships: DataFrame, item: str, group: str) -> DataFrame:
    """Connected components of items that share a group (two items sharing any group are
    linked). Returns (item, component) with component = the smallest item id in it.

    The graph is kept bipartite (item - group), so a group shared by many items costs one
    row per member instead of all pairs. Each round gives every group the smallest label of
    its items and every item the smallest label of its groups (both map-side partial
    aggregates, so a huge group is spread over many tasks), until no label changes.

    Each round also jumps along label pointers: an item's new label is replaced by that
    label's own label from the previous round when it is smaller. A label is always an item
    of the same component, so this only shortens the walk to the smallest item; a long chain
    of items then settles in a number of rounds that grows with the logarithm of its length
    instead of the length itself.
    """
    rounds = _Rounds(memberships.sparkSession, "components")
    edges = memberships.select(F.col(item).alias("item"), F.col(group).alias("grp")).distinct()
    # only groups with two or more items link anything; items outside them are their own
    # component, so the rounds run on the (usually small) linked part alone
    shared = edges.groupBy("grp").agg(F.count("*").alias("__n")).where(F.col("__n") >= 2)
    linked = rounds.write(edges.join(shared.select("grp"), "grp", "left_semi"), "edges")
    alone = (edges.select("item").distinct()
             .join(linked.select("item"), "item", "left_anti").withColumn("label", F.col("item")))
    edges = linked
    labels = rounds.write(edges.select("item").distinct().withColumn("label", F.col("item")),
                          "labels-0")
    # the table of labels keeps its size; where it is small, a round shuffles its edges only
    near = F.broadcast if labels.count() <= FEW_ITEMS else lambda table: table
    for round_number in count(1):
        group_label = (edges.join(near(labels), "item").groupBy("grp")
                       .agg(F.min("label").alias("glabel")))
        item_label = (edges.join(group_label, "grp").groupBy("item")
                      .agg(F.min("glabel").alias("new_label")))
        pointers = labels.select(F.col("item").alias("__via"), F.col("label").alias("__jump"))
        jumped = (item_label.join(near(pointers), F.col("new_label") == F.col("__via"), "left")
                  .select("item", F.least("new_label", F.coalesce("__jump", "new_label"))
                          .alias("new_label")))
        updated = rounds.write(labels.join(jumped, "item", "left").select(
            "item", F.least("label", F.coalesce("new_label", "label")).alias("label"),
            F.coalesce(F.col("new_label") < F.col("label"), F.lit(False)).alias("changed")),
            f"labels-{round_number}")
        rounds.remove(f"labels-{round_number - 1}")
        labels = updated.select("item", "label")
        if updated.where(F.col("changed")).isEmpty():
            break
    return labels.unionByName(alone).select(F.col("item").alias(item),
                                            F.col("label").alias("component"))
