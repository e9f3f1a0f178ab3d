"""A trie of conversations that start alike, for sharing the work on common beginnings.

Every turn has an id of fixed width, so a conversation is a byte string and every node of the trie a
prefix of it that ends between two turns. The different conversations are sorted over the cluster.
Each task builds adaptive radix trees from runs of neighbours: a tree node has one of four layouts by
its number of children, and bytes without a branch are held once. Only positions between two turns
become rows.

Nodes wholly inside a run are final there. Those on the path of its first or last conversation may go
on in the next run; these few are merged and summed afterwards. So a first turn that many
conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from repotrace.llm.common import small_side, written

# a digest of role and text, then the text's length, big-endian
DIGEST, WIDTH = 16, 20
RUN_BYTES = 1 << 20
NO_ENDS = hashlib.sha256(b"").hexdigest()


class RadixNode:
    """A node of an adaptive radix tree.

    Up to 4 and up to 16 children lie in two parallel lists; up to 48 are found through an index of
    256 places; more have a place each. ``edge`` holds the bytes between the parent's branch and this
    node, ``value`` the number of the key that ends here."""

    __slots__ = ("edge", "value", "room", "keys", "children")

    def __init__(self, edge: bytes, value: int = -1):
        self.edge, self.value = edge, value
        self.room, self.keys, self.children = 4, bytearray(), []

    def child(self, byte: int) -> RadixNode | None:
        if self.room == 256:
            return self.children[byte]
        at = self.keys[byte] - 1 if self.room == 48 else self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: RadixNode) -> None:
        """Add or replace a child, changing to a wider layout when the present one is full."""
        if self.room == 256:
            self.children[byte] = node
            return
        at = self.keys[byte] - 1 if self.room == 48 else self.keys.find(byte)
        if at >= 0:
            self.children[at] = node
            return
        if len(self.children) == self.room:
            self._widen()
            return self.put(byte, node)
        self.children.append(node)
        if self.room == 48:
            self.keys[byte] = len(self.children)
        else:
            self.keys.append(byte)

    def _widen(self) -> None:
        if self.room == 4:
            self.room = 16
        elif self.room == 16:
            index = bytearray(256)
            for i, key in enumerate(self.keys, 1):
                index[key] = i
            self.room, self.keys = 48, index
        else:
            self.children = [self.children[i - 1] if i else None for i in self.keys]
            self.room, self.keys = 256, bytearray()

    def in_order(self) -> list[RadixNode]:
        """The children by their first byte."""
        if self.room == 256:
            return [c for c in self.children if c]
        if self.room == 48:
            return [self.children[i - 1] for i in self.keys if i]
        return [self.children[i] for i in sorted(range(len(self.keys)), key=self.keys.__getitem__)]


def insert(root: RadixNode, key: bytes, value: int) -> None:
    """Add a key that the tree does not hold yet."""
    node, at = root, 0
    while at < len(key):
        child = node.child(key[at])
        if child is None:
            node.put(key[at], RadixNode(key[at:], value))
            return
        edge = child.edge
        if key.startswith(edge, at):
            node, at = child, at + len(edge)
            continue
        same = _shared(edge, key, at)
        middle = RadixNode(edge[:same])
        child.edge = edge[same:]
        middle.put(edge[same], child)
        node.put(key[at], middle)
        node, at = middle, at + same
    node.value = value


def _shared(edge: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``edge`` equal those of ``key`` from ``at`` on."""
    low, high = 0, min(len(edge), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(edge[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def turn_nodes(root: RadixNode) -> tuple[list[int], list[int], list[int], list[int]]:
    """The positions between two turns, parents first: (parent, depth, bytes of the last turn's text,
    number of the key that ends there or -1)."""
    parents, depths, sizes, values = [-1], [0], [0], [root.value]
    stack = [(child, 0, b"") for child in reversed(root.in_order())]
    while stack:
        node, above, part = stack.pop()
        # ``part`` holds the bytes since the last position between two turns
        held = part + node.edge
        whole = len(held) // WIDTH
        for i in range(whole):
            parents.append(above)
            depths.append(depths[above] + 1)
            sizes.append(int.from_bytes(held[i * WIDTH + DIGEST:(i + 1) * WIDTH], "big"))
            values.append(-1)
            above = len(parents) - 1
        if node.value >= 0:
            values[above] = node.value
        rest = held[whole * WIDTH:]
        stack += [(child, above, rest) for child in reversed(node.in_order())]
    return parents, depths, sizes, values


NODE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, size long, ends_sha256 string, run binary, sides array<int>")


def _run_nodes(keys: list[bytes], convs: list[int], counts: list[int], ends: list[str]) -> pa.RecordBatch:
    """All nodes of a run of neighbouring keys, those that may go on outside it marked by a name."""
    root = RadixNode(b"")
    for i, key in enumerate(keys):
        insert(root, key, i)
    parents, depths, sizes, values = turn_nodes(root)
    n = len(parents)
    most = np.iinfo(np.int64).max
    first = [convs[v] if v >= 0 else most for v in values]
    members = [counts[v] if v >= 0 else 0 for v in values]
    at = {v: i for i, v in enumerate(values) if v >= 0}
    names: list[bytes | None] = [None] * n
    sides: list[list[int] | None] = [None] * n
    for side, key, i in ((0, keys[0], at[0]), (1, keys[-1], at[len(keys) - 1])):
        digest, path = hashlib.sha256(), []
        while i >= 0:
            path.append(i)
            i = parents[i]
        for depth, i in enumerate(reversed(path)):
            digest.update(key[(depth - 1) * WIDTH:depth * WIDTH] if depth else b"")
            names[i] = digest.digest()[:DIGEST]
            sides[i] = (sides[i] or []) + [side]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(n - 1, -1, -1):
        if names[i] is None:
            leaves[i] += not children[i]
            saved[i] += (members[i] - 1) * sizes[i]
        above = parents[i]
        if above >= 0:
            first[above] = min(first[above], first[i])
            members[above] += members[i]
            # nodes that may go on elsewhere are added up when all runs are known
            if names[i] is None:
                children[above] += 1
                leaves[above] += leaves[i]
                saved[above] += saved[i]
    run = hashlib.sha256(keys[0]).digest()[:DIGEST]
    upper = [p if p >= 0 and names[p] is None else -1 for p in parents]
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.binary()), pa.array([names[p] if p >= 0 else None for p in parents], pa.binary()),
         pa.array(first, pa.int64()), pa.array(depths, pa.int64()),
         pa.array([first[p] if p >= 0 else None for p in upper], pa.int64()), pa.array(members, pa.int64()),
         pa.array(children, pa.int64()), pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()),
         pa.array(sizes, pa.int64()), pa.array([ends[v] if v >= 0 else NO_ENDS for v in values]),
         pa.array([run if name else None for name in names], pa.binary()), pa.array(sides, pa.list_(pa.int32()))],
        [field.split()[0] for field in NODE.split(", ")])


def turn_id(role: Column, text: Column) -> Column:
    """The fixed-width id of a turn. NULL counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256)
    return F.unhex(F.concat(F.substring(digest, 1, 2 * DIGEST), F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def turn_lists(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
               text_col: str = "text") -> DataFrame:
    """(conv_id, turns): the ids of each conversation's turns in order. Turns without a number come
    first; equal numbers are ordered by role, then text. A repeated row is a turn of its own."""
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    turns = df.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                      F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return (turns.select("conv_id", place.alias("place"), turn_id(F.col("role"), F.col("text")).alias("id"))
            .groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "id"))),
                                                lambda x: x["id"]).alias("turns")))


def _ends(paths: DataFrame) -> DataFrame:
    """(conv_id, n, ends_sha256) for each different path: its first conversation, their number, and a
    digest of all their ids in order. The ids stream through the digest, so memory does not grow with
    the number of equal conversations."""
    def run(batches):
        now, digest, row = None, None, None
        for batch in batches:
            out = []
            for name, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != now:
                    if row:
                        out.append((*row, digest.hexdigest()))
                    now, digest, row = name, hashlib.sha256(str(conv).encode()), [conv, 1]
                else:
                    digest.update(b",%d" % conv)
                    row[1] += 1
            if out:
                yield _rows(out)
        if row:
            yield _rows([(*row, digest.hexdigest())])

    def _rows(out):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["conv_id", "n", "ends_sha256"])

    return (paths.select(F.sha2("path", 256).alias("name"), "conv_id").repartition("name")
            .sortWithinPartitions("name", "conv_id")
            .mapInArrow(run, "conv_id long, n long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of (conv_id, turns), as ``turn_lists`` gives them.

    One row for each different beginning of d turns, the empty one included: conv_id (its smallest
    member), depth (d), parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes from
    here down), saved_tokens (over all nodes from here down, n_convs - 1 times the bytes of the last
    text), ends_sha256 (digest of the members that end here). ``conv_id`` must be a long, unique and
    never NULL; NULL turns count as none. No conversations give no rows. One conversation's turns
    must fit into a row: 20 bytes each, so some hundred million turns.
    """
    path = F.coalesce(F.array_join(F.transform("turns", F.hex), ""), F.lit(""))
    paths = written(conversations.select("conv_id", F.unhex(path).alias("path")), "conversation-paths")
    # one row for each different path, however many conversations take it
    different = written(paths.join(_ends(paths), "conv_id"), "different-paths")

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                held.append(row)
                size += len(row[0]) + WIDTH
                if size >= RUN_BYTES:
                    yield _run_nodes(*map(list, zip(*held)))
                    held, size = [], 0
        if held:
            yield _run_nodes(*map(list, zip(*held)))

    nodes = written(different.select("path", "conv_id", "n", "ends_sha256").repartitionByRange("path")
                    .sortWithinPartitions("path").mapInArrow(run, NODE), "trie-nodes")
    return _joined_runs(nodes)


def _joined_runs(nodes: DataFrame) -> DataFrame:
    """Merge the nodes that lie in several runs, and name the parents of all nodes."""
    held = nodes.where(F.col("node").isNotNull())
    merged = held.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.any_value("size").alias("size"),
        F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256"),
        F.min(F.struct("run", F.col("sides")[0].alias("side"))).alias("owner"))
    below = merged.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("below"))
    children = F.col("n_children") + F.coalesce(F.col("below"), F.lit(0))
    merged = written(merged.join(below, "node", "left").withColumn("n_children", children).drop("below"),
                     "shared-nodes")

    # a node's own share is counted on one path through it, its owner; shares are added up from the
    # end of each path, and a node takes the sums of all paths through it
    paths = held.select("node", "run", F.explode("sides").alias("side")).select(
        "node", F.struct("run", "side").alias("path"))
    owned = F.col("path") == F.col("owner")
    upwards = W.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(W.unboundedPreceding, 0)
    sums = paths.join(small_side(merged), "node").select(
        "node", F.sum(F.when(owned, F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).otherwise(0))
        .over(upwards).alias("leaves"),
        F.sum(F.when(owned, F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).otherwise(0))
        .over(upwards).alias("saved")).groupBy("node").agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    columns = ["parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256"]
    shared = merged.drop("n_leaves", "saved_tokens").join(sums, "node").withColumns({
        "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS)),
        "parent_conv_id": F.lit(None).cast("long")})
    names = small_side(merged).select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    every = nodes.where(F.col("node").isNull()).select(*columns).unionByName(shared.select(*columns))
    return every.join(names, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *columns[4:])


def with_shared_starts(turns: DataFrame, group: int = 5, most: int = 8) -> DataFrame:
    """Conversations (conv_id, turns) rebuilt to start alike: conversation c takes its first h turns
    from conversation c - c % ``group`` and keeps its own after the first h, with h between 0 and
    ``most`` given by c's checksum."""
    h = (F.crc32(F.col("conv_id").cast("string")) % (most + 1)).cast("int")
    own = turns.select("conv_id", "turns", h.alias("h"),
                       (F.col("conv_id") - F.col("conv_id") % group).alias("giver"))
    givers = turns.where(F.col("conv_id") % group == 0).select(
        F.col("conv_id").alias("giver"), F.slice("turns", 1, most).alias("given"))
    none = F.array().cast("array<binary>")
    return own.join(givers, "giver", "left").select("conv_id", F.concat(
        F.slice(F.coalesce("given", none), F.lit(1), F.col("h")),
        F.slice("turns", F.col("h") + 1, F.greatest(F.size("turns") - F.col("h"), F.lit(0)))).alias("turns"))


def run_conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations, rebuilt so that neighbours share their first turns."""
    turns = turn_lists(spark.read.parquet(f"{folder}/conversations.parquet"))
    return prefix_trie(with_shared_starts(turns))
