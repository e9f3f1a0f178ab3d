"""Dealing documents into shards of equal row counts that keep equal texts together.

Balanced label propagation: documents with the same text are linked through it. Their first
shards come from a hash. In each round a text asks all its documents to move to the shard that
holds most of them, and every shard grants requests up to its free capacity and the places that
other documents leave. Since documents of one text are interchangeable, the rounds work on counts
for each text and shard. Documents
without a partner, and what exceeds a shard's capacity, then fill the free places, so that the
counts of any two shards differ by one at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.llm.common import documents, running_total, written

# texts move in about this many groups a round, which are planned on the driver
GROUPS = 1 << 15


def _place(spans: list[tuple[int, int, int]], at: Column) -> tuple[Column, Column]:
    """(shard, slot) of position ``at`` in consecutive (shard, first slot, length) spans."""
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for j, first, length in spans:
        inside = (at >= start) & (at < start + length)
        shard = F.when(inside, F.lit(j)).otherwise(shard)
        slot = F.when(inside, at - start + first).otherwise(slot)
        start += length
    return shard, slot


def plan_moves(parts: np.ndarray, to: np.ndarray, load: np.ndarray,
               capacity: np.ndarray) -> np.ndarray:
    """The shard that each group of texts moves to as a whole, or -1 if it stays as it is.

    ``parts`` has a row for each group with its documents on every shard, ``to`` the shards asked
    for. First all requests count as granted, so places left in this round are taken in it too;
    full shards then send the groups that bring most new documents to the shard with most room. A
    group that fits nowhere stays, unless a later move makes room for it.
    """
    size, to, load = parts.sum(1), to.copy(), load - parts.sum(0)
    np.add.at(load, to, size)
    brings = size - parts[np.arange(len(to)), to]
    asking = [list(np.flatnonzero(to == j)[np.argsort(brings[to == j], kind="stable")])
              for j in range(len(load))]
    while True:
        over = [load[j] - capacity[j] if asking[j] else 0 for j in range(len(load))]
        j = int(np.argmax(over))
        if over[j] <= 0:
            break
        g = asking[j].pop()
        load[j] -= size[g]
        k = int(np.argmax(capacity - load))
        if capacity[k] - load[k] >= size[g]:
            load[k] += size[g]
            to[g] = k
            asking[k].append(g)
        else:
            load += parts[g]
            to[g] = -1
    moved = True
    while moved:
        moved = False
        for g in np.flatnonzero(to < 0):
            room = capacity - load - size[g] + parts[g]
            j = int(np.argmax(np.where(room >= 0, parts[g], -1)))
            if room[j] >= 0:
                load -= parts[g]
                load[j] += size[g]
                to[g], moved = j, True
    return to


def gather_texts(state: DataFrame, capacity: list[int]) -> DataFrame:
    """Label propagation over (text, shard, n), until a round moves no text. Texts move as a whole,
    in groups that get smaller as fewer texts are left, so every move settles its texts."""
    shards = len(capacity)
    load = np.zeros(shards, np.int64)
    for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect():
        load[r.shard] = r.n
    left = written(state.groupBy("text").agg(F.array(*[
        F.coalesce(F.sum(F.when(F.col("shard") == j, F.col("n"))), F.lit(0))
        for j in range(shards)]).alias("parts")), "text-parts")
    settled, turn = [], 0
    split = (F.size(F.filter("parts", lambda n: n > 0)) > 1) & (
        F.aggregate("parts", F.lit(0).cast("long"), lambda a, n: a + n) <= max(capacity))
    while True:
        best = F.array_max(F.transform("parts", lambda n, j: F.struct(
            n.alias("n"), F.xxhash64("text", j, F.lit(turn)).alias("tie"), j.alias("j"))))
        asked = left.where(split).select("text", "parts", best["j"].alias("ask"), F.pmod(
            F.xxhash64("text", F.lit(turn)), F.lit(GROUPS // shards + 1)).alias("group"))
        groups = asked.groupBy("ask", "group").agg(
            *[F.sum(F.col("parts")[j]).alias(f"n{j}") for j in range(shards)]).orderBy(
            "ask", "group").toArrow()
        if not len(groups):
            break
        table = np.stack([c.to_numpy() for c in groups.columns], axis=1).astype(np.int64)
        to = plan_moves(table[:, 2:], table[:, 0], load, np.array(capacity))
        go = to >= 0
        if not go.any():
            break
        load -= table[go, 2:].sum(0)
        np.add.at(load, to[go], table[go, 2:].sum(1))
        moves = state.sparkSession.createDataFrame(
            [(int(a), int(g), int(j)) for (a, g), j in zip(table[go, :2], to[go])],
            "ask int, group long, to int")
        marked = written(asked.join(F.broadcast(moves), ["ask", "group"], "left")
                         .select("text", "parts", "to"), "text-moves")
        settled.append(left.where(~split).select("text", "parts", F.lit(None).cast("int").alias("to")))
        settled.append(marked.where(F.col("to").isNotNull()))
        left, turn = marked.where(F.col("to").isNull()).select("text", "parts"), turn + 1
    placed = left.select("text", "parts", F.lit(None).cast("int").alias("to"))
    for some in settled:
        placed = placed.unionByName(some)
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda a, n: a + n)
    spans = F.when(F.col("to").isNull(), F.transform("parts", lambda n, j: F.struct(
        j.alias("shard"), n.alias("n")))).otherwise(F.array(F.struct(
            F.col("to").alias("shard"), total.alias("n"))))
    state = placed.select("text", F.inline(spans)).where(F.col("n") > 0)
    return fill_shards(written(state, "labels"), capacity)


def fill_shards(state: DataFrame, capacity: list[int]) -> DataFrame:
    """Gather the texts that fit no shard as a whole on few shards: their smaller parts move to the
    largest part that has room, until no request is granted. Every move makes the parts less
    even, so this ends. No shard grants more than its free capacity."""
    while True:
        load = {r.shard: r.n for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = F.array(*[F.lit(max(0, c - load.get(j, 0))) for j, c in enumerate(capacity)])
        free = F.element_at(room, F.col("to") + 1)
        best = state.withColumn("open", F.when(F.element_at(room, F.col("shard") + 1) > 0, F.struct(
            "n", F.xxhash64("text", "shard").alias("tie"), F.col("shard").alias("to"))))
        best = best.groupBy("text").agg(F.max("open").alias("best")).select(
            "text", F.col("best.n").alias("most"), F.col("best.to").alias("to"))
        asked = written(
            state.join(best, "text").where(F.col("shard") != F.col("to"))
            .where(F.col("n") <= F.col("most"))
            .select("text", "shard", "n", "to",
                    F.shiftrightunsigned(F.xxhash64("text", "shard"), 1).alias("turn")), "requests")
        granted = written(
            running_total(asked, ["to"], "turn", "n", "before", ["text", "shard"])
            .withColumn("go", F.least(F.col("n"), free - F.col("before")))
            .where(F.col("go") > 0).select("text", "shard", "to", "go"), "grants")
        if granted.isEmpty():
            break
        moved = granted.select("text", "shard", (-F.col("go")).alias("n")).unionByName(
            granted.select("text", F.col("to").alias("shard"), F.col("go").alias("n")))
        state = written(state.unionByName(moved).groupBy("text", "shard")
                        .agg(F.sum("n").alias("n")).where(F.col("n") > 0), "labels")
    return state


def shard_documents(df: DataFrame, shards: int = 8, id_col: str = "doc_id",
                    text_col: str = "text", seed: int = 23) -> DataFrame:
    """One row (doc_id, size, text_crc32, shard, slot) for each input row: shards 0 to
    ``shards`` - 1 with row counts at most one apart, and gapless slots from 0 in each.

    ``size`` is the text's UTF-8 bytes plus 1. NULL text counts as empty. Rows equal in id and
    text are interchangeable. Other columns are ignored. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written(df.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("hash"))
        .withColumn("turn", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "hash"), 1)),
        "shard-rows")
    total = rows.count()
    capacity = [total // shards + (j < total % shards) for j in range(shards)]

    key = ["hash", "text_crc32", "size"]
    text_id = F.struct(*key)
    linked = rows.groupBy(*key).agg(F.count("*").alias("__n")).where(F.col("__n") > 1)
    linked = written(linked.select(text_id.alias("text")), "linked-texts")
    marked = written(rows.join(linked, F.struct(*[rows[c] for c in key]) == F.col("text"), "left"),
                     "shard-links")
    state = written(
        marked.where(F.col("text").isNotNull())
        .groupBy("text", F.pmod("turn", F.lit(shards)).cast("int").alias("shard"))
        .agg(F.count("*").alias("n")), "labels")
    state = gather_texts(state, capacity)

    # a text's documents on one shard take consecutive slots there
    held = written(state.withColumn("turn", F.shiftrightunsigned(F.xxhash64("text"), 1)), "held")
    held = running_total(held, ["shard"], "turn", "n", "first", ["text"])
    own = F.collect_list(F.struct("shard", "first", "n")).alias("spans")
    spans = held.groupBy("text").agg(own).withColumnRenamed("text", "of")
    ranked = running_total(marked.withColumn("one", F.lit(1)), ["text"], "turn", "one", "rank",
                           ["doc_id"]).join(spans, F.col("text") == F.col("of"), "left")
    # walk a text's spans (one for each shard at most) to the one that holds this rank
    found = F.aggregate("spans", F.struct(F.col("rank").alias("left"), F.lit(None).cast("int")
                                          .alias("shard"), F.lit(None).cast("long").alias("slot")),
                        lambda a, s: F.struct(
                            (a["left"] - s["n"]).alias("left"),
                            F.when((a["left"] >= 0) & (a["left"] < s["n"]), s["shard"])
                            .otherwise(a["shard"]).alias("shard"),
                            F.when((a["left"] >= 0) & (a["left"] < s["n"]), s["first"] + a["left"])
                            .otherwise(a["slot"]).alias("slot")))
    ranked = ranked.withColumn("at", found)

    load = {r.shard: r.n for r in state.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    over = [max(0, load.get(j, 0) - c) for j, c in enumerate(capacity)]
    limit = F.element_at(F.array(*map(F.lit, capacity)), F.col("at.shard") + 1)
    ahead = F.element_at(F.array(*[F.lit(sum(over[:j])) for j in range(shards)]),
                         F.col("at.shard") + 1)
    queue = (F.when(F.col("text").isNull(), F.col("rank") + sum(over))
             .when(F.col("at.slot") >= limit, F.col("at.slot") - limit + ahead))
    free = [(j, min(load.get(j, 0), c), max(0, c - load.get(j, 0)))
            for j, c in enumerate(capacity)]
    shard, slot = _place(free, F.col("queue"))
    return ranked.withColumn("queue", queue).select(
        "doc_id", "size", "text_crc32",
        F.coalesce(shard, F.col("at.shard")).alias("shard"),
        F.coalesce(slot, F.col("at.slot")).cast("long").alias("slot"))


def run_document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of all documents under the law of equal row counts."""
    return shard_documents(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
