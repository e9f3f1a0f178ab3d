"""Greedy maximum coverage: few sets that together hold the most elements."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrace.session import run_folder

# sets compared in one pass; their overlaps are at most 2 ** CANDIDATES counts
CANDIDATES = 12


def greedy_cover(members: DataFrame, group: str, element: str, k: int) -> DataFrame:
    """(position, group, added, covered) of up to ``k`` groups, each the one that adds most elements to
    those chosen before, ties going to the smallest group. Groups that add nothing are not chosen.

    A pass over the elements still uncovered counts what every group would add, and how the best
    ``CANDIDATES`` overlap. That settles all choices up to the first that a group outside them could
    win, so most passes choose several groups. What a pass sends to the driver does not grow with the
    data. NULL groups and elements are ignored, repeated rows change nothing.
    """
    spark = members.sparkSession
    folder = run_folder(spark, "cover")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    left = written(members.select(F.col(group).alias("g"), F.col(element).alias("e")).dropna().distinct(), "0")
    chosen: list[tuple[int, object, int, int]] = []
    while len(chosen) < k:
        best = [(-r.n, r.g) for r in left.groupBy("g").agg(F.count("*").alias("n"))
                .orderBy(F.desc("n"), "g").limit(CANDIDATES + 1).collect()]
        if not best:
            break
        rival = best[CANDIDATES] if len(best) > CANDIDATES else None
        groups = [g for _, g in best[:CANDIDATES]]
        bit = F.lit(0)
        for i, g in enumerate(groups):
            bit = F.when(F.col("g") == F.lit(g), 1 << i).otherwise(bit)
        overlaps = Counter({r.held: r.n for r in left.where(F.col("g").isin(groups)).groupBy("e").agg(
            F.bit_or(bit).alias("held")).groupBy("held").agg(F.count("*").alias("n")).collect()})
        taken = []
        while len(chosen) < k:
            adds = [(-sum(n for held, n in overlaps.items() if held >> i & 1), g) for i, g in enumerate(groups)]
            added, g = min(adds)
            if not added or (rival and (added, g) > rival):
                break
            covered = chosen[-1][3] if chosen else 0
            chosen.append((len(chosen) + 1, g, -added, covered - added))
            taken.append(g)
            overlaps = Counter({held: n for held, n in overlaps.items() if not held >> groups.index(g) & 1})
        if len(chosen) < k:
            covered = left.where(F.col("g").isin(taken)).select("e").distinct()
            left = written(left.join(covered, "e", "left_anti").select("g", "e"), str(len(chosen)))
    kind = members.schema[group].dataType.simpleString()
    return spark.createDataFrame(chosen, f"position int, `{group}` {kind}, added long, covered long")
