"""Shared pieces of the text operators: table access, written intermediates, ordered sums."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from repotrace.session import run_folder

# a word is a maximal run of characters other than the six ASCII white-space characters
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
FILTER_BITS = 27


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write a table once to a new shared folder and read it back, so that later steps start
    from stored rows: a lost executor costs one task, and values such as row numbers that
    could differ between two runs of the same plan are fixed."""
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, most: int = 500_000) -> DataFrame:
    """Mark a written table for broadcasting if it holds ``most`` values or fewer, those in structs and
    arrays included; otherwise leave the join to Spark. A broadcast table passes through the driver
    and stays there, so its rows alone do not tell whether it is small."""
    def values(column: Column, kind: T.DataType) -> Column:
        if isinstance(kind, T.ArrayType):
            return F.coalesce(F.size(column), F.lit(0)) * values(column, kind.elementType) + 1
        return F.lit(len(kind)) if isinstance(kind, T.StructType) else F.lit(1)

    held = sum((values(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(0))
    return F.broadcast(df) if (df.agg(F.sum(held)).first()[0] or 0) <= most else df


def hash_map(df: DataFrame, column: str) -> np.ndarray:
    """A map of 2 ** FILTER_BITS bits with the low bits of each row's hash set, built by all tasks."""
    place = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1) + 1
    rows = (df.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow())
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in zip(rows["part"].to_pylist(), rows["bits"].to_pylist()):
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def in_hash_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the map has each hash. It may also say so of a few that were never put in."""
    place = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def words_of(text: Column) -> Column:
    """The words of a text as an array, empty for NULL or blank text."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def running_total(df: DataFrame, group: list[str], key: str, value: str, out: str,
                  ties: list[str], rows_per_block: int = 100_000) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that sort before this
    one by ``key`` (then ``ties``), itself excluded.

    ``key`` must be a hash spread evenly over the non-negative longs. Each group is cut into
    key ranges of about ``rows_per_block`` rows, so one group of any size is sorted by many
    tasks; the ranges' sums, one row for each range, are then added up in order.

    ``df`` must be a written table: it is read more than once.
    """
    sizes = df.groupBy(*group).agg(F.count("*").alias("__rows"))
    s = sizes.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(group)],
                     F.ceil(F.col("__rows") / rows_per_block).alias("__blocks"))
    joined = df.join(s, [df[c].eqNullSafe(s[f"__g{i}"]) for i, c in enumerate(group)])
    width = F.ceil(F.lit(float(2 ** 63)) / F.col("__blocks"))
    blocked = joined.withColumn("__block", F.floor(F.col(key) / width)).drop(
        "__blocks", *[f"__g{i}" for i in range(len(group))])
    sums = blocked.groupBy(*group, "__block").agg(F.sum(value).alias("__sum"))
    before = W.partitionBy(*group).orderBy("__block").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.select(*[F.col(c).alias(f"__g{i}") for i, c in enumerate(group)],
                         F.col("__block").alias("__b"),
                         F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    inside = (W.partitionBy(*group, "__block").orderBy(key, *ties)
              .rowsBetween(W.unboundedPreceding, -1))
    ranked = blocked.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    on = [ranked[c].eqNullSafe(starts[f"__g{i}"]) for i, c in enumerate(group)]
    return (ranked.join(starts, on + [F.col("__block") == F.col("__b")])
            .withColumn(out, F.col("__start") + F.col("__inside"))
            .drop("__block", "__b", "__start", "__inside",
                  *[f"__g{i}" for i in range(len(group))]))
