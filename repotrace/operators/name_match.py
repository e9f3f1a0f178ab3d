"""Joining rows by names that share most of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_words(name: Column) -> Column:
    """The different words of a name: runs of letters and digits of any script, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(name), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))


def similar_names(left: DataFrame, left_id: str, left_name: str, right: DataFrame, right_id: str,
                  right_name: str, threshold: float) -> DataFrame:
    """(left_id, right_id, similarity) of all pairs whose words in both names are at least ``threshold``
    of the words in either. NULL names and names without words match nothing.

    Two such names share one of their rarest words: a name of n words only has to be looked up by the
    rarest n - ceil(threshold * n) + 1 of them. So common words such as 'university' link nothing by
    themselves, and names are compared only where a rare word meets.
    """
    sides = [df.select(F.col(i).alias("key"), name_words(F.col(n)).alias("words")).where(F.size("words") > 0)
             .distinct() for df, i, n in ((left, left_id, left_name), (right, right_id, right_name))]
    counts = (sides[0].unionByName(sides[1]).select(F.explode("words").alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")))
    looked_up = []
    for side in sides:
        by_rarity = (side.select("key", "words", F.explode("words").alias("word")).join(counts, "word")
                     .groupBy("key", "words").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("rare")))
        # a little less than the threshold, so that rounding never leaves a pair out
        needed = F.ceil(F.size("words") * (threshold - 1e-9))
        looked_up.append(by_rarity.select("key", "words", F.explode(F.slice(
            "rare", F.lit(1), (F.size("words") - needed + 1).cast("int"))).alias("r"))
            .select("key", "words", F.col("r.word").alias("word")))
    a, b = looked_up[0], looked_up[1].select(F.col("key").alias("other"), F.col("words").alias("others"), "word")
    shared = F.size(F.array_intersect("words", "others"))
    similarity = shared / (F.size("words") + F.size("others") - shared)
    return (a.join(b, "word").select(F.col("key").alias(left_id), F.col("other").alias(right_id),
                                     similarity.alias("similarity"))
            .where(F.col("similarity") >= threshold).distinct())
