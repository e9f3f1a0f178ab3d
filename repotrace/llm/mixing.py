"""Mixing sources to target weights, with exact word budgets and no sampling noise.

Every document gets a hash as its random place in its source. The source is sorted by that
place in key ranges, so the largest source is spread over many tasks, and distributed prefix
sums of the word counts say where its budget ends. A budget above the source's own size takes
the whole source again, once for each epoch, and cuts the last one. The document in which a budget
ends is taken up to that word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from repotrace.llm.common import (BLANKS, documents, running_total, small_side, words_of,
                                  written)


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """Word budgets (source, source_size, target) from (source, source_size).

    Sources in code point order, NULL last, weigh 1, 2, 3 and so on in turn and share the sum
    of all sizes. No target is above ``most`` times its source's size; the excess goes to the
    others by weight. The table has one row for each source, which is ordered as a whole.
    """
    weighed = sizes.withColumn("weight", F.lit(1) + F.pmod(F.row_number().over(
        W.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3)))
    full = F.lit(float(most)) * F.col("source_size")
    # sources reach their limit in the order of limit per weight; with the first k at theirs,
    # the rest share what is left, and the true level is the highest of these shares
    by_limit = W.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(W.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(W.currentRow, W.unboundedFollowing)
    everything = W.partitionBy()
    left = (F.sum("source_size").over(everything)
            - F.coalesce(F.sum(full).over(earlier), F.lit(0.0)))
    level = weighed.withColumn("share", left / F.sum("weight").over(onward))
    return level.select("source", "source_size", F.least(
        full, F.max("share").over(everything) * F.col("weight")).alias("target"))


def _place(doc_id: Column, size: Column, seed: int) -> Column:
    """A document's random place in its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, size), 1)


def mix_plan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", most: int = 3, seed: int = 17) -> DataFrame:
    """One row (doc_id, size, source_size, target, copies, part, taken, source) for each input row.

    ``size`` is the text's word count (NULL: 0), ``copies`` how often the mix takes the whole
    document, ``part`` how many of its first words it takes once more, and ``taken`` the words that
    makes. A source's taken words equal its target, rounded to whole words; one document at most of
    each source is taken in part. NULL is a source of its own. Reruns give the same plan; rows
    equal in id and size are interchangeable. Other columns are ignored.
    """
    size = F.size(words_of(F.col(text_col))).cast("long")
    rows = df.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                     size.alias("size"))
    rows = written(rows.withColumn("place", _place(F.col("doc_id"), F.col("size"), seed)), "mix")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(
        F.lit(0))
    budgets = (source_targets(sizes, most).withColumnRenamed("source", "of")
               .withColumn("epochs", epochs)
               .withColumn("rest", budget - F.col("epochs") * F.col("source_size")))
    placed = running_total(rows, ["source"], "place", "size", "before", ["doc_id", "size"])
    whole = F.col("before") + F.col("size") <= F.col("rest")
    return (placed.join(budgets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", (F.col("epochs") + whole.cast("long")).cast("int"))
            .withColumn("part", F.when(whole, F.lit(0)).otherwise(
                F.greatest(F.col("rest") - F.col("before"), F.lit(0))).cast("long"))
            .select("doc_id", "size", "source_size", "target", "copies", "part",
                    (F.col("size") * F.col("copies") + F.col("part")).alias("taken"), "source"))


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its n-th word, with its white space as it is."""
    # pieces start at words; white space before the first word is a piece of its own
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    led = text.rlike(r"\A[\x20\x09-\x0D]").cast("int")
    return F.rtrim(F.array_join(F.slice(pieces, 1, n.cast("int") + led), ""), F.lit(BLANKS))


def mixed_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", most: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: each input row as often as the plan takes it, with all its columns; a copy
    taken in part has the first words of the text. Rows that share id, source and size are taken
    alike.

    Within a source the plan only depends on whether a document comes before the place where the
    budget ends. The texts meet these ends, one row for each source, and are not shuffled.
    """
    order = [_place(F.col("doc_id"), F.col("size"), seed).alias("place"), "doc_id", "size"]
    ends = written(mix_plan(df, id_col, text_col, source_col, most, seed)
                   .groupBy(F.col("source").alias("__source")).agg(
                       F.min("copies").alias("__fewest"),
                       F.max(F.struct("copies", F.struct(*order).alias("at"))).alias("__last"),
                       F.max(F.when(F.col("part") > 0, F.struct(
                           "copies", F.struct(*order).alias("at"), "part"))).alias("__cut")), "mix-ends")
    size = F.size(words_of(F.col(text_col))).cast("long")
    at = F.struct(_place(F.col(id_col), size, seed).alias("place"), F.col(id_col).alias("doc_id"),
                  size.alias("size"))
    copies = F.when(F.col("__at") <= F.col("__last.at"), F.col("__last.copies")).otherwise(F.col("__fewest"))
    cut = (F.col("__at") == F.col("__cut.at")) & (F.col("__copies") == F.col("__cut.copies"))
    text = F.when(F.col("__copy") > F.col("__copies"), first_words(F.col(text_col), F.col("__part"))).otherwise(
        F.col(text_col))
    return (df.withColumn("__at", at).join(small_side(ends), F.col(source_col).eqNullSafe(F.col("__source")))
            .withColumn("__copies", copies)
            .withColumn("__part", F.when(cut, F.col("__cut.part")).otherwise(F.lit(0)))
            .withColumn("__taken", F.col("__copies") + (F.col("__part") > 0).cast("int"))
            .where(F.col("__taken") > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__taken"))))
            .withColumn(text_col, text).select(*df.columns))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the weighted mix takes from every document."""
    return mix_plan(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken")
