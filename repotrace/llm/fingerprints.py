"""One-permutation MinHash fingerprints of documents, in built-in functions only.

Each five-word shingle is hashed once. The hash says which of the bins it falls into, and each
bin keeps its smallest hash. An empty bin borrows from the filled bin that comes first in the
empty bin's own random order of all bins (optimal densification), so that equal sets stay equal
and no bin is favoured. Only the low byte of each bin is stored; two unrelated bins agree on it
once in 256, which the likeness corrects for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from repotrace.llm.common import documents, words_of

BINS = 128
SHINGLE = 5
CHANCE = 1 / 256


def add_fingerprint(df: DataFrame, text_col: str, out: str, bins: int = BINS) -> DataFrame:
    """Add ``out``, one byte for each bin (array<tinyint>), from the text in ``text_col``. A
    text of one to four words is one shingle; without words the array is empty.

    ``bins`` is a power of two, 256 at most. Each step is a column of its own because the next
    one reads it in a loop over array elements.
    """
    bits = bins.bit_length() - 1
    bin_of = lambda x: F.shiftright(x, 56)
    last = F.greatest(F.size("__words") - SHINGLE, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("__words", i + k) for k in range(SHINGLE)]))
    # the bin in front of 56 bits of the hash: sorting puts each bin's smallest hash first
    keyed = F.transform("__hashes", lambda h: F.shiftleft(F.shiftrightunsigned(h, 64 - bits), 56)
                        .bitwiseOR(h.bitwiseAND(F.lit((1 << 56) - 1))))
    firsts = F.filter("__sorted", lambda x, i: (i == 0) | (
        bin_of(x) != bin_of(F.get("__sorted", i - 1))))
    low = lambda x: x.bitwiseAND(F.lit(255))
    borrowed = lambda i: low(F.array_min(F.transform("__firsts", lambda x: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(i, bin_of(x)), 9), 8).bitwiseOR(low(x)))))
    empty = F.array_except(F.sequence(F.lit(0), F.lit(bins - 1)), F.transform(
        "__firsts", lambda x: bin_of(x).cast("int")))
    # filled and borrowed bytes behind their bin numbers, then in order of the bins
    every = F.sort_array(F.concat(
        F.transform("__firsts", lambda x: F.shiftleft(bin_of(x), 8).bitwiseOR(low(x))),
        F.transform(empty, lambda i: F.shiftleft(i.cast("long"), 8).bitwiseOR(borrowed(i)))))
    filled = F.transform(every, lambda x: (low(x) - 128).cast("tinyint"))
    return (df.withColumn("__words", words_of(F.col(text_col)))
            .withColumn("__hashes", F.when(F.size("__words") > 0, hashes)
                        .otherwise(F.array().cast("array<long>")))
            .withColumn("__sorted", F.sort_array(keyed))
            .withColumn("__firsts", firsts)
            .withColumn(out, F.when(F.size("__firsts") > 0, filled)
                        .otherwise(F.array().cast("array<tinyint>")))
            .drop("__words", "__hashes", "__sorted", "__firsts"))


def packed(fingerprint: Column) -> Column:
    """A fingerprint as a string of two hexadecimal digits for each bin."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda b: F.lpad(
        F.hex(b.cast("int") + 128), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two shingle sets, 0 to 1. Two texts without words
    are alike, one without words is like no other."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)
    estimate = F.greatest(F.lit(0.0), (equal - CHANCE) / (1 - CHANCE))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), estimate).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def with_next(df: DataFrame, id_col: str, carried: list[str], rows_per_range: int = 500,
              most_ranges: int = 8192) -> DataFrame:
    """Add ``next_<column>`` for each carried column: its value in the row with the next id, and
    in the first row after the last. Rows with equal ids follow each other in the order of the
    carried columns. A row without an id is its own next.

    The ids are cut into ranges at quantiles, which are ids that occur. The first row of each
    range also goes to the range before it, so every next row is in its range and the table is
    shuffled once.
    """
    ids = df.select(id_col).where(F.col(id_col).isNotNull())
    ranges = max(1, min(most_ranges, ids.count() // rows_per_range))
    cuts = ids.agg(F.min(id_col).alias("first"), F.percentile_approx(
        id_col, [i / ranges for i in range(ranges)], 10 * ranges).alias("cuts")).first()
    starts = sorted({cuts.first, *(cuts.cuts or [])}) if cuts.first is not None else [0]
    # find the range in two steps, over the first starts of groups and then inside one group
    step = max(1, int(len(starts) ** 0.5))
    below = lambda values: F.size(F.filter(values, lambda s: s <= F.col(id_col)))
    part = (below(F.lit(starts[::step])) - 1) * step
    inside = below(F.slice(F.lit(starts), F.col("__part") + 1, step))
    own = F.when(F.col(id_col).isNull(), F.pmod(F.xxhash64(*carried), F.lit(len(starts))))
    ranged = (df.withColumn("__part", F.greatest(part, F.lit(0)))
              .withColumn("__range", F.coalesce(own, F.col("__part") + inside - 1).cast("int")))
    leads = F.col(id_col) == F.get(F.lit(starts), F.col("__range"))
    home = F.struct(F.col("__range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("__range") - 1, F.lit(len(starts))).cast("int").alias("range"),
                      F.lit(True).alias("guest"))
    dealt = ranged.withColumn("__at", F.explode(
        F.when(F.coalesce(leads, F.lit(False)), F.array(home, before)).otherwise(F.array(home)))
    ).withColumn("__range", F.col("__at.range")).withColumn("__guest", F.col("__at.guest"))
    order = W.partitionBy("__range").orderBy("__guest", id_col, *carried)
    dealt = dealt.withColumn("__next", F.lead(F.struct(*carried)).over(order))
    return dealt.where(~F.col("__guest")).select(*df.columns, *[
        F.when(F.col(id_col).isNull(), F.col(c)).otherwise(F.col(f"__next.{c}")).alias(f"next_{c}")
        for c in carried])


def run_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half is replaced by the start
    of the next document, with their likeness to each other and to the next document."""
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(add_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = marked.withColumn("n_chars", F.char_length("text").cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                           F.substring("next_text", F.lit(1), half)))
    edited = add_fingerprint(edited.drop("text", "next_text"), "edited", "other")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("own")).alias("fingerprint"), packed(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"))
