"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles Spark's percentile sketch; both merge
partial sketches map-side, so only small per-group sketches cross the shuffle. Heavy hitters
use a Misra-Gries summary per partition: each map task keeps at most ``k`` counters, so the
shuffle carries at most ``k`` rows per partition however many distinct values there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: str, rsd: float = 0.01) -> Column:
    """Estimated number of distinct non-NULL values (relative standard deviation ``rsd``)."""
    return F.approx_count_distinct(F.col(c), rsd)


def approx_quantiles(c: str, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Values whose rank is within about 1/accuracy of n from each requested rank."""
    return F.percentile_approx(F.col(c), probabilities, accuracy)


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:k] - cut
    return kept[kept > 0]


def misra_gries(values: DataFrame, column: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``column``, merged by value.

    Each estimate is a lower bound of the true count and is short by at most n/(k+1) for n
    input rows. Every value with more than n/(k+1) rows survives.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            add = batch[column].value_counts()
            counts = add if counts.empty else counts.add(add, fill_value=0).astype("int64")
            counts = _reduce(counts, k)
        yield pd.DataFrame({column: counts.index.astype(object), "count": counts.values})

    schema = f"`{column}` string, count long"
    partial = values.select(column).mapInPandas(summarise, schema)
    return partial.groupBy(column).agg(F.sum("count").alias("count"))
