"""Exact aggregates with explicit NULL rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_distinct_values(*cols: str) -> Column:
    """Distinct count where NULL counts as one value (as R's ``n_distinct``)."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))



def count_distinct_where(c: str, test: Column) -> Column:
    """Distinct non-NULL values of ``c`` among rows where ``test`` holds."""
    return F.count_distinct(F.when(test, F.col(c)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))


def with_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row (broadcast, no shuffle)."""
    return df.crossJoin(F.broadcast(total))
