"""Joins with explicit NULL rules.

Grouping keys such as panel, domain and work type treat NULL as a value, so joins on them
are null-safe. Ids never match on NULL: a missing id must not cross-multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join on same-named keys where NULL matches NULL; the keys appear once, from the left."""
    r = right
    renamed = {}
    for k in keys:
        alias = f"__r_{k}"
        renamed[k] = alias
        r = r.withColumnRenamed(k, alias)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[renamed[k]])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*renamed.values())



def inherit_from_parent(df: DataFrame, key: str, parent_key: str, attribute: str,
                        own_name: str) -> DataFrame:
    """Fill a missing attribute from the parent row, one hop only.

    ``own_name`` keeps the row's own value; ``attribute`` becomes own value or, when that is
    NULL, the parent's own (not inherited) value. Keys are unique, so rows never multiply.
    """
    parents = df.select(F.col(key).alias("__parent_id"),
                        F.col(attribute).alias("__parent_value"))
    joined = df.join(parents, F.col(parent_key) == F.col("__parent_id"), "left")
    return (joined.withColumn(own_name, F.col(attribute))
            .withColumn(attribute, F.coalesce(F.col(attribute), F.col("__parent_value")))
            .drop("__parent_id", "__parent_value"))
