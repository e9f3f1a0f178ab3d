"""Named tables for SQL: publish a DataFrame under a name, run SQL, store the result.

Publishing writes the data to the table store (so the name survives the job and the SQL runs
against the written table, not a recomputation) and registers a session view of that name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repotrace.sources.store import TableStore


def publish_table(spark: SparkSession, store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as table ``name`` and make it visible to SQL under that name."""
    store.write(name, df)
    stored = store.read(name)
    stored.createOrReplaceTempView(name)
    return stored



def sql_to_table(spark: SparkSession, store: TableStore, sql: str, destination: str) -> DataFrame:
    """Run SQL over published tables and store the result as ``destination``."""
    return publish_table(spark, store, destination, spark.sql(sql))
