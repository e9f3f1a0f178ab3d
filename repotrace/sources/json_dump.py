"""Line-delimited JSON dumps read as one table.

Files of one dump folder may carry different fields. Reading the folder with the declared
schema fills fields a file lacks with NULL, matched by name, in one parallel scan (the same
result as reading each file and stacking them by column name, without a per-file loop).
``FAILFAST`` stops on a record that does not fit the schema instead of nulling it silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from repotrace.sources.schemas import EXTRACTS


def read_json_dump(spark: SparkSession, folder: str, schema: T.StructType | None = None,
                   glob: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema or EXTRACTS["datasources"]).option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(folder)
