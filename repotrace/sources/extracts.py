"""Read the raw extracts with their declared schemas.

A column whose stored type differs from the declaration stops the run before any work is
scheduled, instead of silently reading as NULL. Extra stored columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from repotrace.sources.csv_io import read_exact_csv, read_positional_csv
from repotrace.sources.json_dump import read_json_dump
from repotrace.sources.schemas import EXTRACTS
from repotrace.sources.workbook import read_workbooks


class SchemaMismatch(ValueError):
    """A stored column has a type other than the declared one, or is missing."""


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fa = {f.name: f.dataType for f in a.fields}
        return all(f.name in fa and _same_type(fa[f.name], f.dataType) for f in b.fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return type(a) is type(b)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise SchemaMismatch when a declared column is absent or stored with another type."""
    have = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if not _same_type(have[field.name], field.dataType):
            raise SchemaMismatch(f"{name}: column {field.name} is stored as "
                                 f"{have[field.name].simpleString()}, declared "
                                 f"{field.dataType.simpleString()}")


_checked: set[tuple[str, str, str, int]] = set()


def _changed_at(spark: SparkSession, path: str) -> int:
    """When files last came or went in a table's folder; 0 where the storage does not say."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(where).getModificationTime()


def stored_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The common schema of all part files, whose footers Spark reads in parallel."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{name}: part files store a column with different types") from error


def read_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet extract, checked against and projected to its declared schema.

    The types of all part files are checked, again whenever the folder has changed; reads then
    use the declared schema directly, which skips Spark's schema inference job. A column that
    only some part files lack reads as NULL there.
    """
    declared = EXTRACTS[name]
    changed = _changed_at(spark, path)
    key = (spark.sparkContext.applicationId, path, name, changed)
    if not changed or key not in _checked:
        check_schema(name, stored_schema(spark, path, name), declared)
        _checked.add(key)
    return spark.read.schema(declared).parquet(path)


def _headerless(read) -> Callable[[SparkSession, str, str], DataFrame]:
    def run(spark: SparkSession, path: str, name: str, reader: DataStreamReader | None = None) -> DataFrame:
        fields = EXTRACTS[name].fields
        if reader is not None:
            reader = reader.schema(", ".join(f"_c{i} string" for i in range(len(fields))))
        return read(spark, path, {i: f.name for i, f in enumerate(fields, 1)},
                    {f.name: f.dataType.simpleString() for f in fields}, reader=reader)
    return run


READERS = {
    "parquet": read_extract,
    "json": lambda spark, path, name: read_json_dump(spark, path, EXTRACTS[name]),
    "xlsx": lambda spark, path, name: read_workbooks(spark, path, schema=EXTRACTS[name]),
    "exact.csv": _headerless(read_exact_csv),
    "csv": _headerless(read_positional_csv),
}

# how files of these kinds are read as they arrive
STREAM_READERS = {
    "parquet": lambda spark, path, name, reader: reader.schema(EXTRACTS[name]).parquet(path),
    "json": lambda spark, path, name, reader: reader.schema(EXTRACTS[name]).json(path),
    "exact.csv": READERS["exact.csv"],
    "csv": READERS["csv"],
}


class Extracts:
    """Lazy access to the raw extracts of a folder, one file or folder for each table.

    ``<name>.parquet`` is read if it exists; else ``<name>.json`` (line-delimited JSON files),
    ``<name>.xlsx`` (a folder of workbooks), ``<name>.exact.csv`` or ``<name>.csv`` (no header, columns
    in the declared order), with the same names and types. An exact file keeps NULL, empty text and
    the text 'NA' apart; in the other, 'NA' is NULL.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Where a table lies, in whatever format it has."""
        kind = next((k for k in READERS if self._exists(f"{self.folder}/{name}.{k}")), "parquet")
        return f"{self.folder}/{name}.{kind}"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in EXTRACTS:
            raise AttributeError(name)
        if name not in self._cache:
            path = self.path(name)
            self._cache[name] = READERS[path[len(f"{self.folder}/{name}."):]](self.spark, path, name)
        return self._cache[name]

    def _exists(self, path: str) -> bool:
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(where)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
