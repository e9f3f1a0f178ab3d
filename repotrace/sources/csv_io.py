"""CSV with a header, 'NA' for missing values, doubled quotes and TRUE/FALSE booleans.

This is the exchange format of the original analysis scripts. Values are written untrimmed;
an empty string is written as a quoted empty field so it stays distinct from NULL. A literal
text 'NA' cannot be told apart from a missing value in this format.

Where every value must survive, ``write_exact_csv`` marks what CSV cannot say with a backslash: ``\\N``
for NULL, ``\\E`` for an empty text, ``\\n`` and ``\\r`` for line ends and ``\\\\`` for a backslash. Every
record is one line, so large files can be read in parts by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

WRITE_OPTIONS = {
    "header": "true", "nullValue": "NA", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    "header": "true", "nullValue": "NA", "quote": '"', "escape": '"', "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}

# fields of exact files are never empty, and no text stands for a missing value
EXACT = {"header": "false", "nullValue": "\\0"}


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as TRUE/FALSE text; arrays and structs written empty as they have no CSV form."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "TRUE").when(~c, "FALSE")
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.lit(None).cast("string")
        elif isinstance(f.dataType, T.NullType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder (one part file per partition, each with the header)."""
    csv_ready(df).write.options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             multi_line: bool = False) -> DataFrame:
    """Read a header CSV with a declared schema; 'TRUE'/'FALSE' read back as booleans.

    ``multi_line`` allows line breaks inside quoted values at the cost of file splitting.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType)
                      else f.dataType, True) for f in schema.fields])
    df = (spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
          .schema(text_schema).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c == "TRUE", True).when(c == "FALSE", False)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _named(df: DataFrame, positions: dict[int, str], types: dict[str, str] | None) -> DataFrame:
    types = types or {}
    return df.select(*[F.col(f"_c{pos - 1}").cast(types.get(name, "string")).alias(name)
                       for pos, name in positions.items()])


def read_positional_csv(spark: SparkSession, path: str, positions: dict[int, str],
                        types: dict[str, str] | None = None, multi_line: bool = True,
                        reader: DataFrameReader | DataStreamReader | None = None) -> DataFrame:
    """Read a headerless extract and name chosen 1-based positions; other columns are dropped.

    Values may hold line breaks, so a file is read by one task. Pass ``multi_line=False`` for
    extracts without them, whose files are then read in parts. A ``reader`` of a stream must have a
    schema that names its columns ``_c0``, ``_c1`` and so on.
    """
    df = (reader or spark.read).options(
        **READ_OPTIONS | {"header": "false", "multiLine": str(multi_line).lower()}).csv(path)
    return _named(df, positions, types)


def write_exact_csv(df: DataFrame, path: str) -> None:
    """Write a headerless CSV from which ``read_exact_csv`` restores every value."""
    _exact_fields(df, "\\N").write.options(**WRITE_OPTIONS | EXACT).csv(path)


def read_exact_csv(spark: SparkSession, path: str, positions: dict[int, str], types: dict[str, str] | None = None,
                   reader: DataFrameReader | DataStreamReader | None = None) -> DataFrame:
    """Read chosen 1-based positions of files that ``write_exact_csv`` wrote. A ``reader`` of a stream
    must have a schema that names its columns ``_c0``, ``_c1`` and so on."""
    df = (reader or spark.read).options(**READ_OPTIONS | EXACT).csv(path)
    return _named(df.select(*[exact_value(F.col(c)).alias(c) for c in df.columns]), positions, types)


def write_result_csv(df: DataFrame, path: str) -> None:
    """Write a CSV with a header and ``NA`` for NULL from which ``read_result_csv`` restores every value:
    the text 'NA' is written ``\\NA``, and the other marks are those of exact files. The files are
    compressed with gzip, as results repeat ids and names in very many rows."""
    _exact_fields(csv_ready(df), "NA").write.options(
        **WRITE_OPTIONS | EXACT | {"header": "true", "compression": "gzip"}).csv(path)


def read_result_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read files that ``write_result_csv`` wrote, as text unless a schema gives the types."""
    df = read_result_fields(spark, path)
    types = {f.name: f.dataType for f in schema} if schema else {}
    return df.select(*[exact_value(F.col(f"`{c}`"), "NA").cast(types.get(c, "string")).alias(c)
                       for c in df.columns])


def read_result_fields(spark: SparkSession, path: str) -> DataFrame:
    """The fields of such files as they are written; ``exact_value(field, "NA")`` gives their values."""
    return spark.read.options(**READ_OPTIONS | EXACT | {"header": "true"}).csv(path)


def _exact_fields(df: DataFrame, missing: str) -> DataFrame:
    """Every value as a field of one line that is never empty; ``missing`` stands for NULL."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    for mark, sign in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = text.select(*[F.replace(F.col(f"`{c}`"), F.lit(mark), F.lit(sign)).alias(c) for c in df.columns])
    return text.select(*[
        F.when(F.col(f"`{c}`").isNull(), missing).when(F.col(f"`{c}`") == "", "\\E")
        .when(F.col(f"`{c}`") == missing, "\\" + missing).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns])


def exact_value(field: Column, missing: str = "\\N") -> Column:
    """The value that a field of an exact CSV stands for."""
    parts = F.transform(F.split(field, r"\\\\", -1), lambda part: F.replace(F.replace(
        part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return (F.when(field == missing, None).when(field == "\\E", "").when(field == "\\" + missing, missing)
            .when(F.contains(field, F.lit("\\")), F.array_join(parts, "\\")).otherwise(field))
