"""Streaming views of arriving work URL records and work/project links.

Each function starts its streaming queries with an ``availableNow`` trigger (process what
has arrived, then stop) and returns the current result table. Run again with the same
folders, a query resumes from its checkpoint: records already counted are not read again,
and a batch that was interrupted is replayed. Running counts are kept in the checkpoint's state
alone and are read from there, so each record counts exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.functions.text import url_host
from repotrace.operators.joins import null_safe_join
from repotrace.plans.linkage import funded_projects
from repotrace.session import input_folder
from repotrace.sources.extracts import STREAM_READERS, Extracts
from repotrace.sources.schemas import EXTRACTS


def arriving(spark: SparkSession, source: str, table: str,
             max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream with the table's declared schema.

    ``source`` is a folder that files arrive in (subfolders included) or a single file (its folder is
    watched for that file name only). A name that ends in ``.json``, ``.exact.csv`` or ``.csv`` tells
    the format, as for ``Extracts``; under any other name the files are Parquet.
    """
    name = source.rstrip("/")
    if name.endswith(".xlsx"):
        raise ValueError(f"workbooks cannot be read as a stream: {source}")
    read = STREAM_READERS[next((k for k in STREAM_READERS if name.endswith(f".{k}")), "parquet")]
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        folder, file = os.path.split(name)
        return read(spark, folder, table, reader.option("pathGlobFilter", file))
    return read(spark, source, table, reader.option("recursiveFileLookup", "true"))


def _run_counts(*runs: tuple[DataFrame, str]) -> None:
    """Start the counting queries together, so their micro-batches share the cluster, and wait for
    all of them; a failure in any one is raised after the others stop."""
    queries = [counts.writeStream.outputMode("update").format("noop")
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
               for counts, checkpoint in runs]
    error = None
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as e:
            error = error or e
    if error is not None:
        for query in queries:
            if query.isActive:
                query.stop()
        raise error


def _counts(spark: SparkSession, checkpoint: str, keys: dict[str, str], name: str) -> DataFrame:
    """The row counts per key that a stopped counting query holds; none if no file has arrived."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/state")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        types = ", ".join(f"{key} {kind}" for key, kind in keys.items())
        return spark.createDataFrame([], f"{types}, {name} long")
    # operator 0 is the last one of the query, the count itself
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    return state.select("key.*", F.col("value.count").alias(name))


def _rows_and_works(urls: DataFrame, keys: dict[str, str], state: str) -> DataFrame:
    """Running rows and distinct works per key; late and repeated records all count.

    Two stateful queries share the source: one counts rows, the other keeps each work of a key
    once and counts those.
    """
    rows, works = f"{state}/checkpoints/rows", f"{state}/checkpoints/works"
    _run_counts((urls.groupBy(*keys).agg(F.count("*")), rows),
                (urls.dropDuplicates([*keys, "oaire_result_id"]).groupBy(*keys).agg(F.count("*")),
                 works))
    spark = urls.sparkSession
    return null_safe_join(_counts(spark, rows, keys, "rows"), _counts(spark, works, keys, "works"),
                          list(keys)).select(*keys, "rows", "works")


def url_host_counts(spark: SparkSession, source: str, state: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows and distinct works per URL host."""
    urls = arriving(spark, source, "result_urls", max_files_per_trigger).select(
        url_host("oaire_url").alias("domain"), "oaire_result_id")
    return _rows_and_works(urls, {"domain": "string"}, state)


def daily_source_counts(spark: SparkSession, source: str, state: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows and distinct works per (hosting source, UTC day of collection)."""
    urls = arriving(spark, source, "result_urls", max_files_per_trigger).select(
        "data_source_id", F.to_date("collected_at").alias("day"), "oaire_result_id")
    return _rows_and_works(urls, {"data_source_id": "string", "day": "date"}, state)


def distinct_url_records(spark: SparkSession, source: str, state: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct URL record once to a Parquet table as records arrive.

    The file sink's commit log makes the output exactly once across restarts; the
    deduplication state remembers every record written, so a repeat arriving later is
    dropped.
    """
    urls = arriving(spark, source, "result_urls", max_files_per_trigger)
    cols = ["oaire_result_id", "oaire_url", "data_source_id", "collected_at"]
    query = (urls.dropDuplicates(cols).writeStream.format("parquet").outputMode("append")
             .option("path", f"{state}/records")
             .option("checkpointLocation", f"{state}/checkpoints/records")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(EXTRACTS["result_urls"]).parquet(f"{state}/records").select(*cols)


def grant_work_counts(spark: SparkSession, source: str, graph_project: DataFrame, state: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct works per programme grant as work/project links arrive.

    The programme projects are a static table joined to each micro-batch; repeated links
    are kept once by the (grant, work) deduplication state.
    """
    projects = funded_projects(graph_project).where(F.col("corda_id").isNotNull()).select(
        "oaire_project_id", "corda_id")
    links = arriving(spark, source, "result_project", max_files_per_trigger)
    pairs = (links.join(projects, "oaire_project_id").select("corda_id", "oaire_result_id")
             .dropDuplicates(["corda_id", "oaire_result_id"]))
    checkpoint = f"{state}/checkpoints/works"
    _run_counts((pairs.groupBy("corda_id").agg(F.count("*")), checkpoint))
    return _counts(spark, checkpoint, {"corda_id": "long"}, "works")


def files_changed(spark: SparkSession, source: str, state: str) -> bool:
    """Whether a file that the streams of a state folder have read is gone or was replaced."""
    logs = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state}/checkpoints/*/sources/0")
    fs = logs.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(logs):
        return False
    # checkpoints list the files read as JSON lines below a version line, which reads as NULL
    read = spark.read.schema("path string, timestamp long").json(logs.toString()).where(
        F.col("path").isNotNull())
    present = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
               .select(F.col("_metadata.file_path").alias("path"),
                       F.unix_millis("_metadata.file_modification_time").alias("timestamp")))
    one_slash = F.regexp_replace("path", "^file:/+", "file:/")
    return not read.withColumn("path", one_slash).join(
        present.withColumn("path", one_slash), ["path", "timestamp"], "left_anti").isEmpty()


def state_for(spark: SparkSession, source: str, folder: str) -> str:
    """The state to go on from: the newest below ``folder``, or a new one if files that it has
    counted were replaced or removed since."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    newest = max([int(s.getPath().getName().removeprefix("start-")) for s in fs.listStatus(path)],
                 default=0) if fs.exists(path) else 0
    state = f"{folder}/start-{newest}"
    return f"{folder}/start-{newest + 1}" if files_changed(spark, source, state) else state


# The runs below keep their state per input folder: called again, they read only files that
# have arrived since, and a stopped run goes on from its last finished batch. If a file was
# replaced, they count afresh. A backlog is taken in batches of this many files.
FILES_PER_BATCH = 1000


def run_url_stream_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    source = Extracts(spark, folder).path("result_urls")
    state = state_for(spark, source, input_folder(spark, "url_host_counts", folder))
    return url_host_counts(spark, source, state, FILES_PER_BATCH)


def run_url_stream_daily_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    source = Extracts(spark, folder).path("result_urls")
    state = state_for(spark, source, input_folder(spark, "daily_source_counts", folder))
    return daily_source_counts(spark, source, state, FILES_PER_BATCH)


def run_url_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    source = Extracts(spark, folder).path("result_urls")
    state = state_for(spark, source, input_folder(spark, "url_dedup", folder))
    return distinct_url_records(spark, source, state, FILES_PER_BATCH)


def run_link_stream_grant_works(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    source = ex.path("result_project")
    state = state_for(spark, source, input_folder(spark, "grant_work_counts", folder))
    return grant_work_counts(spark, source, ex.graph_project, state, FILES_PER_BATCH)
