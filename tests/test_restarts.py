"""Restarts and incremental runs give the same tables as one clean run."""

import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from repotrace.plans import jobs as J
from repotrace.plans import linkage as L
from repotrace.plans import profiles as Pr
from repotrace.sources.csv_io import read_csv, write_csv
from repotrace.sources.extracts import Extracts
from repotrace.sources.schemas import EXTRACTS
from repotrace.streaming import url_streams as U
from tests.compare import spark_rows


def _landing(spark, df, folder, parts):
    """Write a table as numbered files arriving one after another, in collection order."""
    ordered = df.withColumn("__part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("collected_at",
                                                                      "oaire_result_id")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/staging/part-{p:03d}"
        ordered.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(src, landing):
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(landing, os.path.basename(src) + name))


def test_url_streams_resume_without_loss_or_double_count(spark, data_dir, scratch):
    ex = Extracts(spark, f"{data_dir}/odd")
    parts = _landing(spark, ex.result_urls, scratch, 4)
    landing = f"{scratch}/landing"
    hosts, daily, dedup = f"{scratch}/hosts", f"{scratch}/daily", f"{scratch}/dedup"
    for i, part in enumerate(parts):
        _arrive(part, landing)
        if i in (1, 3):
            U.url_host_counts(spark, landing, hosts, max_files_per_trigger=1)
            U.daily_source_counts(spark, landing, daily, max_files_per_trigger=1)
            U.distinct_url_records(spark, landing, dedup, max_files_per_trigger=1)
    got = spark_rows(U.url_host_counts(spark, landing, hosts))
    assert got == spark_rows(Pr.url_hosts(ex.result_urls))
    day = ex.result_urls.groupBy("data_source_id", F.to_date("collected_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_distinct("oaire_result_id").alias("works"))
    assert spark_rows(U.daily_source_counts(spark, landing, daily)) == spark_rows(day)
    assert spark_rows(U.distinct_url_records(spark, landing, dedup)) == \
        spark_rows(ex.result_urls.distinct())


def test_late_records_count_in_their_own_day(spark, scratch):
    rows = [("w1", "http://a.org/1", "s1", "2020-05-01 10:00:00"),
            ("w2", "http://a.org/2", "s1", "2020-05-02 10:00:00"),
            ("w3", "http://a.org/3", "s1", "2019-01-01 10:00:00"),
            ("w3", "http://a.org/3", "s1", "2019-01-01 10:00:00")]
    df = spark.createDataFrame(rows, "oaire_result_id string, oaire_url string, "
                                     "data_source_id string, collected_at string").select(
        "oaire_result_id", "oaire_url", "data_source_id",
        F.to_timestamp_ntz("collected_at").alias("collected_at"))
    landing = f"{scratch}/landing"
    df.limit(2).coalesce(1).write.parquet(f"{landing}/first")
    out = U.daily_source_counts(spark, landing, f"{scratch}/state")
    df.where("oaire_result_id = 'w3'").coalesce(1).write.parquet(f"{landing}/second")
    out = {(str(r.day), r.rows, r.works) for r in
           U.daily_source_counts(spark, landing, f"{scratch}/state").collect()}
    assert out == {("2020-05-01", 1, 1), ("2020-05-02", 1, 1), ("2019-01-01", 2, 1)}


def test_link_stream_counts_each_link_once(spark, data_dir, scratch):
    ex = Extracts(spark, f"{data_dir}/sf0.001")
    landing = f"{scratch}/links"
    ex.result_project.repartition(3).write.parquet(f"{landing}/a")
    ex.result_project.limit(50).write.parquet(f"{landing}/b")
    got = U.grant_work_counts(spark, landing, ex.graph_project, f"{scratch}/state",
                              max_files_per_trigger=2)
    projects = L.funded_projects(ex.graph_project).where(F.col("corda_id").isNotNull())
    want = (ex.result_project.join(projects, "oaire_project_id").groupBy("corda_id")
            .agg(F.count_distinct("oaire_result_id").alias("works")))
    assert spark_rows(got) == spark_rows(want)


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # made-up values chosen to stress quoting, accents, blanks and missing values
    rows = [('a,b', 'say "hi"', True, 1, 0.5), ("é ü", "", False, None, None),
            (None, "  padded  ", None, 3, 1e-9)]
    df = spark.createDataFrame(rows, "a string, b string, c boolean, n long, x double")
    write_csv(df, f"{scratch}/out")
    back = read_csv(spark, f"{scratch}/out", df.schema)
    assert spark_rows(back) == spark_rows(df)
    text = "".join(open(os.path.join(f"{scratch}/out", f)).read()
                   for f in sorted(os.listdir(f"{scratch}/out")) if f.endswith(".csv"))
    assert '"say ""hi"""' in text and "TRUE" in text and "NA" in text


def test_extract_validation_fails_on_wrong_type(spark, scratch):
    from repotrace.sources.extracts import SchemaMismatch, read_extract
    spark.createDataFrame([("x", "y")], "grant_id string, acronym string").write.parquet(
        f"{scratch}/grants.parquet")
    with pytest.raises(SchemaMismatch):
        read_extract(spark, f"{scratch}/grants.parquet", "grants")


def test_extract_validation_counts(spark):
    t = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "k long, v string")
    out = {(r.rule, r.violations) for r in J.extract_validation({"T": t}).collect()}
    assert out == {("rows", 3), ("null_key", 1), ("repeated_row", 1)}


def test_streams_count_afresh_when_a_file_was_replaced(spark, data_dir, scratch):
    urls = Extracts(spark, f"{data_dir}/sf0.001").result_urls
    landing, states = f"{scratch}/landing with+signs", f"{scratch}/states"
    urls.coalesce(1).write.parquet(landing)
    first = U.state_for(spark, landing, states)
    U.url_host_counts(spark, landing, first)
    assert U.state_for(spark, landing, states) == first
    fewer = urls.where(F.crc32("oaire_url") % 2 == 0)
    fewer.coalesce(1).write.parquet(f"{scratch}/fewer")
    name, = [n for n in os.listdir(landing) if n.endswith(".parquet")]
    new, = [n for n in os.listdir(f"{scratch}/fewer") if n.endswith(".parquet")]
    os.replace(f"{scratch}/fewer/{new}", f"{landing}/{name}")
    os.utime(f"{landing}/{name}", (2_000_000_000, 2_000_000_000))
    # the checksum beside the file belongs to the one replaced
    os.replace(f"{scratch}/fewer/.{new}.crc", f"{landing}/.{name}.crc")
    second = U.state_for(spark, landing, states)
    assert second != first
    assert spark_rows(U.url_host_counts(spark, landing, second)) == spark_rows(Pr.url_hosts(fewer))
    assert U.state_for(spark, landing, states) == second


def test_streams_without_files_have_no_counts(spark, data_dir, scratch):
    os.makedirs(f"{scratch}/landing")
    got = U.daily_source_counts(spark, f"{scratch}/landing", f"{scratch}/state")
    assert got.columns == ["data_source_id", "day", "rows", "works"] and got.isEmpty()
