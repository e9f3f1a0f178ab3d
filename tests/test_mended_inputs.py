"""Folder tables in streams, and values that are easy to change."""

import pytest
from pyspark.sql import functions as F

from repotrace.functions.text import url_host
from repotrace.plans.identity import work_identity_clusters
from repotrace.sources.extracts import Extracts
from repotrace.sources.workbook import _number_text
from repotrace.streaming.url_streams import url_host_counts


def test_stream_reads_a_table_of_several_part_files(spark, data_dir, scratch):
    urls = Extracts(spark, f"{data_dir}/sf0.001").result_urls
    folder = f"{scratch}/result_urls.parquet"
    urls.repartition(3).write.parquet(folder)
    got = url_host_counts(spark, folder, f"{scratch}/state", max_files_per_trigger=1)
    expected = urls.groupBy(url_host("oaire_url").alias("domain")).agg(
        F.count("*").alias("rows"), F.countDistinct("oaire_result_id").alias("works"))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("url,host", [("a.org /x", "a.org "), ("  HTTP://A.org/x ", "a.org"),
                                      ("a.org \n", "a.org"), (" ", None)])
def test_only_white_space_around_a_url_is_trimmed(spark, url, host):
    assert spark.range(1).select(url_host(F.lit(url))).first()[0] == host


def test_large_whole_numbers_keep_every_digit():
    assert _number_text("9007199254740993") == "9007199254740993"
    assert _number_text("1.01000001E8") == "101000001"


def test_works_without_identifiers_do_not_cluster(spark):
    pids = spark.createDataFrame([("w1", "doi", None), ("w2", "doi", None), ("w3", "doi", "x"),
                                  ("w4", "doi", " X")], "oaire_result_id string, pid_type string, pid string")
    assert {tuple(r) for r in work_identity_clusters(pids).collect()} == {
        ("w1", "w1", 1), ("w2", "w2", 1), ("w3", "w3", 2), ("w4", "w3", 2)}
