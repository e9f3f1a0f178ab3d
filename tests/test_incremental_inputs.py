"""Jobs that go on where they stopped, and extracts in the formats they arrive in."""

import re

import pytest
from pyspark.sql import functions as F
from repotrace.plans import linkage, panels, profiles
from repotrace.sources.extracts import Extracts, SchemaMismatch, read_extract
from repotrace.streaming import url_streams
from tests.compare import spark_rows


def test_a_stream_stopped_inside_a_batch_resumes_without_loss(spark, data_dir, scratch, monkeypatch):
    urls = Extracts(spark, f"{data_dir}/sf0.001").result_urls
    folder = f"{scratch}/result_urls.parquet"
    urls.repartition(4).write.parquet(folder)
    last = urls.agg(F.max("oaire_url")).first()[0]
    original = url_streams.url_host
    monkeypatch.setattr(url_streams, "url_host", lambda url: F.when(
        F.col(url) == last, F.raise_error(F.lit("stopped inside a batch")).cast("string"))
        .otherwise(original(url)))
    with pytest.raises(Exception, match="stopped inside a batch"):
        url_streams.url_host_counts(spark, folder, f"{scratch}/state", max_files_per_trigger=1)
    monkeypatch.setattr(url_streams, "url_host", original)
    got = url_streams.url_host_counts(spark, folder, f"{scratch}/state", max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(profiles.url_hosts(urls))


def test_panel_works_group_on_neither_arrays_nor_url_text(spark, data_dir):
    plan = panels.run_panel_works(spark, f"{data_dir}/sf0.001")._jdf.queryExecution(
        ).executedPlan().toString()
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not any(c in k for k in keys for c in ("originalId", "subjects", "oaire_url"))


def test_every_part_file_is_checked_again_after_a_change(spark, scratch):
    path = f"{scratch}/result_pids.parquet"
    types = "oaire_result_id string, pid_type string, pid string"
    spark.createDataFrame([("w", "t", "p")], types).write.parquet(path)
    assert read_extract(spark, path, "result_pids").count() == 1
    spark.createDataFrame([("w", "t", 5)], types[:-6] + "long").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_extract(spark, path, "result_pids")
