"""Published result files and usage that follows arriving files, against the reference SQL."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from repotrace.plans import reference_sql as R
from repotrace.plans import results
from repotrace.plans.jobs import panel_usage_report
from repotrace.plans.linkage import Linkage
from repotrace.sources.csv_io import read_result_csv, write_exact_csv, write_result_csv
from repotrace.sources.extracts import Extracts
from repotrace.streaming import url_streams
from repotrace.streaming.panel_usage import live_panel_usage
from tests.compare import diff, duck, duck_rows, spark_rows

# awkward values, made up for the test
ODD = [None, "", "NA", "\\NA", "\\N", "\\E", "\\", "a\\nb", " two  blanks ", 'a "quoted", text', "line\nbreak",
       "\r\n", "ünï 東京", '"', ",", "#"]


def test_result_csv_keeps_every_value(spark, scratch):
    rows = [(v, i, i % 2 == 0 if i % 3 else None, w) for i, v in enumerate(ODD) for w in ODD]
    table = spark.createDataFrame(rows, 'a string, n long, `is "it"` boolean, b string')
    write_result_csv(table, f"{scratch}/t")
    assert spark_rows(read_result_csv(spark, f"{scratch}/t", table.schema)) == spark_rows(table)


def test_manifest_of_small_files(spark, scratch):
    files = {"odd": spark.createDataFrame([(v, "x") for v in ODD + ODD], "a string, b string"),
             "none": spark.createDataFrame([], "c string, d string")}
    for name, table in files.items():
        write_result_csv(table, f"{scratch}/{name}")
    manifest = results.file_manifest(spark, {name: f"{scratch}/{name}" for name in files})
    assert sorted(map(tuple, manifest.collect())) == [
        ("none", 1, "c", 0, 0, 0), ("none", 2, "d", 0, 0, 0),
        ("odd", 1, "a", 2 * len(ODD), 2, len(ODD) - 1), ("odd", 2, "b", 2 * len(ODD), 0, 1)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_panel_usage_follows_arriving_files(spark, data_dir, scratch, size):
    ex = Extracts(spark, f"{data_dir}/{size}")
    source, state = f"{scratch}/result_urls.exact.csv", f"{scratch}/state"
    half = F.pmod(F.xxhash64("oaire_url"), F.lit(2)) == 0
    write_exact_csv(ex.result_urls.where(half), f"{source}/first")
    before = spark_rows(live_panel_usage(ex, source, state, 1))
    write_exact_csv(ex.result_urls.repartition(3), f"{source}/all")  # the first half comes again
    got = spark_rows(live_panel_usage(ex, source, state, 1))
    want = duck_rows(duck(f"{data_dir}/{size}"), R.with_chain("""
        SELECT reference_evaluation_panel, data_source_id, count(DISTINCT oaire_result_id),
               count(DISTINCT grant_id)
        FROM pd GROUP BY ALL"""))
    assert before != got == want, diff(got, want)
    assert spark_rows(live_panel_usage(ex, source, state)) == want


@pytest.mark.parametrize("kind", ["json", "csv", "exact.csv"])
def test_streams_read_other_formats(spark, scratch, kind):
    rows = spark.createDataFrame([("w1", "https://a.org/1, 2", "s1", "2024-01-02 03:04:05"), ("w2", None, None, "2024-01-03 00:00:00")],
                                 "oaire_result_id string, oaire_url string, data_source_id string, collected_at string")
    rows = rows.withColumn("collected_at", F.col("collected_at").cast("timestamp_ntz"))
    source = f"{scratch}/result_urls.{kind}"
    {"json": lambda: rows.write.json(source), "exact.csv": lambda: write_exact_csv(rows, source),
     "csv": lambda: rows.write.options(nullValue="NA", escape='"').csv(source)}[kind]()
    assert Extracts(spark, scratch).path("result_urls") == source
    assert spark_rows(url_streams.distinct_url_records(spark, source, f"{scratch}/state")) == spark_rows(rows)


def test_result_files_are_compressed(spark, scratch):
    table = spark.createDataFrame([(f"https://repository.example.org/record/{i % 7}", i) for i in range(5000)], "url string, n long")
    write_result_csv(table.coalesce(1), f"{scratch}/t")
    size = sum(f.stat().st_size for f in Path(f"{scratch}/t").glob("part-*"))
    assert 0 < size < table.agg(F.sum(F.length("url"))).first()[0] / 5
    assert spark_rows(read_result_csv(spark, f"{scratch}/t", table.schema)) == spark_rows(table)
