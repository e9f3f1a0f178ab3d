"""The result files of the study and a manifest that describes them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.plans import linkage as L
from repotrace.plans.catalogue import CATALOGUE_COLUMNS, catalogue_top, repository_catalogue, repository_ranking
from repotrace.plans.jobs import deposit_fact_build, panel_usage_report
from repotrace.plans.open_access import oa_location_counts
from repotrace.plans.panels import grants_tidy
from repotrace.plans.report import usage_table
from repotrace.session import input_folder
from repotrace.sources.csv_io import exact_value, read_result_csv, read_result_fields, write_result_csv
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore


def study_results(ex: Extracts, store: TableStore) -> dict[str, DataFrame]:
    """The results that the study publishes, by name. The long chains are run once and written;
    what builds on them reads the written tables."""
    panel_usage_report(ex.grants, deposit_fact_build(ex, store), store)
    urls, dois, usage = (store.read(t) for t in ("funded_work_urls", "funded_work_dois", "repo_works_by_panel"))
    store.write("repository_catalogue", repository_catalogue(ex.registry, usage))
    catalogue = store.read("repository_catalogue")
    columns = [F.col(f"`{c}`") for c in CATALOGUE_COLUMNS]
    return {
        "dataset_links": L.dataset_links(ex.funder_datasets, L.funder_erc_projects(ex.funder_project)),
        "funded_work_urls": urls,
        "funded_work_pids": L.funded_work_pids(L.funded_projects(ex.graph_project), ex.result_project,
                                               ex.result_pids, ex.result),
        "funded_work_dois": dois,
        "source_subjects": L.source_subjects(urls, ex.datasources),
        "deposit_facts": store.read("deposit_facts"),
        "repository_deposits": store.read("repository_deposits"),
        "grants_tidy": grants_tidy(ex.grants),
        "repo_works_by_panel": usage,
        "panel_works": store.read("panel_works"),
        "usage_table": usage_table(usage, store.read("panel_works")),
        "oa_location_counts": oa_location_counts(dois, ex.oa_snapshot),
        "repository_catalogue": catalogue.select(*columns),
        "catalogue_top": catalogue_top(catalogue, repository_ranking(usage)).select(*columns),
    }


def file_manifest(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per column of each file that ``write_result_csv`` wrote: its position from 1, the file's rows, and the column's missing and
    distinct values.

    Every value is first counted per column, partly before the shuffle, so neither a frequent value nor a
    column with very many values falls to one task. Two independent hashes, 128 bits, stand for a value
    there, so long texts do not travel. A file without rows has zeros.
    """
    files = {name: read_result_fields(spark, path) for name, path in paths.items()}
    named = [(name, i, c) for name, df in files.items() for i, c in enumerate(df.columns, 1)]
    columns = spark.createDataFrame([(n, *of) for n, of in enumerate(named)],
                                    "cell int, file string, position int, column_name string")
    first = {name: n for n, (name, i, _) in enumerate(named) if i == 1}
    cells = reduce(DataFrame.unionAll, [
        df.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in df.columns])).alias("position", "field")).select(
            (F.col("position") + first[name]).alias("cell"), exact_value(F.col("field"), "NA").alias("value"))
        for name, df in files.items()])
    hashed = [F.when(F.col("value").isNotNull(), F.xxhash64(*seed, "value")).alias(name)
              for name, seed in (("one", []), ("two", [F.lit("second")]))]
    counted = cells.select("cell", *hashed).groupBy("cell", "one", "two").agg(F.count("*").alias("n")).groupBy("cell").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("one").isNull(), F.col("n"))).alias("missing"),
        F.count("one").alias("distinct_values"))
    return columns.join(counted, "cell", "left").select(
        "file", "position", "column_name",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "missing", "distinct_values")])


def publish_results(results: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write each result as a CSV folder with a header and ``NA`` for missing values, and the manifest beside
    them. They appear together, in place of those of an earlier run. Returns the manifest.

    The manifest is counted from the written files, so it describes what a reader will find there.
    """
    version, folder = store.new_version("study_results")
    for name, table in results.items():
        write_result_csv(table, f"{folder}/{name}.csv")
    manifest = file_manifest(store.spark, {name: f"{folder}/{name}.csv" for name in results})
    write_result_csv(manifest.coalesce(1), f"{folder}/manifest.csv")
    store.commit("study_results", version)
    return read_result_csv(store.spark, f"{folder}/manifest.csv", manifest.schema)


def run_study_result_files(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, input_folder(spark, "study_results", folder))
    return publish_results(study_results(Extracts(spark, folder), store), store)
