"""End-to-end jobs that read raw extracts and write their tables.

Each job writes through a ``TableStore``: every table is a new version committed only after
its data is complete, so a rerun replaces earlier output and a run stopped part way leaves
nothing a reader can see. Later steps read the tables written by earlier steps, which cuts
the lineage: a lost executor recomputes from the last written table, not from the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.plans import linkage as L
from repotrace.plans import panels as P
from repotrace.plans.catalogue import (CATALOGUE_COLUMNS, catalogue_top, repository_catalogue,
                                       repository_ranking)
from repotrace.plans.report import usage_table
from repotrace.session import input_folder, run_folder
from repotrace.sources.catalog import publish_table, sql_to_table
from repotrace.sources.csv_io import read_csv, write_csv
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import StopRequested, TableStore

DEPOSIT_TABLES = ["funded_work_urls", "funded_work_dois", "deposit_facts",
                  "repository_deposits"]


def deposit_fact_build(ex: Extracts, store: TableStore,
                       stop_before_commit: str | None = None, resume: bool = False) -> DataFrame:
    """Raw extracts to the written repository deposit table, with the URL, DOI and fact
    tables written on the way. Returns the written repository deposits.

    ``resume`` goes on after a stopped run on the same extracts: tables which that run committed in
    ``store`` are whole and stay, the others are written."""

    def write(name: str, df: DataFrame) -> DataFrame:
        if not (resume and store.has(name)):
            store.write(name, df, stop_before_commit=(name == stop_before_commit))
        return store.read(name)

    projects = L.funded_projects(ex.graph_project)
    urls = write("funded_work_urls", L.funded_work_urls(projects, ex.result_project,
                                                        ex.result_urls, ex.result))
    write("funded_work_dois", L.funded_work_dois_direct(projects, ex.result_project,
                                                        ex.result_pids, ex.result))
    facts = write("deposit_facts", L.deposit_facts(
        urls.select(*L.HOSTING_COLUMNS), L.described_sources(ex.datasources), ex.final_pubs))
    return write("repository_deposits", L.repository_deposits(facts))


def panel_usage_report(grants: DataFrame, deposits: DataFrame, store: TableStore) -> DataFrame:
    """Grant workbook and repository deposits to the written per-panel usage tables.

    The grants are needed several times, so they and the cohort are written first: workbooks are
    slow to decode. Returns the written per-panel work counts."""
    store.write("grants", grants)
    grants = store.read("grants")
    store.write("cohort_grants", P.cohort_grants(P.grants_tidy(grants), grants))
    cohort = store.read("cohort_grants")
    pd = P.panel_deposits(deposits, cohort)
    by_panel = P.projects_by_panel(cohort)
    store.write("repo_works_by_panel", P.repo_works_by_panel(pd, by_panel))
    store.write("panel_works", P.panel_works(pd, by_panel))
    return store.read("panel_works")


def usage_share_table(store: TableStore) -> DataFrame:
    """The report table from the written usage tables, written as a header CSV with NA for
    missing values. Returns the rows read back from the CSV."""
    usage = usage_table(store.read("repo_works_by_panel"), store.read("panel_works"))
    version, path = store.new_version("usage_table")
    write_csv(usage, path)
    store.commit("usage_table", version)
    return read_csv(store.spark, store.path("usage_table"), usage.schema, multi_line=True)


def study_report(ex: Extracts, store: TableStore) -> DataFrame:
    """The whole panel study: link the extracts, write the repository deposits, and write the
    repository usage per panel as a header CSV. Returns the usage."""
    store.write("repository_deposits", L.Linkage(ex).repository_deposits)
    panel_usage_report(ex.grants, store.read("repository_deposits"), store)
    usage = store.read("repo_works_by_panel")
    version, path = store.new_version("repo_works_by_panel_csv")
    write_csv(usage, path)
    store.commit("repo_works_by_panel_csv", version)
    return usage


def catalogue_export(registry: DataFrame, store: TableStore) -> DataFrame:
    """The repository catalogue and its ranked top from the written usage tables, each written
    as a header CSV with the catalogue's columns in order. Returns the full catalogue."""
    usage = store.read("repo_works_by_panel")
    full = repository_catalogue(registry, usage)
    columns = [F.col(f"`{c}`") for c in CATALOGUE_COLUMNS]
    top = catalogue_top(full, repository_ranking(usage))
    for name, table in (("catalogue", full), ("catalogue_top", top)):
        version, path = store.new_version(name)
        write_csv(table.select(*columns), path)
        store.commit(name, version)
    return full


# The match of published DOIs to the snapshot, in Spark SQL over the named tables.
OA_MATCH_SQL = """
SELECT loc.repository_institution AS repository_institution, loc.is_best AS is_best,
       d.oaire_result_type AS oaire_result_type, count(DISTINCT d.doi) AS articles
FROM {dois} d
JOIN {snapshot} s ON s.doi = lower(d.doi)
LATERAL VIEW explode(s.oa_locations) l AS loc
WHERE loc.repository_institution IS NOT NULL
GROUP BY loc.repository_institution, loc.is_best, d.oaire_result_type
"""


def oa_location_report(ex: Extracts, store: TableStore) -> DataFrame:
    """Publish funded-work DOIs, match them to the snapshot in SQL, store and write counts."""
    spark = ex.spark
    projects = L.funded_projects(ex.graph_project)
    publish_table(spark, store, "funded_work_dois",
                  L.funded_work_dois_direct(projects, ex.result_project, ex.result_pids,
                                            ex.result))
    ex.oa_snapshot.createOrReplaceTempView("oa_snapshot")
    result = sql_to_table(spark, store, OA_MATCH_SQL.format(dois="funded_work_dois",
                                                            snapshot="oa_snapshot"),
                          "oa_location_counts")
    version, path = store.new_version("oa_location_counts_csv")
    write_csv(result, path)
    store.commit("oa_location_counts_csv", version)
    return result


def _store(spark: SparkSession, job: str, folder: str) -> TableStore:
    return TableStore(spark, input_folder(spark, job, folder))


def run_deposit_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    return deposit_fact_build(Extracts(spark, folder), _store(spark, "deposits", folder))


def run_deposit_refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the deposit job while it writes its last table, then start it again to go on from there."""
    store = TableStore(spark, run_folder(spark, "deposit_restart"))
    try:
        deposit_fact_build(Extracts(spark, folder), store,
                           stop_before_commit="repository_deposits")
    except StopRequested:
        pass
    return deposit_fact_build(Extracts(spark, folder), store, resume=True)


def run_panel_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    store = _store(spark, "deposits", folder)
    deposits = deposit_fact_build(ex, store)
    return panel_usage_report(ex.grants, deposits, store)


def run_usage_share_table(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    store = _store(spark, "deposits", folder)
    panel_usage_report(ex.grants, deposit_fact_build(ex, store), store)
    return usage_share_table(store)


def run_oa_location_report(spark: SparkSession, folder: str) -> DataFrame:
    return oa_location_report(Extracts(spark, folder), _store(spark, "open_access", folder))


def csv_export_roundtrip(panel_work_counts: DataFrame, path: str) -> DataFrame:
    """Write panel work counts as a header CSV and read them back with the same schema."""
    write_csv(panel_work_counts, path)
    return read_csv(panel_work_counts.sparkSession, path, panel_work_counts.schema,
                    multi_line=True)


def run_csv_export_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    counts = P.panels(spark, folder).panel_works
    return csv_export_roundtrip(counts, run_folder(spark, "csv_export") + "/panel_works")


def extract_validation(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and rule, the number of rows breaking it: 'rows' (the row count),
    'null_key' (first column NULL) and 'repeated_row' (rows minus distinct rows).

    One aggregation per table: grouping on all columns counts distinct rows with map-side
    partial aggregation; the outer sums give the row and NULL-key counts.
    """
    parts = []
    for name, df in tables.items():
        cols = [F.col(f"`{c}`") for c in df.columns]
        first = df.columns[0]
        grouped = df.groupBy(*cols).agg(F.count("*").alias("__n"))
        stats = grouped.agg(
            F.sum("__n").alias("rows"),
            F.sum(F.when(F.col(f"`{first}`").isNull(), F.col("__n")).otherwise(0))
            .alias("null_key"),
            F.count("*").alias("__distinct"))
        parts.append(stats.select(
            F.lit(name.lower()).alias("table_name"),
            F.explode(F.array(
                F.struct(F.lit("rows").alias("rule"),
                         F.coalesce(F.col("rows"), F.lit(0)).alias("violations")),
                F.struct(F.lit("null_key").alias("rule"),
                         F.coalesce(F.col("null_key"), F.lit(0)).alias("violations")),
                F.struct(F.lit("repeated_row").alias("rule"),
                         (F.coalesce(F.col("rows"), F.lit(0)) - F.col("__distinct"))
                         .alias("violations")))).alias("__r"))
            .select("table_name", F.col("__r.rule").alias("rule"),
                    F.col("__r.violations").cast("long").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALIDATED_TABLES = ["grants", "funder_project", "graph_project", "result", "result_project",
                    "result_urls", "result_pids", "final_pubs", "oa_snapshot", "datasources",
                    "registry", "funder_datasets"]


def run_extract_validation(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    return extract_validation({name: ex.table(name) for name in VALIDATED_TABLES})
