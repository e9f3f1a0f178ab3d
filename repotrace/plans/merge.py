"""Keeping the funded work URL table current by merging URL records month by month.

The table is stored in folders by calendar month (UTC) of collection. A merge links the URL
records of new or changed months to programme works exactly as the full build does and writes
these months anew; a short list of months then says which folder holds each one. Readers see a
month's earlier rows until the list names its new folder, so a merge that stops leaves no
trace. A row that several months give is returned once, compared on all values. Earlier folders stay
until whoever owns the storage expires them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.functions.text import url_host
from repotrace.plans.linkage import WORK_URL_COLUMNS, funded_projects
from repotrace.session import input_folder
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore


WORK_URL_TYPES = ("oaire_result_id string, data_source_id string, corda_id long, "
                  "oaire_url string, domain string, oaire_result_type string")


def programme_works(graph_project: DataFrame, result_project: DataFrame,
                    result: DataFrame) -> DataFrame:
    """Distinct (work, grant, work type) of programme projects: the static side of a merge."""
    projects = funded_projects(graph_project).select("oaire_project_id", "corda_id")
    links = result_project.join(projects, "oaire_project_id").select("oaire_result_id",
                                                                     "corda_id").distinct()
    return links.join(result.select("oaire_result_id", "oaire_result_type"), "oaire_result_id")


def work_url_rows(works: DataFrame, result_urls: DataFrame, *others: str) -> DataFrame:
    """Funded work URL rows built from some URL records, with other columns of these."""
    urls = result_urls.select("oaire_result_id", "data_source_id", "oaire_url",
                              url_host("oaire_url").alias("domain"), *others)
    return urls.join(works, "oaire_result_id").select(*WORK_URL_COLUMNS, *others).distinct()


MONTH = "collection_month"


def collection_month(column: str = "collected_at") -> Column:
    """The UTC calendar month (YYYY-MM) of a timestamp; the session time zone is UTC. Records
    without one form a month of their own, after all others."""
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("undated"))


def stage_by_month(result_urls: DataFrame, store: TableStore, name: str = "urls_by_month"
                   ) -> DataFrame:
    """Write the URL records once, in folders per collection month, and read them back.

    A month's merge then reads only its own folder (partition pruning) instead of scanning
    the whole extract again, so replaying many months costs one pass over the records.
    """
    version, path = store.new_version(name)
    records = result_urls.select("oaire_result_id", "data_source_id", "oaire_url",
                                 "collected_at", collection_month().alias(MONTH))
    # rebalance: one task per month where it fits, and adaptive execution splits a month
    # holding a large share of the records over several tasks
    records.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
    store.commit(name, version)
    # the declared schema keeps the month a string instead of a type guessed from folder names
    return store.read(name, schema=records.schema)


def content_hash(*columns: str) -> Column:
    """A hash over rows that does not depend on their order. Hashes are added, as equal rows
    would cancel each other out in an exclusive or."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")), F.lit(0))


def month_contents(result_urls: DataFrame) -> dict[str, tuple[int, int]]:
    """The months present, each with the number of its records and a hash over them. One short row
    a month, from one pass."""
    rows = result_urls.groupBy(collection_month().alias("m")).agg(
        F.count("*").alias("n"), content_hash("oaire_result_id", "data_source_id", "oaire_url",
                                              "collected_at").alias("hash")).collect()
    return {r.m: (r.n, int(r.hash) % 2 ** 63) for r in rows}


def collection_months(result_urls: DataFrame) -> list[str]:
    """The calendar months present, ascending. A short list of keys, not data."""
    months = result_urls.select(collection_month().alias("m")).distinct().orderBy("m")
    return [r.m for r in months.collect()]


def changed_works(works: DataFrame, earlier: DataFrame) -> DataFrame:
    """Ids of the works whose rows differ between two versions of the programme works."""
    sides = works.withColumn("n", F.lit(1)).unionByName(earlier.withColumn("n", F.lit(-1)))
    return (sides.groupBy(*works.columns).agg(F.sum("n").alias("n")).where("n != 0")
            .select("oaire_result_id").distinct())


def month_rows(works: DataFrame, result_urls: DataFrame, *months: str) -> DataFrame:
    """Funded work URL rows of some months (YYYY-MM), each with its month."""
    urls = result_urls.withColumn(MONTH, collection_month()).where(F.col(MONTH).isin(*months))
    return work_url_rows(works, urls, MONTH)


TABLE, WORKS, MERGED = "funded_work_urls", "programme_works", "merged_months"


def merged_table(store: TableStore, folders: dict[str, str]) -> DataFrame:
    """The table, given the folder that holds each month."""
    if not folders:
        return store.spark.createDataFrame([], WORK_URL_TYPES)
    rows = store.spark.read.schema(f"{WORK_URL_TYPES}, part string, {MONTH} string").parquet(
        store.table_path(TABLE))
    # both columns are folder names, so only the folders named are read
    return rows.where(F.concat_ws("/", "part", MONTH).isin(
        [f"{part}/{month}" for month, part in folders.items()])).select(*WORK_URL_COLUMNS).distinct()


def merge_months(ex: Extracts, store: TableStore, months: list[str] | None = None) -> DataFrame:
    """Merge the given months, or those whose records or works have changed since they were last
    merged, and return the table. Months that the input no longer has leave it."""
    merged = {r.month: (r.records, r.hash, r.part) for r in store.read(MERGED).collect()
              } if store.has(MERGED) else {}
    version, path = store.new_version(WORKS)
    programme_works(ex.graph_project, ex.result_project, ex.result).write.parquet(path)
    works = ex.spark.read.parquet(path)
    present = month_contents(ex.result_urls)
    changed = {m for m in present if merged.get(m, ())[:2] != present[m]}
    if merged and store.has(WORKS):
        ids = changed_works(works, store.read(WORKS))
        changed |= set(collection_months(ex.result_urls.join(ids, "oaire_result_id", "left_semi")))

    def note(now: dict[str, tuple[int, int, str]]) -> dict[str, tuple[int, int, str]]:
        if now != merged:
            store.write(MERGED, ex.spark.createDataFrame(
                [(m, *mark) for m, mark in now.items()],
                "month string, records long, hash long, part string").coalesce(1))
        return now

    # changed months are noted before the new works are, so that a run stopped from here on leaves
    # them to the next one
    merged = note({m: (-1, 0, mark[2]) if m in changed else mark
                   for m, mark in merged.items() if m in present})
    store.commit(WORKS, version)
    due = sorted(changed if months is None else set(months) & set(present))
    if due:
        part, _ = store.new_version(TABLE)
        # rebalance: one task per month where it fits, while adaptive execution splits a month
        # holding a large share of the records over several tasks
        (month_rows(works, ex.result_urls, *due).hint("rebalance", MONTH)
         .write.partitionBy(MONTH).parquet(f"{store.table_path(TABLE)}/part={part}"))
        merged = note(merged | {m: (*present[m], part) for m in due})
    return merged_table(store, {m: mark[2] for m, mark in merged.items()})


def run_deposit_monthly_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the table of this input folder up to date and return it."""
    return merge_months(Extracts(spark, folder),
                        TableStore(spark, input_folder(spark, "monthly_merge", folder)))
