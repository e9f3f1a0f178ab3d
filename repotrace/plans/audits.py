"""Audits of the extracts: rows that point nowhere, and sources that may belong to the registry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.operators.name_match import similar_names
from repotrace.plans.linkage import REGISTRY_ID_MARK, SOURCE_KEY_PREFIX
from repotrace.session import input_folder
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore

# (table, column, prefix of the column's ids in the target, target table, target column)
RELATIONS = [
    ("result_project", "oaire_result_id", "", "result", "oaire_result_id"),
    ("result_urls", "oaire_result_id", "", "result", "oaire_result_id"),
    ("result_pids", "oaire_result_id", "", "result", "oaire_result_id"),
    ("final_pubs", "oaire_id", "", "result", "oaire_result_id"),
    ("result_project", "oaire_project_id", "", "graph_project", "oaire_project_id"),
    ("result_project", "oaire_datasrc_id", SOURCE_KEY_PREFIX, "datasources", "id"),
    ("result_urls", "data_source_id", SOURCE_KEY_PREFIX, "datasources", "id"),
    ("funder_datasets", "project_number", "", "funder_project", "project_number"),
    ("grants", "original_grant", "", "grants", "grant_id"),
]


def orphan_ids(table: DataFrame, column: str, targets: DataFrame, target: str, prefix: str = "") -> DataFrame:
    """The distinct ids that are not NULL and name no target."""
    key = F.concat(F.lit(prefix), F.col(column)) if prefix else F.col(column)
    known = targets.select(F.col(target).alias("__target"))
    return table.select(column).where(F.col(column).isNotNull()).distinct().join(
        known, key == F.col("__target"), "left_anti")


def orphan_quarantine(ex: Extracts, store: TableStore) -> DataFrame:
    """Write the orphan rows of every relation as a quarantine table named after it, and report per
    relation: all rows, rows without an id, orphan rows and their distinct ids.

    The orphan ids are written first. Where they are few, Spark sends them to the rows, and no whole
    row is shuffled.
    """
    reports = []
    for table, column, prefix, target_table, target in RELATIONS:
        name = f"{table}.{column}"
        rows = ex.table(table)
        store.write(f"{name}.ids", orphan_ids(rows, column, ex.table(target_table), target, prefix))
        store.write(name, rows.join(store.read(f"{name}.ids"), column, "left_semi").select(*rows.columns))
        whole = rows.agg(F.count("*").alias("rows"), F.count_if(F.col(column).isNull()).alias("null_rows"))
        orphans = store.read(name).agg(F.count("*").alias("orphan_rows"),
                                       F.count_distinct(column).alias("orphan_ids"))
        reports.append(whole.crossJoin(F.broadcast(orphans)).select(F.lit(name).alias("relation"), "*"))
    return reduce(DataFrame.unionByName, reports)


def registry_name_match(profiles: DataFrame, datasources: DataFrame, registry: DataFrame,
                        threshold: float = 0.7) -> DataFrame:
    """Registry records whose name is like that of a source without a registry number."""
    numbered = datasources.where(F.exists("originalId", lambda i: i.contains(REGISTRY_ID_MARK))).select("id")
    return similar_names(profiles.join(numbered, "id", "left_anti"), "id", "name", registry, "opendoar_uri",
                         "repo_name", threshold)


def run_orphan_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_quarantine(Extracts(spark, folder), TableStore(spark, input_folder(spark, "quarantine", folder)))


def run_registry_name_match(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    return registry_name_match(ex.source_profiles, ex.datasources, ex.registry)
