"""Identity across records: grant lineage and clusters of works sharing identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.functions.text import title_key, trim_space
from repotrace.operators.graph import connected_components, follow_chains
from repotrace.plans.linkage import funded_projects
from repotrace.plans.panels import DOMAIN, PANEL
from repotrace.sources.extracts import Extracts


def grant_lineage_panel(grants: DataFrame) -> DataFrame:
    """Every grant with the panel of its nearest ancestor (itself included) that has one,
    the links followed to reach it, and the last grant of its original-grant chain."""
    chains = follow_chains(grants.select("grant_id", "original_grant", PANEL),
                           "grant_id", "original_grant", PANEL)
    return chains.select("grant_id", PANEL, "hops", F.col("root").alias("root_grant"))


def grant_lineage_domain(grants: DataFrame) -> DataFrame:
    """Every grant with the evaluation domain of its nearest ancestor (itself included) that
    has one, over original-grant chains of any length; follow-on grants carry no domain of
    their own, so this fills the domain the one-hop panel inheritance leaves empty."""
    chains = follow_chains(grants.select("grant_id", "original_grant", DOMAIN),
                           "grant_id", "original_grant", DOMAIN)
    return chains.select("grant_id", DOMAIN, "hops", F.col("root").alias("root_grant"))


def work_identity_clusters(result_pids: DataFrame) -> DataFrame:
    """Works grouped into clusters of records sharing any (type, trimmed lower-case pid).

    cluster_id is the smallest work id of the cluster, cluster_size its number of works. A missing
    identifier links nothing: such a record stands for its work alone.
    """
    shared = F.concat_ws("\\u0001", F.coalesce(F.col("pid_type"), F.lit("\\u0000")),
                         F.lower(trim_space("pid")))
    alone = F.concat(F.lit("\\u0002"), F.col("oaire_result_id"))
    memberships = result_pids.select(
        "oaire_result_id", F.when(F.col("pid").isNull(), alone).otherwise(shared).alias("__pid"))
    components = connected_components(memberships, "oaire_result_id", "__pid")
    sizes = components.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return components.join(sizes, "component").select(
        "oaire_result_id", F.col("component").alias("cluster_id"), "cluster_size")


def shared_title_works(projects: DataFrame, result_project: DataFrame,
                       result: DataFrame) -> DataFrame:
    """Programme works whose reduced title another programme work also has.

    Two records with one title are often one work held twice, such as a preprint and its
    published version that no identifier links. One row per work of such a title, with the
    title key and the number of distinct works sharing it; never one row per pair, so a
    title shared by a great many works (an 'Editorial') costs one row per work. The group
    sizes come from a map-side partial count per title, joined back on the title key.
    """
    works = (result_project.join(projects.select("oaire_project_id"), "oaire_project_id",
                                 "left_semi").select("oaire_result_id"))
    titled = (result.join(works, "oaire_result_id", "left_semi")
              .select("oaire_result_id", "oaire_result_type", title_key("title").alias("title_key"))
              .where(F.col("title_key").isNotNull()).distinct())
    sizes = (titled.groupBy("title_key")
             .agg(F.count_distinct("oaire_result_id").alias("works_with_title"))
             .where(F.col("works_with_title") >= 2))
    return titled.join(sizes, "title_key").select("title_key", "oaire_result_id",
                                                  "oaire_result_type", "works_with_title")


def run_shared_title_works(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    return shared_title_works(funded_projects(ex.graph_project), ex.result_project, ex.result)


def run_grant_lineage_panel(spark: SparkSession, folder: str) -> DataFrame:
    return grant_lineage_panel(Extracts(spark, folder).grants)


def run_grant_lineage_domain(spark: SparkSession, folder: str) -> DataFrame:
    return grant_lineage_domain(Extracts(spark, folder).grants)


def run_work_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return work_identity_clusters(Extracts(spark, folder).result_pids)
