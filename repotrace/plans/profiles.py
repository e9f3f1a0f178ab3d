"""Profiles of grants, panels and repositories built on the deposit and panel chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.operators.aggregates import count_distinct_where, ratio
from repotrace.operators.ranking import top_k
from repotrace.plans.catalogue import QUALIFYING_LEVELS
from repotrace.plans.linkage import dataset_links, linkage, project_reconciliation, source_subjects
from repotrace.plans.panels import PANEL, UNKNOWN_REPOSITORY, panels, unknown_only_works
from repotrace.functions.predicates import in_list
from repotrace.functions.text import trim_space, url_host
from repotrace.sources.extracts import Extracts



def is_open_access():
    """TRUE when the row's open_access attribute is 1; NULL counts as not open."""
    return F.coalesce(F.col("open_access") == 1, F.lit(False))


def grant_deposit_profile(cohort: DataFrame, deposits: DataFrame) -> DataFrame:
    """Per cohort grant: deposited works, known-repository works, repositories, and
    peer-reviewed open-access works. Grants without deposits get zeros."""
    grants = cohort.groupBy("grant_id").agg(F.min(PANEL).alias(PANEL))
    known = F.col("officialname").isNotNull() & (F.col("officialname") != UNKNOWN_REPOSITORY)
    per_grant = (deposits.where(F.col("corda_id").isNotNull())
                 .groupBy(F.col("corda_id").alias("grant_id")).agg(
                     F.count_distinct("oaire_result_id").alias("deposited_works"),
                     count_distinct_where("oaire_result_id", known).alias("known_works"),
                     count_distinct_where("data_source_id", known).alias("repositories"),
                     count_distinct_where("oaire_result_id",
                                          known & F.col("peer_reviewed") & is_open_access())
                     .alias("peer_reviewed_oa_works")))
    joined = grants.join(per_grant, "grant_id", "left")
    counts = ["deposited_works", "known_works", "repositories", "peer_reviewed_oa_works"]
    return joined.select("grant_id", PANEL,
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def oa_share_by_panel(pd: DataFrame) -> DataFrame:
    reviewed = pd.where(F.col("peer_reviewed"))
    counts = reviewed.groupBy(PANEL).agg(
        F.count_distinct("oaire_result_id").alias("works"),
        count_distinct_where("oaire_result_id", F.col("open_access") == 1).alias("oa_works"),
        count_distinct_where("oaire_result_id", F.col("green_oa") == 1).alias("green_works"),
        count_distinct_where("oaire_result_id", F.col("green_oa_any_version") == 1)
        .alias("green_any_works"))
    return counts.select(PANEL, "works", "oa_works", "green_works", "green_any_works",
                         ratio("oa_works", "works").alias("oa_share"),
                         ratio("green_works", "works").alias("green_share"))


def usage_by_compatibility(pd: DataFrame, levels: list[str] = QUALIFYING_LEVELS) -> DataFrame:
    counts = pd.groupBy("openairecompatibility").agg(
        F.count_distinct("oaire_result_id").alias("works"),
        F.count_distinct("grant_id").alias("projects_with_repo_works"),
        F.count_distinct("data_source_id").alias("repositories"))
    return counts.select("openairecompatibility",
                         in_list("openairecompatibility", levels).alias("qualifying"),
                         "works", "projects_with_repo_works", "repositories")


def graph_gap_by_panel(cohort: DataFrame, funder_projects: DataFrame,
                       reconciliation: DataFrame) -> DataFrame:
    """Per panel: cohort grants, those the funder lists, and those the graph lacks."""
    listed = (funder_projects.select(F.col("project_number").alias("__listed")).distinct())
    missing = (reconciliation.where(F.col("status") == "missing")
               .select(F.col("project_number").alias("__missing")))
    flagged = (cohort.select("grant_id", PANEL)
               .join(listed, F.col("grant_id") == F.col("__listed"), "left")
               .join(missing, F.col("grant_id") == F.col("__missing"), "left"))
    counts = flagged.groupBy(PANEL).agg(
        F.count_distinct("grant_id").alias("cohort"),
        count_distinct_where("grant_id", F.col("__listed").isNotNull()).alias("listed"),
        count_distinct_where("grant_id", F.col("__missing").isNotNull()).alias("missing"))
    return counts.withColumn("missing_share", ratio("missing", "listed"))


def registry_coverage_by_panel(pd: DataFrame, registry: DataFrame) -> DataFrame:
    uris = registry.select(F.col("opendoar_uri").alias("__uri")).distinct()
    flagged = pd.join(uris, F.col("opendoar_link") == F.col("__uri"), "left")
    counts = flagged.groupBy(PANEL).agg(
        F.count_distinct("oaire_result_id").alias("works"),
        count_distinct_where("oaire_result_id", F.col("__uri").isNotNull())
        .alias("linked_works"))
    return counts.withColumn("linked_share", ratio("linked_works", "works"))


def dataset_hosts_ranking(links: DataFrame, k: int = 20) -> DataFrame:
    counts = (links.where(F.col("domain").isNotNull()).groupBy("domain")
              .agg(F.count_distinct("id").alias("datasets"),
                   F.count_distinct("project_number").alias("projects")))
    ranked = top_k(counts, [F.desc("datasets"), F.asc("domain")], k)
    return ranked.select(F.col("position").cast("int"), "domain", "datasets", "projects")


def normalised_doi(c: str = "doi"):
    return F.lower(trim_space(c))


def shared_doi_works(dois: DataFrame) -> DataFrame:
    """DOIs (trimmed, lower-cased) held by two or more distinct works, with their ids."""
    pairs = dois.select(normalised_doi().alias("doi"), "oaire_result_id").distinct()
    grouped = pairs.groupBy("doi").agg(F.count("*").alias("works"),
                                       F.sort_array(F.collect_list("oaire_result_id"))
                                       .alias("work_ids"))
    return grouped.where(F.col("works") >= 2)


def url_hosts(result_urls: DataFrame) -> DataFrame:
    hosts = result_urls.select(url_host("oaire_url").alias("domain"), "oaire_result_id")
    return hosts.groupBy("domain").agg(F.count("*").alias("rows"),
                                       F.count_distinct("oaire_result_id").alias("works"))


def source_type_counts(datasources: DataFrame) -> DataFrame:
    return (datasources.groupBy(F.col("datasourcetype.value").alias("datasourcetype"))
            .agg(F.count("*").alias("n")))


def repository_subjects_by_panel(pd: DataFrame, subjects: DataFrame) -> DataFrame:
    subj = subjects.select("data_source_id", F.col("subjects").alias("subject"))
    joined = pd.select(PANEL, "data_source_id", "oaire_result_id").join(subj, "data_source_id")
    return joined.groupBy(PANEL, "subject").agg(
        F.count_distinct("oaire_result_id").alias("works"),
        F.count_distinct("data_source_id").alias("repositories"))


def repository_oa_profile(pd: DataFrame) -> DataFrame:
    reviewed = F.col("peer_reviewed")
    return pd.groupBy("data_source_id", "officialname").agg(
        F.count_distinct("oaire_result_id").alias("works"),
        count_distinct_where("oaire_result_id", reviewed).alias("peer_reviewed_works"),
        count_distinct_where("oaire_result_id", reviewed & is_open_access()).alias("oa_works"),
        F.count_distinct("grant_id").alias("grants"))


def unknown_repository_share_by_panel(cohort_deposits: DataFrame) -> DataFrame:
    only = unknown_only_works(cohort_deposits).select(
        F.col("oaire_result_id").alias("__only"))
    flagged = (cohort_deposits.select(PANEL, "oaire_result_id")
               .join(only, F.col("oaire_result_id") == F.col("__only"), "left"))
    counts = flagged.groupBy(PANEL).agg(
        F.count_distinct("oaire_result_id").alias("works"),
        count_distinct_where("oaire_result_id", F.col("__only").isNotNull())
        .alias("unknown_only"))
    return counts.withColumn("share", ratio("unknown_only", "works"))


def deposits_by_year(pd: DataFrame, result: DataFrame) -> DataFrame:
    """Per year of acceptance and work type: distinct works and depositing grants among
    known-repository deposits of cohort grants, and distinct repositories holding them.
    Works without an acceptance date form the NULL year."""
    years = result.select(F.col("oaire_result_id").alias("__work"),
                          F.year("date_of_acceptance").alias("year"))
    joined = pd.join(years, F.col("oaire_result_id") == F.col("__work"), "left")
    return joined.groupBy("year", "oaire_result_type").agg(
        F.count_distinct("oaire_result_id").alias("works"),
        F.count_distinct("grant_id").alias("projects_with_repo_works"),
        F.count_distinct("data_source_id").alias("repositories"))


def run_grant_deposit_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return grant_deposit_profile(p.cohort, p.lk.repository_deposits)


def unknown_repository_hosts(cohort_deposits: DataFrame) -> DataFrame:
    """URL hosts of the works held only by the unknown repository.

    A platform serving many such works (a preprint server, for example) is a source the
    graph should list as a repository. Per host (NULL when a URL has none): distinct works
    whose only hosting name is the unknown repository, and how many of them are peer
    reviewed. Both counts are exact distinct counts, planned with an ``Expand`` keyed by
    (host, work), so a host serving a large share of the works is spread over many tasks.
    """
    only = unknown_only_works(cohort_deposits).select("oaire_result_id")
    rows = (cohort_deposits.select("oaire_result_id", "domain", "peer_reviewed")
            .join(only, "oaire_result_id", "left_semi"))
    return rows.groupBy("domain").agg(
        F.count_distinct("oaire_result_id").alias("works"),
        count_distinct_where("oaire_result_id", F.col("peer_reviewed"))
        .alias("peer_reviewed_works"))


def run_unknown_repository_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_repository_hosts(panels(spark, folder).cohort_deposits)


def run_deposits_by_year(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return deposits_by_year(p.panel_deposits, p.ex.result)


def run_oa_share_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    return oa_share_by_panel(panels(spark, folder).panel_deposits)


def run_usage_by_compatibility(spark: SparkSession, folder: str) -> DataFrame:
    return usage_by_compatibility(panels(spark, folder).panel_deposits)


def run_graph_gap_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    rec = project_reconciliation(p.lk.funder_projects, p.lk.projects)
    return graph_gap_by_panel(p.cohort, p.lk.funder_projects, rec)


def run_registry_coverage_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return registry_coverage_by_panel(p.panel_deposits, p.ex.registry)


def run_dataset_hosts_ranking(spark: SparkSession, folder: str) -> DataFrame:
    lk = linkage(spark, folder)
    return dataset_hosts_ranking(dataset_links(lk.ex.funder_datasets, lk.funder_projects))


def run_shared_doi_works(spark: SparkSession, folder: str) -> DataFrame:
    return shared_doi_works(linkage(spark, folder).work_dois)


def run_url_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return url_hosts(Extracts(spark, folder).result_urls)


def run_source_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return source_type_counts(Extracts(spark, folder).datasources)


def run_repository_subjects_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return repository_subjects_by_panel(p.panel_deposits,
                                        source_subjects(p.lk.work_urls, p.ex.datasources))


def run_repository_oa_profile(spark: SparkSession, folder: str) -> DataFrame:
    return repository_oa_profile(panels(spark, folder).panel_deposits)


def run_unknown_repository_share_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_repository_share_by_panel(panels(spark, folder).cohort_deposits)
