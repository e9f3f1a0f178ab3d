"""Which known repositories hold which funded works, and what follows from it.

These products need four ids of a deposit (work, repository, grant, work type), so they take them
straight from the link and URL tables: hosts, registry links and review attributes stay out, and
repeats are gone before anything is counted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.operators.aggregates import ratio
from repotrace.operators.coverage import greedy_cover
from repotrace.operators.joins import null_safe_join
from repotrace.plans import panels as P
from repotrace.plans.linkage import (SOURCE_KEY_PREFIX, funded_projects, funder_erc_projects,
                                     repository_deposits, source_descriptions)
from repotrace.session import input_folder
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore

RELEASE = datetime(2023, 1, 1)


def hosted_works(ex: Extracts) -> DataFrame:
    """(oaire_result_id, data_source_id, first_collected) for every work and known repository that
    hosts it. ``first_collected`` is when the earliest URL record of the pair was collected."""
    known = P.known_deposits(repository_deposits(source_descriptions(ex.datasources)))
    key = F.concat(F.lit(SOURCE_KEY_PREFIX), F.col("data_source_id"))
    return (ex.result_urls.join(known.select("__source_key"), key == F.col("__source_key"), "left_semi")
            .groupBy("oaire_result_id", "data_source_id").agg(F.min("collected_at").alias("first_collected")))


def grant_works(ex: Extracts) -> DataFrame:
    """Distinct (oaire_result_id, grant_id, oaire_result_type) of programme works."""
    projects = funded_projects(ex.graph_project).where(F.col("corda_id").isNotNull()).select(
        "oaire_project_id", F.col("corda_id").alias("grant_id"))
    links = ex.result_project.join(projects, "oaire_project_id").select("oaire_result_id", "grant_id").distinct()
    return links.join(ex.result.select("oaire_result_id", "oaire_result_type"), "oaire_result_id")


def cohort_panels(ex: Extracts) -> DataFrame:
    """(grant_id, domain, panel) of the cohort's grants, one row each."""
    return P.cohort_grants(P.grants_tidy(ex.grants), ex.grants).select("grant_id", P.DOMAIN, P.PANEL).distinct()


def panel_holdings(ex: Extracts) -> DataFrame:
    """Each cohort grant's works in each known repository, with the grant's domain and panel."""
    return hosted_works(ex).join(grant_works(ex), "oaire_result_id").join(cohort_panels(ex), "grant_id")


def repository_shortlist(holdings: DataFrame, k: int = 52) -> DataFrame:
    """The repositories that together reach the most grants, chosen one by one: always the one that
    adds most grants, then the smallest id. At most ``k``, and none that adds nothing."""
    return greedy_cover(holdings, "data_source_id", "grant_id", k).select(
        "position", "data_source_id", F.col("added").alias("new_grants"), F.col("covered").alias("covered_grants"))


def repository_overlap(holdings: DataFrame) -> DataFrame:
    """Pairs of repositories that hold the same works: how many works they share, how many each holds,
    and the shared part of all works of the two.

    Works held by the same set of repositories are counted together first, so pairs are formed once
    for each different set and not for each work.
    """
    held = holdings.select("data_source_id", "oaire_result_id").distinct()
    sizes = held.groupBy("data_source_id").agg(F.count("*").alias("works"))
    sets = (held.groupBy("oaire_result_id").agg(F.sort_array(F.collect_list("data_source_id")).alias("sources"))
            .where(F.size("sources") > 1).groupBy("sources").agg(F.count("*").alias("n")))
    firsts = sets.select("sources", "n", F.posexplode("sources").alias("at", "source_a"))
    pairs = (firsts.select("source_a", "n", F.explode(F.slice("sources", F.col("at") + 2, F.size("sources")))
                           .alias("source_b"))
             .groupBy("source_a", "source_b").agg(F.sum("n").alias("shared_works")))
    a = sizes.select(F.col("data_source_id").alias("source_a"), F.col("works").alias("works_a"))
    b = sizes.select(F.col("data_source_id").alias("source_b"), F.col("works").alias("works_b"))
    either = F.col("works_a") + F.col("works_b") - F.col("shared_works")
    return pairs.join(a, "source_a").join(b, "source_b").select(
        "source_a", "source_b", "shared_works", "works_a", "works_b", ratio(F.col("shared_works"), either)
        .alias("overlap"))


def usage_release_changes(holdings: DataFrame, release: datetime = RELEASE) -> DataFrame:
    """Works and depositing grants per panel, repository and work type, before and after a release.

    The earlier release had the URL records collected before that time. Both states come from one
    pass: a pair of work and repository was there if its first record was.
    """
    before = F.col("first_collected") < F.lit(release).cast("timestamp_ntz")
    count = lambda c, test=None: F.count_distinct(c if test is None else F.when(test, F.col(c)))
    return holdings.groupBy(P.PANEL, "data_source_id", "oaire_result_type").agg(
        count("oaire_result_id", before).alias("works_before"), count("oaire_result_id").alias("works_after"),
        count("grant_id", before).alias("grants_before"), count("grant_id").alias("grants_after"))


def _levels(df: DataFrame) -> DataFrame:
    """Each row once for every level that it counts in: the total, its domain and its panel."""
    level = lambda name, code: F.struct(F.lit(name).alias("level"), code.cast("string").alias("code"))
    return df.select("*", F.inline(F.array(level("total", F.lit(None)), level("domain", F.col(P.DOMAIN)),
                                           level("panel", F.col(P.PANEL)))))


def usage_rollup(holdings: DataFrame, cohort: DataFrame) -> DataFrame:
    """Works and depositing grants in total, per domain and per panel, by work type and over all types
    (NULL type), each with the grants of that level and the depositing share."""
    kind = lambda c, every: F.struct(c.cast("string").alias("oaire_result_type"), F.lit(every).alias("every"))
    narrow = holdings.select("oaire_result_id", "grant_id", F.col("oaire_result_type").alias("kind"),
                             P.DOMAIN, P.PANEL).distinct()
    counts = (_levels(narrow).select("level", "code", "oaire_result_id", "grant_id", F.inline(F.array(
        kind(F.col("kind"), False), kind(F.lit(None), True))))
        .groupBy("level", "code", "oaire_result_type", "every")
        .agg(F.count_distinct("oaire_result_id").alias("works"),
             F.count_distinct("grant_id").alias("projects_with_repo_works")))
    projects = _levels(cohort).groupBy("level", "code").agg(F.count_distinct("grant_id").alias("projects"))
    return null_safe_join(counts, projects, ["level", "code"]).select(
        "level", "code", "oaire_result_type", "works", "projects_with_repo_works", "projects",
        ratio("projects_with_repo_works", "projects").alias("prop"))


def organisation_deposit_profile(participants: DataFrame, hosted: DataFrame, works: DataFrame) -> DataFrame:
    """Per participating organisation: its programme projects, those with works in a known repository,
    these works, and the depositing share. Organisations without deposits stay."""
    projects = participants.select("participant_org", F.col("project_number").alias("grant_id")).distinct()
    held = works.join(hosted.select("oaire_result_id"), "oaire_result_id", "left_semi").select(
        "grant_id", "oaire_result_id").distinct()
    depositing = F.when(F.col("oaire_result_id").isNotNull(), F.col("grant_id"))
    return projects.join(held, "grant_id", "left").groupBy("participant_org").agg(
        F.count_distinct("grant_id").alias("projects"), F.count_distinct(depositing).alias("depositing_projects"),
        F.count_distinct("oaire_result_id").alias("works")).withColumn(
        "deposit_share", ratio("depositing_projects", "projects"))


def dataset_sharing_by_panel(cohort: DataFrame, funder_datasets: DataFrame, holdings: DataFrame) -> DataFrame:
    """Per panel: the grants that report datasets to the funder, deposit them in a known repository, do
    both or neither."""
    reported = funder_datasets.select(F.col("project_number").alias("grant_id")).distinct().withColumn(
        "reported", F.lit(True))
    deposited = holdings.where(F.col("oaire_result_type") == "dataset").select("grant_id").distinct().withColumn(
        "deposited", F.lit(True))
    r, d = F.col("reported").isNotNull(), F.col("deposited").isNotNull()
    return cohort.join(reported, "grant_id", "left").join(deposited, "grant_id", "left").groupBy(P.PANEL).agg(
        F.count("*").alias("grants"), F.count_if(r & ~d).alias("reported_only"),
        F.count_if(d & ~r).alias("deposited_only"), F.count_if(r & d).alias("both"),
        F.count_if(~r & ~d).alias("neither"))


def run_repository_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    return repository_shortlist(panel_holdings(Extracts(spark, folder)))


def run_repository_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return repository_overlap(panel_holdings(Extracts(spark, folder)))


def run_usage_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the comparison as a table, replacing an earlier one, and return it."""
    store = TableStore(spark, input_folder(spark, "releases", folder))
    store.write("usage_release_changes", usage_release_changes(panel_holdings(Extracts(spark, folder))))
    return store.read("usage_release_changes")


def run_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    return usage_rollup(panel_holdings(ex), cohort_panels(ex))


def run_organisation_deposit_profile(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    return organisation_deposit_profile(funder_erc_projects(ex.funder_project), hosted_works(ex), grant_works(ex))


def run_dataset_sharing_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    ex = Extracts(spark, folder)
    return dataset_sharing_by_panel(cohort_panels(ex), ex.funder_datasets, panel_holdings(ex))
