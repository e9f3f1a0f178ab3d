"""Linking funded projects to their works, URLs, identifiers and hosting sources.

The chain runs: programme projects -> work/project links -> work URLs (with hosting source)
and persistent identifiers -> source descriptions -> registry links and review/open-access
attributes -> the deposit fact table.

Plan shape. The three large tables (links, URLs, works) all join on ``oaire_result_id``, so
Spark hash-partitions them once on that key; the following ``distinct`` steps group on
column sets that include the key and reuse that partitioning instead of shuffling again.
Programme projects, the source dump and the registry are dimensions: Spark broadcasts them
when their measured size is under the broadcast threshold and shuffles otherwise. Source
level facts (subjects, registry links) are computed once per distinct source, not per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.functions.text import url_host
from repotrace.sources.extracts import Extracts

FUNDER_TOKEN = "ERC"
SOURCE_KEY_PREFIX = "10|"
DOI_TYPE = "Digital Object Identifier"
REGISTRY_ID_MARK = "opendoar"
# Registry original ids look like 'opendoar____::1234'; the public registry link of that
# repository is the prefix below followed by the number.
REGISTRY_ID_PREFIX = "opendoar____::"
REGISTRY_LINK_PREFIX = "https://v2.sherpa.ac.uk/id/repository/"

WORK_URL_COLUMNS = ["oaire_result_id", "data_source_id", "corda_id", "oaire_url", "domain",
                    "oaire_result_type"]
WORK_SOURCE_COLUMNS = ["oaire_result_id", "data_source_id", "corda_id", "domain",
                       "oaire_result_type", "originalId", "officialname", "datasourcetype",
                       "openairecompatibility", "subjects", "certificates"]
HOSTING_COLUMNS = ["oaire_result_id", "data_source_id", "corda_id", "domain", "oaire_result_type"]
FACT_COLUMNS = ["oaire_result_id", "data_source_id", "corda_id", "domain", "oaire_result_type",
                "officialname", "datasourcetype", "openairecompatibility", "certificates",
                "opendoar_link", "peer_reviewed", "open_access", "green_oa_any_version",
                "green_oa", "best_openaire_guidelines_score"]


def funded_projects(graph_project: DataFrame, token: str = FUNDER_TOKEN) -> DataFrame:
    """Graph projects whose funding stream contains the token (case-sensitive)."""
    return graph_project.where(F.col("funding_stream").contains(token))


def funder_erc_projects(funder_project: DataFrame, token: str = FUNDER_TOKEN) -> DataFrame:
    """Funder project rows whose programme-part description contains the token."""
    return funder_project.where(F.col("topic_unique_programme_part_descr").contains(token))


def project_reconciliation(funder_projects: DataFrame, graph_projects: DataFrame) -> DataFrame:
    """One row per funder project number: 'matched' if the graph has it, else 'missing'."""
    numbers = funder_projects.select("project_number").distinct()
    in_graph = (graph_projects.select(F.col("corda_id").alias("project_number"))
                .where(F.col("project_number").isNotNull()).distinct()
                .withColumn("__in_graph", F.lit(True)))
    return (numbers.join(in_graph, "project_number", "left")
            .select("project_number",
                    F.when(F.col("__in_graph"), "matched").otherwise("missing")
                    .alias("status")))


def dataset_links(funder_datasets: DataFrame, funder_projects: DataFrame) -> DataFrame:
    """Each programme dataset URL row with its project and the URL's host; repeats kept."""
    programme = funder_projects.select("project_number")
    return (funder_datasets.join(programme, "project_number", "left_semi")
            .select(F.col("dataset_id").alias("id"), "sourceurl", "project_number",
                    url_host("sourceurl").alias("domain")))


def _programme_links(projects: DataFrame, result_project: DataFrame,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    keep = projects.select("oaire_project_id", "corda_id", *extra)
    return result_project.join(keep, "oaire_project_id", "inner")


def _work_keyed(links: DataFrame) -> DataFrame:
    """Distinct link rows, hash-partitioned by work id.

    Partitioning by the work id first lets the deduplication and the following joins on the
    work id share one shuffle, instead of one shuffle on all columns and another on the id.
    """
    return links.repartition("oaire_result_id").distinct()


def _work_url_rows(projects: DataFrame, result_project: DataFrame, result_urls: DataFrame,
                   result: DataFrame) -> DataFrame:
    """The URL records of programme works with grant, host and work type; repeats kept."""
    links = _work_keyed(_programme_links(projects, result_project)
                        .select("oaire_result_id", "corda_id"))
    urls = result_urls.select("oaire_result_id", "data_source_id", "oaire_url",
                              url_host("oaire_url").alias("domain"))
    works = result.select("oaire_result_id", "oaire_result_type")
    return links.join(urls, "oaire_result_id").join(works, "oaire_result_id")


def funded_work_urls(projects: DataFrame, result_project: DataFrame, result_urls: DataFrame,
                     result: DataFrame) -> DataFrame:
    """Distinct (work, hosting source, grant, URL, host) of programme works, with work type."""
    return (_work_url_rows(projects, result_project, result_urls, result)
            .select(*WORK_URL_COLUMNS).distinct())


def work_hosts(projects: DataFrame, result_project: DataFrame, result_urls: DataFrame,
               result: DataFrame) -> DataFrame:
    """Distinct (work, hosting source, grant, host, type): what the deposit facts need of the
    work URLs. The URL text is dropped where it is read, before any shuffle."""
    return (_work_url_rows(projects, result_project, result_urls, result)
            .select(*HOSTING_COLUMNS).distinct())


def funded_work_pids(projects: DataFrame, result_project: DataFrame, result_pids: DataFrame,
                     result: DataFrame) -> DataFrame:
    """Distinct persistent identifiers of programme works with project, grant and type."""
    links = _work_keyed(_programme_links(projects, result_project, ("funding_stream",))
                        .select("oaire_result_id", "oaire_project_id", "oaire_datasrc_id",
                                "corda_id", "funding_stream"))
    works = result.select("oaire_result_id", "oaire_result_type")
    return (links.join(result_pids, "oaire_result_id").join(works, "oaire_result_id")
            .select("oaire_result_id", "oaire_project_id", "oaire_datasrc_id", "corda_id",
                    "funding_stream", "pid_type", "pid", "oaire_result_type").distinct())


def funded_work_dois(work_pids: DataFrame) -> DataFrame:
    """Distinct (work, DOI as stored, type)."""
    return (work_pids.where(F.col("pid_type") == DOI_TYPE)
            .select("oaire_result_id", F.col("pid").alias("doi"), "oaire_result_type")
            .distinct())


def funded_work_dois_direct(projects: DataFrame, result_project: DataFrame,
                            result_pids: DataFrame, result: DataFrame) -> DataFrame:
    """Distinct DOIs of programme works, reading only the DOI rows of the identifier table."""
    links = _work_keyed(_programme_links(projects, result_project).select("oaire_result_id"))
    dois = (result_pids.where(F.col("pid_type") == DOI_TYPE)
            .select("oaire_result_id", F.col("pid").alias("doi")))
    works = result.select("oaire_result_id", "oaire_result_type")
    return (links.join(dois, "oaire_result_id").join(works, "oaire_result_id")
            .select("oaire_result_id", "doi", "oaire_result_type").distinct())


def source_descriptions(datasources: DataFrame) -> DataFrame:
    """The source dump keyed by source id, with the type's value field."""
    return datasources.select(
        F.col("id").alias("__source_key"), "originalId", "officialname",
        F.col("datasourcetype.value").alias("datasourcetype"), "openairecompatibility",
        "subjects", "certificates")


def work_sources(work_urls: DataFrame, datasources: DataFrame) -> DataFrame:
    """Each work URL row described by its hosting source; the URL is dropped, the host kept.

    Unknown sources keep their rows with NULL descriptions; a repeated dump id multiplies.
    """
    key = F.concat(F.lit(SOURCE_KEY_PREFIX), F.col("data_source_id"))
    return (work_urls.join(source_descriptions(datasources), key == F.col("__source_key"),
                           "left")
            .select(*WORK_SOURCE_COLUMNS).distinct())


def _sources_used(work_urls: DataFrame, datasources: DataFrame) -> DataFrame:
    """Distinct hosting sources of the given rows, described from the dump (inner)."""
    used = work_urls.select("data_source_id").where(F.col("data_source_id").isNotNull()).distinct()
    key = F.concat(F.lit(SOURCE_KEY_PREFIX), F.col("data_source_id"))
    return used.join(source_descriptions(datasources), key == F.col("__source_key"), "inner")


def source_subjects(work_urls: DataFrame, datasources: DataFrame) -> DataFrame:
    """Distinct (source, subject) of repository sources hosting funded works."""
    repos = _sources_used(work_urls, datasources).where(
        F.col("datasourcetype").ilike("%repository%"))
    return (repos.select("data_source_id", F.explode("subjects").alias("subjects"))
            .distinct())


def source_registry_links(datasources: DataFrame) -> DataFrame:
    """Distinct (source, registry link) for every source of the dump, from its original ids.

    Depends on the dump alone (a dimension), so the fact table can take its registry links
    from here: its left join on the source id keeps just the links of sources it uses,
    without a second pass over the work and URL tables to find those sources first.
    """
    keyed = (datasources.where(F.col("id").startswith(SOURCE_KEY_PREFIX))
             .select(F.col("id").substr(F.lit(len(SOURCE_KEY_PREFIX) + 1), F.length("id"))
                     .alias("data_source_id"), "originalId")
             .where(F.col("data_source_id").contains(REGISTRY_ID_MARK)))
    ids = keyed.select("data_source_id", F.explode("originalId").alias("__original"))
    return (ids.where(F.col("__original").contains(REGISTRY_ID_MARK))
            .select("data_source_id",
                    F.replace(F.col("__original"), F.lit(REGISTRY_ID_PREFIX),
                              F.lit(REGISTRY_LINK_PREFIX)).alias("opendoar_link"))
            .distinct())


def described_sources(datasources: DataFrame) -> DataFrame:
    """Distinct (source, single-valued descriptions, registry link) for every source of the dump.

    Like the registry links it depends on the dump alone, so the facts meet it in one join, and
    names and types travel with them in no other shuffle. The arrays of the dump (original ids,
    subjects) stay out.
    """
    known = source_descriptions(datasources).where(F.col("__source_key").startswith(SOURCE_KEY_PREFIX))
    key = F.col("__source_key").substr(F.lit(len(SOURCE_KEY_PREFIX) + 1), F.length("__source_key"))
    described = (known.withColumn("data_source_id", key).drop("__source_key", "originalId", "subjects")
                 .distinct())
    return described.join(source_registry_links(datasources), "data_source_id", "left")


def registry_links(work_urls: DataFrame, datasources: DataFrame) -> DataFrame:
    """Distinct (source, registry link) from the registry original ids of funded sources."""
    used = (work_urls.select("data_source_id").where(F.col("data_source_id").isNotNull())
            .distinct())
    return source_registry_links(datasources).join(used, "data_source_id", "left_semi")


def review_attributes(final_pubs: DataFrame) -> DataFrame:
    """Distinct review/open-access tuples per work; presence marks the work peer reviewed."""
    return (final_pubs.select(F.col("oaire_id").alias("__work"), "open_access",
                              "green_oa_any_version", "green_oa",
                              "best_openaire_guidelines_score").distinct()
            .withColumn("__reviewed", F.lit(True)))


def deposit_facts(hosts: DataFrame, sources: DataFrame, final_pubs: DataFrame) -> DataFrame:
    """The deposit fact table: hosted works with review attributes and what ``sources``, distinct
    rows, tells of their hosting source.

    ``peer_reviewed`` is TRUE when the work is in the peer-reviewed subset. One left join to
    the distinct attribute tuples does both jobs: any matching tuple marks the work reviewed,
    and a work with two differing tuples gives two rows. Unknown sources keep their rows.

    Hosts are made distinct first. As the joined rows are distinct too and every column is kept, the
    facts need no comparison of whole rows afterwards.
    """
    facts = _work_keyed(hosts.select(*[c for c in hosts.columns if c in FACT_COLUMNS]))
    joined = facts.join(review_attributes(final_pubs), F.col("oaire_result_id") == F.col("__work"), "left")
    return (joined.withColumn("peer_reviewed", F.coalesce(F.col("__reviewed"), F.lit(False)))
            .join(sources, "data_source_id", "left").select(*FACT_COLUMNS))


def repository_deposits(facts: DataFrame) -> DataFrame:
    """Deposit facts whose source type contains 'repository' in any letter case."""
    return facts.where(F.col("datasourcetype").ilike("%repository%"))


class Linkage:
    """The linking chain over one set of extracts, each product built once and reused.

    With ``grants``, a table of grant ids, the chain follows the projects of these grants only.
    """

    def __init__(self, ex: Extracts, grants: DataFrame | None = None):
        self.ex = ex
        self.grants = grants
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def projects(self) -> DataFrame:
        return self._get("projects", self._funded_projects)

    def _funded_projects(self) -> DataFrame:
        found = funded_projects(self.ex.graph_project)
        if self.grants is None:
            return found
        return found.join(self.grants, found["corda_id"] == self.grants["grant_id"], "left_semi")

    @property
    def funder_projects(self) -> DataFrame:
        return self._get("funder", lambda: funder_erc_projects(self.ex.funder_project))

    @property
    def work_urls(self) -> DataFrame:
        return self._get("urls", lambda: funded_work_urls(
            self.projects, self.ex.result_project, self.ex.result_urls, self.ex.result))

    @property
    def work_hosts(self) -> DataFrame:
        return self._get("hosts", lambda: work_hosts(
            self.projects, self.ex.result_project, self.ex.result_urls, self.ex.result))

    @property
    def work_pids(self) -> DataFrame:
        return self._get("pids", lambda: funded_work_pids(
            self.projects, self.ex.result_project, self.ex.result_pids, self.ex.result))

    @property
    def work_dois(self) -> DataFrame:
        return self._get("dois", lambda: funded_work_dois_direct(
            self.projects, self.ex.result_project, self.ex.result_pids, self.ex.result))

    @property
    def work_sources(self) -> DataFrame:
        return self._get("sources", lambda: work_sources(self.work_urls, self.ex.datasources))

    @property
    def registry_links(self) -> DataFrame:
        return self._get("links", lambda: registry_links(self.work_urls, self.ex.datasources))

    @property
    def described_sources(self) -> DataFrame:
        return self._get("described", lambda: described_sources(self.ex.datasources))

    @property
    def facts(self) -> DataFrame:
        return self._get("facts", lambda: deposit_facts(
            self.work_hosts, self.described_sources, self.ex.final_pubs))

    @property
    def repository_deposits(self) -> DataFrame:
        return self._get("repo", lambda: repository_deposits(self.facts))


def linkage(spark: SparkSession, folder: str) -> Linkage:
    return Linkage(Extracts(spark, folder))


def run_funded_projects(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).projects


def run_funder_erc_projects(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).funder_projects


def run_project_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lk = linkage(spark, folder)
    return project_reconciliation(lk.funder_projects, lk.projects)


def run_dataset_links(spark: SparkSession, folder: str) -> DataFrame:
    lk = linkage(spark, folder)
    return dataset_links(lk.ex.funder_datasets, lk.funder_projects)


def run_funded_work_urls(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).work_urls


def run_funded_work_pids(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).work_pids


def run_funded_work_dois(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).work_dois


def run_work_sources(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).work_sources


def run_source_subjects(spark: SparkSession, folder: str) -> DataFrame:
    lk = linkage(spark, folder)
    return source_subjects(lk.work_urls, lk.ex.datasources)


def run_registry_links(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).registry_links


def run_deposit_facts(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).facts


def run_repository_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return linkage(spark, folder).repository_deposits
