"""Grants, evaluation panels, coverage and repository usage.

Grants are a dimension (one row per grant); deposits are the fact table. Counts are exact
distinct counts because a work appears once per (source, grant, host, link, attribute) row.
Spark plans several distinct counts in one aggregate with an ``Expand`` and a two-level
aggregation keyed by (group, value), so a hot group (one large repository or grant) is spread
over many tasks before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.operators.aggregates import count_distinct_values, ratio, with_total
from repotrace.operators.joins import inherit_from_parent, null_safe_join
from repotrace.operators.ranking import number_within, top_n_with_ties
from repotrace.plans.linkage import Linkage, linkage
from repotrace.sources.extracts import Extracts

COHORT_PROGRAMME = "H2020"
UNKNOWN_REPOSITORY = "Unknown Repository"
PANEL = "reference_evaluation_panel"
TITLE = "reference_evaluation_panel_title"
DOMAIN = "reference_evaluation_domain"

GRANT_COLUMNS = ["grant_id", "acronym", "title", "programme", DOMAIN, PANEL, TITLE,
                 "original_grant", "reference_evaluation_panel_orig"]
COHORT_COLUMNS = ["grant_id", "acronym", "title", "programme", DOMAIN, PANEL,
                  "original_grant", "reference_evaluation_panel_orig", TITLE]


def grants_tidy(grants: DataFrame) -> DataFrame:
    """Grants with a missing panel filled from the original grant's own panel (one hop)."""
    tidy = inherit_from_parent(grants, "grant_id", "original_grant", PANEL,
                               "reference_evaluation_panel_orig")
    return tidy.select(*GRANT_COLUMNS)


def cohort_grants(tidy: DataFrame, grants: DataFrame,
                  programme: str = COHORT_PROGRAMME) -> DataFrame:
    """The programme's grants, re-titled from the programme's own (panel, title) pairs.

    The pairs use panels before inheritance. A panel with two titles gives two rows per
    grant; a panel without a pair gets a NULL title.
    """
    pairs = (grants.where(F.col("programme") == programme).select(PANEL, TITLE).distinct())
    cohort = tidy.where(F.col("programme") == programme).drop(TITLE)
    return null_safe_join(cohort, pairs, [PANEL], "left").select(*COHORT_COLUMNS)


def cohort_size(cohort: DataFrame) -> DataFrame:
    """One row: the number of distinct cohort grants."""
    return cohort.agg(F.count_distinct("grant_id").alias("__cohort"))


def known_deposits(deposits: DataFrame) -> DataFrame:
    """Repository deposits whose source has a name other than the unknown repository."""
    return deposits.where(F.col("officialname") != UNKNOWN_REPOSITORY)


def cohort_coverage(cohort: DataFrame, deposits: DataFrame) -> DataFrame:
    """Cohort grants, those with a known deposit, and their ratio (one row)."""
    grants = cohort.select("grant_id").distinct()
    depositing = (known_deposits(deposits).select(F.col("corda_id").alias("grant_id"))
                  .where(F.col("grant_id").isNotNull()).distinct()
                  .withColumn("__has", F.lit(1)))
    flagged = grants.join(depositing, "grant_id", "left")
    return (flagged.agg(F.count("*").alias("projects"),
                        F.count("__has").alias("projects_with_repo_works"))
            .withColumn("prop", ratio("projects_with_repo_works", "projects")))


def coverage_by_type(cohort: DataFrame, deposits: DataFrame) -> DataFrame:
    """Depositing grants (any programme) per work type over the cohort size."""
    counts = (known_deposits(deposits).groupBy("oaire_result_type")
              .agg(count_distinct_values("corda_id").alias("n")))
    return (with_total(counts, cohort_size(cohort))
            .select("oaire_result_type", "n", ratio("n", "__cohort").alias("prop")))


def projects_by_domain(cohort: DataFrame) -> DataFrame:
    counts = cohort.groupBy(DOMAIN).agg(F.count_distinct("grant_id").alias("projects"))
    return (with_total(counts, cohort_size(cohort))
            .select(DOMAIN, "projects", ratio("projects", "__cohort").alias("prop")))


def projects_by_panel(cohort: DataFrame) -> DataFrame:
    counts = cohort.groupBy(PANEL, TITLE).agg(F.count_distinct("grant_id").alias("projects"))
    return (with_total(counts, cohort_size(cohort))
            .select(PANEL, TITLE, "projects", ratio("projects", "__cohort").alias("prop")))


def _cohort_join(deposits: DataFrame, cohort: DataFrame) -> DataFrame:
    joined = deposits.join(cohort, deposits["corda_id"] == cohort["grant_id"], "inner")
    return joined.withColumn("officialname",
                             F.replace(F.col("officialname"), F.lit("ZENODO"), F.lit("Zenodo")))


def panel_deposits(deposits: DataFrame, cohort: DataFrame) -> DataFrame:
    """Known deposits joined to cohort grants, with the general repository's name normalised."""
    cols = deposits.columns + cohort.columns
    return _cohort_join(known_deposits(deposits), cohort).select(*cols)


def cohort_repository_deposits(deposits: DataFrame, cohort: DataFrame) -> DataFrame:
    """All repository deposits (no name filter) joined to cohort grants, names normalised."""
    cols = deposits.columns + cohort.columns
    return _cohort_join(deposits, cohort).select(*cols)


def _usage_counts(pd: DataFrame, keys: list[str]) -> DataFrame:
    return pd.groupBy(*keys).agg(F.count_distinct("oaire_result_id").alias("works"),
                                 F.count_distinct("grant_id").alias("projects_with_repo_works"))


def works_by_domain(pd: DataFrame, by_domain: DataFrame) -> DataFrame:
    counts = _usage_counts(pd, [DOMAIN])
    joined = null_safe_join(counts, by_domain.select(DOMAIN, "projects"), [DOMAIN])
    return joined.select(DOMAIN, "works", "projects_with_repo_works", "projects",
                         ratio("projects_with_repo_works", "projects").alias("prop"))


REPO_KEYS = [PANEL, "officialname", "oaire_result_type", "openairecompatibility",
             "opendoar_link", "data_source_id"]


def repo_works_by_panel(pd: DataFrame, by_panel: DataFrame) -> DataFrame:
    counts = _usage_counts(pd, REPO_KEYS)
    joined = null_safe_join(counts, by_panel.select(PANEL, TITLE, "projects"), [PANEL])
    return joined.select(*REPO_KEYS, "works", "projects_with_repo_works", TITLE, "projects",
                         ratio("projects_with_repo_works", "projects").alias("prop"))


def panel_works(pd: DataFrame, by_panel: DataFrame) -> DataFrame:
    counts = _usage_counts(pd, [PANEL, "oaire_result_type"])
    joined = null_safe_join(counts, by_panel.select(PANEL, TITLE, "projects"), [PANEL])
    return joined.select(PANEL, "oaire_result_type", "works", "projects_with_repo_works",
                         TITLE, "projects")


def top_repositories_by_domain(pd: DataFrame, n: int = 5, domain_col: str = DOMAIN,
                               work_type: str = "publication") -> DataFrame:
    """Per domain, the n repositories with most publications, ties at the cut included.

    Shares are over the domain's summed counts before the cut. The domain totals come from
    an aggregate (a handful of rows, broadcast back), and the cut filters on ``rank`` so the
    per-domain window only sees each map task's local top rows.
    """
    pubs = pd.where((F.col("oaire_result_type") == work_type) & F.col(domain_col).isNotNull())
    counts = (pubs.groupBy(F.col(domain_col).alias("panel_domain"), "officialname")
              .agg(F.count_distinct("oaire_result_id").alias("articles")))
    totals = counts.groupBy("panel_domain").agg(F.sum("articles").alias("__total"))
    top = top_n_with_ties(counts, ["panel_domain"], "articles", n)
    shared = top.join(F.broadcast(totals), "panel_domain")
    numbered = number_within(shared, ["panel_domain"],
                             [F.desc("articles"), F.asc_nulls_last("officialname")])
    return numbered.select("panel_domain", "officialname", "articles",
                           ratio("articles", "__total").alias("prop"), "position")


def unknown_only_works(cohort_deposits: DataFrame) -> DataFrame:
    """Works whose only distinct hosting name (NULL a value) is the unknown repository."""
    per_work = cohort_deposits.groupBy("oaire_result_id").agg(
        count_distinct_values("officialname").alias("__names"),
        F.max("officialname").alias("officialname"))
    return (per_work.where((F.col("__names") == 1) &
                           (F.col("officialname") == UNKNOWN_REPOSITORY))
            .select("oaire_result_id", "officialname"))


class Panels:
    """The panel chain on top of a linkage chain; each product built once."""

    def __init__(self, lk: Linkage):
        self.lk = lk
        self.ex = lk.ex
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def tidy(self):
        return self._get("tidy", lambda: grants_tidy(self.ex.grants))

    @property
    def cohort(self):
        return self._get("cohort", lambda: cohort_grants(self.tidy, self.ex.grants))

    @property
    def by_domain(self):
        return self._get("by_domain", lambda: projects_by_domain(self.cohort))

    @property
    def by_panel(self):
        return self._get("by_panel", lambda: projects_by_panel(self.cohort))

    @property
    def panel_deposits(self):
        return self._get("pd", lambda: panel_deposits(self.lk.repository_deposits, self.cohort))

    @property
    def cohort_deposits(self):
        return self._get("cd", lambda: cohort_repository_deposits(
            self.lk.repository_deposits, self.cohort))

    @property
    def repo_works(self):
        return self._get("rw", lambda: repo_works_by_panel(self.panel_deposits, self.by_panel))

    @property
    def panel_works(self):
        return self._get("pw", lambda: panel_works(self.panel_deposits, self.by_panel))


def panels(spark: SparkSession, folder: str) -> Panels:
    return Panels(linkage(spark, folder))


def cohort_panels(spark: SparkSession, folder: str) -> Panels:
    """The panel chain for products that only use deposits of cohort grants. Projects of other grants
    drop out before their links meet the URL and work tables."""
    ex = Extracts(spark, folder)
    return Panels(Linkage(ex, ex.grants.where(F.col("programme") == COHORT_PROGRAMME).select("grant_id")))


def run_grants_tidy(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).tidy


def run_cohort_grants(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).cohort


def run_cohort_coverage(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return cohort_coverage(p.cohort, p.lk.repository_deposits)


def run_coverage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return coverage_by_type(p.cohort, p.lk.repository_deposits)


def run_projects_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).by_domain


def run_projects_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).by_panel


def run_panel_deposits(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).panel_deposits


def run_works_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return works_by_domain(p.panel_deposits, p.by_domain)


def run_repo_works_by_panel(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).repo_works


def run_panel_works(spark: SparkSession, folder: str) -> DataFrame:
    return panels(spark, folder).panel_works


def run_top_repositories_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    return top_repositories_by_domain(panels(spark, folder).panel_deposits)


def run_unknown_only_works(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_only_works(panels(spark, folder).cohort_deposits)
