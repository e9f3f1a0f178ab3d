"""Repository usage per panel, kept current while URL records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrace.plans.linkage import SOURCE_KEY_PREFIX, funded_projects, source_descriptions
from repotrace.plans.panels import PANEL, cohort_grants, grants_tidy, known_deposits
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore
from repotrace.streaming.url_streams import arriving


def cohort_works(ex: Extracts) -> DataFrame:
    """Distinct (work, cohort grant, panel) of the works that programme projects produced."""
    cohort = cohort_grants(grants_tidy(ex.grants), ex.grants).select("grant_id", PANEL)
    grants = funded_projects(ex.graph_project).join(cohort, F.col("corda_id") == F.col("grant_id")).select(
        "oaire_project_id", "grant_id", PANEL)
    return (ex.result_project.select("oaire_result_id", "oaire_project_id").join(grants, "oaire_project_id")
            .join(ex.result.select("oaire_result_id"), "oaire_result_id", "left_semi")
            .select("oaire_result_id", "grant_id", PANEL).distinct())


def known_repositories(datasources: DataFrame) -> DataFrame:
    """The ids, as URL records give them, of repositories other than the unknown one."""
    sources = source_descriptions(datasources).where(
        F.col("datasourcetype").ilike("%repository%") & F.col("__source_key").startswith(SOURCE_KEY_PREFIX))
    return known_deposits(sources).select(
        F.substr("__source_key", F.lit(len(SOURCE_KEY_PREFIX) + 1)).alias("data_source_id")).distinct()


def live_panel_usage(ex: Extracts, source: str, state: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Works and depositing grants per panel and repository, from the URL records in ``source``.

    The stream remembers each work and each grant of a panel and repository once, so a record that comes
    again changes nothing. After every batch the current counts replace the table ``panel_usage``
    below ``state``, which others may read while the stream runs. Called again, the stream goes on where
    it stopped. The other extracts are taken as they were at the first call; use a new ``state`` when
    they have changed.
    """
    store = TableStore(ex.spark, state)
    for name, build in (("cohort_works", lambda: cohort_works(ex)),
                        ("known_repositories", lambda: known_repositories(ex.datasources))):
        if not store.has(name):
            store.write(name, build())
    keys = [PANEL, "data_source_id"]
    urls = arriving(ex.spark, source, "result_urls", max_files_per_trigger).select(
        "oaire_result_id", "data_source_id")
    found = urls.join(store.read("known_repositories"), "data_source_id").join(
        store.read("cohort_works"), "oaire_result_id")
    items = found.select(*keys, F.inline(F.array(
        F.struct(F.lit("work").alias("kind"), F.col("oaire_result_id").alias("item")),
        F.struct(F.lit("grant").alias("kind"), F.col("grant_id").cast("string").alias("item")))))
    counts = items.dropDuplicates().groupBy(*keys).agg(
        F.count_if(F.col("kind") == "work").alias("works"),
        F.count_if(F.col("kind") == "grant").alias("projects_with_repo_works"))

    (counts.writeStream.outputMode("complete")
     .foreachBatch(lambda current, batch: store.write("panel_usage", current) and None)
     .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return store.read("panel_usage")
