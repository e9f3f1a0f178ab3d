"""Quick estimates of usage figures, for sizing before the exact jobs run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.functions.text import url_host
from repotrace.operators.approx import approx_distinct, approx_quantiles, misra_gries
from repotrace.operators.joins import null_safe_join
from repotrace.operators.ranking import top_k
from repotrace.plans.panels import PANEL, TITLE, panels
from repotrace.plans.linkage import linkage
from repotrace.sources.extracts import Extracts


def approx_works_by_repository(deposits: DataFrame, rsd: float = 0.01) -> DataFrame:
    return deposits.groupBy("data_source_id").agg(
        F.max("officialname").alias("officialname"),
        approx_distinct("oaire_result_id", rsd).alias("works_estimate"))


def approx_panel_works(pd: DataFrame, by_panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    counts = pd.groupBy(PANEL, "oaire_result_type").agg(
        approx_distinct("oaire_result_id", rsd).alias("works"),
        approx_distinct("grant_id", rsd).alias("projects_with_repo_works"))
    joined = null_safe_join(counts, by_panel.select(PANEL, TITLE, "projects"), [PANEL])
    return joined.select(PANEL, "oaire_result_type", TITLE, "works",
                         "projects_with_repo_works", "projects")


def approx_score_quantiles(deposits: DataFrame, accuracy: int = 10000) -> DataFrame:
    scored = (deposits.where(F.col("best_openaire_guidelines_score").isNotNull())
              .select("oaire_result_id", "openairecompatibility",
                      "best_openaire_guidelines_score").distinct())
    q = scored.groupBy("openairecompatibility").agg(
        F.count("*").alias("n"),
        approx_quantiles("best_openaire_guidelines_score", [0.5, 0.9], accuracy).alias("__q"))
    return q.select("openairecompatibility", "n", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"))


def approx_top_hosts(result_urls: DataFrame, n: int = 20, k: int = 2000) -> DataFrame:
    """Up to n hosts with most URL rows, from one pass of Misra-Gries summaries.

    With k counters per partition an estimate is short by at most total/(k+1) rows, well
    under 0.1% of the rows for k = 2000, and every host above that share is kept.
    """
    hosts = result_urls.select(url_host("oaire_url").alias("domain")).where(
        F.col("domain").isNotNull())
    summary = misra_gries(hosts, "domain", k).withColumnRenamed("count", "rows_estimate")
    ranked = top_k(summary, [F.desc("rows_estimate"), F.asc("domain")], n)
    return ranked.select(F.col("position").cast("int"), "domain", "rows_estimate")


def run_approx_works_by_repository(spark: SparkSession, folder: str) -> DataFrame:
    return approx_works_by_repository(linkage(spark, folder).repository_deposits)


def run_approx_panel_works(spark: SparkSession, folder: str) -> DataFrame:
    p = panels(spark, folder)
    return approx_panel_works(p.panel_deposits, p.by_panel)


def run_approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_score_quantiles(linkage(spark, folder).repository_deposits)


def run_approx_top_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_hosts(Extracts(spark, folder).result_urls)
