"""Plan properties that matter at scale: pruned scans, pushed filters, no Python in the
main chain, broadcasts only of small sides, and results independent of partitioning."""

import re

import pytest
from pyspark.sql import functions as F

from repotrace.plans import linkage as L
from repotrace.plans import panels as P
from tests.compare import spark_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_chain_stays_in_the_jvm(spark, data_dir):
    plan = _plan(P.run_panel_works(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
        assert marker not in plan
    # the only nested-loop joins attach a one-row total (an aggregate without keys)
    for part in plan.split("BroadcastNestedLoopJoin")[1:]:
        build = part.split("BroadcastExchange IdentityBroadcastMode")[1]
        assert "HashAggregate(keys=[]" in build.split("Exchange")[0] + build


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = L.run_funded_projects(spark, f"{data_dir}/sf0.001").select("corda_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(funding_stream)" in plan
    assert "ReadSchema: struct<corda_id:bigint,funding_stream:string>" in plan


def test_url_join_reuses_the_work_id_partitioning(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(L.run_funded_work_urls(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # links, URLs and works are each shuffled once on the work id; the final distinct
    # reuses that partitioning instead of adding a fourth exchange
    assert plan.count("Exchange hashpartitioning(oaire_result_id") == 3


def test_deposit_chain_reads_the_url_extract_once(spark, data_dir):
    # registry links come from the source dump, so nothing walks the links and URLs twice
    plan = _plan(P.run_panel_works(spark, f"{data_dir}/sf0.001"))
    scans = [re.sub(r"#\d+L?", "", line) for line in plan.splitlines()
             if "FileScan parquet" in line]
    assert sum("data_source_id" in line for line in scans) == 1
    assert sum("[oaire_result_id,oaire_project_id" in line for line in scans) == 1


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    base = spark_rows(P.run_repo_works_by_panel(spark, folder))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert spark_rows(P.run_repo_works_by_panel(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_depositing_grants_never_exceed_grants(spark, data_dir):
    rows = P.run_panel_works(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all(r.projects_with_repo_works <= r.projects for r in rows)


def test_duplicated_facts_change_no_distinct_count(spark, data_dir):
    p = P.panels(spark, f"{data_dir}/sf0.001")
    doubled = p.lk.repository_deposits.unionAll(p.lk.repository_deposits)
    again = P.panel_works(P.panel_deposits(doubled, p.cohort), p.by_panel)
    assert spark_rows(again) == spark_rows(p.panel_works)


def test_per_domain_cut_limits_groups_before_the_shuffle(spark, data_dir):
    plan = _plan(P.run_top_repositories_by_domain(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_a_hot_repository_changes_nothing(spark):
    # made-up deposits where one repository holds a third of all rows
    rows = [(f"w{i}", "hot" if i % 3 == 0 else f"r{i % 50}", i % 40, "publication")
            for i in range(3000)]
    pd = spark.createDataFrame(rows, "oaire_result_id string, officialname string, "
                                     "grant_id long, oaire_result_type string")
    pd = pd.withColumn("reference_evaluation_panel", F.lit("A")).withColumn(
        "reference_evaluation_domain", F.lit("LS"))
    top = {r.officialname: r.articles for r in P.top_repositories_by_domain(pd).collect()}
    assert top["hot"] == 1000
    plan = _plan(P.top_repositories_by_domain(pd))
    assert "partial_count" in plan or "functions=[]" in plan


def test_deposit_facts_never_compare_whole_rows(spark, data_dir):
    from repotrace.plans import linkage as L
    plan = L.run_deposit_facts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "peer_reviewed" in line]
