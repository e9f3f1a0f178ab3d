"""Approximate answers against exact ones, and learned models against held-out rows."""

from pyspark.sql import functions as F

from repotrace.functions.text import url_host
from repotrace.plans import estimates as E
from repotrace.plans import learning as M
from repotrace.plans import linkage as L
from repotrace.plans import panels as P
from repotrace.plans import profiles as Pr
from repotrace.sources.extracts import Extracts


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_approx_works_by_repository(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    deposits = L.run_repository_deposits(spark, folder)
    exact = {r[0]: r[1] for r in deposits.groupBy("data_source_id")
             .agg(F.count_distinct("oaire_result_id")).collect()}
    est = {r.data_source_id: r.works_estimate
           for r in E.approx_works_by_repository(deposits).collect()}
    assert set(est) == set(exact)
    good = sum(_within(est[k], exact[k], 0.05) for k in exact)
    assert good >= 0.95 * len(exact) and min(est.values()) >= 1


def test_approx_panel_works(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {(r.reference_evaluation_panel, r.oaire_result_type,
              r.reference_evaluation_panel_title): r
             for r in P.run_panel_works(spark, folder).collect()}
    est = {(r.reference_evaluation_panel, r.oaire_result_type,
            r.reference_evaluation_panel_title): r
           for r in E.run_approx_panel_works(spark, folder).collect()}
    assert set(est) == set(exact)
    ok = sum(_within(est[k].works, exact[k].works, 0.05) and
             _within(est[k].projects_with_repo_works, exact[k].projects_with_repo_works, 0.05)
             for k in exact)
    assert ok >= 0.95 * len(exact)
    assert all(est[k].projects == exact[k].projects for k in exact)


def test_approx_score_quantiles(spark, data_dir):
    deposits = L.run_repository_deposits(spark, f"{data_dir}/sf0.01")
    scored = (deposits.where(F.col("best_openaire_guidelines_score").isNotNull())
              .select("oaire_result_id", "openairecompatibility",
                      "best_openaire_guidelines_score").distinct())
    groups = {}
    for r in scored.collect():
        groups.setdefault(r.openairecompatibility, []).append(r.best_openaire_guidelines_score)
    for r in E.approx_score_quantiles(deposits).collect():
        values = sorted(groups[r.openairecompatibility])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_hosts(spark, data_dir):
    urls = Extracts(spark, f"{data_dir}/sf0.01").result_urls
    exact = {r.domain: r.rows for r in Pr.url_hosts(urls).collect() if r.domain is not None}
    total = sum(exact.values())
    out = E.approx_top_hosts(urls).collect()
    assert len(out) <= 20
    for r in out:
        assert abs(r.rows_estimate - exact[r.domain]) <= 0.001 * total
    heavy = {d for d, n in exact.items() if n > 0.01 * total}
    assert heavy <= {r.domain for r in out}


def test_approx_top_hosts_with_more_hosts_than_counters(spark):
    # invented hosts: 3 heavy ones among 6,000 rare ones, over 3 partitions
    rows = [(f"http://heavy{i % 3}.org/{i}",) for i in range(3000)]
    rows += [(f"http://rare{i % 6000}.org/",) for i in range(27000)]
    urls = spark.createDataFrame(rows, "oaire_url string").repartition(3)
    got = {r.domain: r.rows_estimate for r in E.approx_top_hosts(urls).collect()}
    for i in range(3):
        assert 1000 - 0.001 * len(rows) <= got[f"heavy{i}.org"] <= 1000


def test_misra_gries_bound(spark):
    values = [("hot",)] * 3000 + [(f"v{i % 700}",) for i in range(7000)]
    df = spark.createDataFrame(values, "domain string").repartition(4)
    est = {r.domain: r.rows_estimate for r in E.approx_top_hosts(
        df.select(F.concat(F.lit("http://"), F.col("domain")).alias("oaire_url")),
        n=5, k=100).collect()}
    assert "hot" in est and 3000 - 10000 / 101 <= est["hot"] <= 3000


def test_domain_model_learns_a_signal(spark):
    # made-up titles: each domain has its own vocabulary, plus shared filler words
    words = {"LS": ["cell", "protein", "gene", "tissue"], "PE": ["quark", "laser", "alloy", "orbit"],
             "SH": ["court", "market", "poetry", "voter"]}
    rows = []
    for i in range(900):
        dom = ["LS", "PE", "SH"][i % 3]
        vocab = words[dom]
        title = f"{vocab[i % 4]} study of {vocab[(i // 3) % 4]} and frontier methods"
        rows.append((i, "a", title, "H2020", None if i % 10 == 0 else dom, None, None, None))
    grants = spark.createDataFrame(rows, "grant_id long, acronym string, title string, "
                                         "programme string, reference_evaluation_domain string, "
                                         "reference_evaluation_panel string, "
                                         "reference_evaluation_panel_title string, "
                                         "original_grant long")
    pred = M.panel_domain_from_title(grants)
    acc = M.held_out_accuracy(pred, "reference_evaluation_domain", "predicted_domain").first()
    assert acc.test_rows > 50 and acc.accuracy > 0.95 > acc.baseline
    unlabelled = pred.where(F.col("split") == "unlabelled")
    assert unlabelled.count() == 90 and unlabelled.where(F.col("predicted_domain").isNull()).count() == 0


def test_repository_model_learns_from_names(spark):
    rows = []
    for i in range(400):
        repo = i % 2 == 0
        name = f"{'Open Archive Repository' if repo else 'Journal of Letters'} {i}"
        kind = None if i % 9 == 0 else {"value": "Institutional Repository" if repo else "Journal"}
        rows.append((f"10|x::{i}", [f"x::{i}"], name, kind, "lvl", [], None))
    ds = spark.createDataFrame(rows, "id string, originalId array<string>, officialname string, "
                                     "datasourcetype struct<value:string>, "
                                     "openairecompatibility string, subjects array<string>, "
                                     "certificates string")
    pred = M.repository_type_from_name(ds)
    test = pred.where(F.col("split") == "test")
    assert test.where(F.col("is_repository") == F.col("predicted_repository")).count() == test.count()


def test_open_access_model_scores_unknown_rows(spark, data_dir):
    pred = M.run_open_access_propensity(spark, f"{data_dir}/sf0.001")
    unknown = pred.where(F.col("open_access").isNull())
    assert unknown.where(F.col("probability").isNull()).count() == 0
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_open_access_model_learns_from_the_repository(spark):
    # invented deposits: works in even repositories are open access, those in odd ones are not
    rows = [(f"w{i}", f"s{i % 40}", "x", None, True, None if i % 10 == 9 else 1 - i % 2)
            for i in range(1200)]
    pred = M.open_access_propensity(spark.createDataFrame(
        rows, "oaire_result_id string, data_source_id string, openairecompatibility string, "
              "reference_evaluation_panel string, peer_reviewed boolean, open_access int"))
    acc = M.held_out_accuracy(pred, "open_access", "predicted_open_access").first()
    assert acc.test_rows > 100 and acc.accuracy > 0.95 > acc.baseline


def test_url_host_is_a_builtin_expression(spark):
    df = spark.createDataFrame([("http://a.org/x",)], "u string").select(url_host("u"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
