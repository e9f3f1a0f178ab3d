"""Hand-worked cases for the NULL, tie, order and label rules, on small invented rows."""

from pyspark.sql import functions as F

from repotrace.functions.text import percent_label, thousands_label, url_host
from repotrace.operators.aggregates import count_distinct_values, ratio
from repotrace.plans import linkage as L
from repotrace.plans import panels as P
from repotrace.sources.schemas import EXTRACTS

GRANT_SCHEMA = EXTRACTS["grants"]


def grants(spark, rows):
    return spark.createDataFrame(rows, GRANT_SCHEMA)


def deposits(spark, rows):
    schema = ("oaire_result_id string, data_source_id string, corda_id long, domain string, "
              "oaire_result_type string, officialname string, datasourcetype string, "
              "openairecompatibility string, certificates string, opendoar_link string, "
              "peer_reviewed boolean, open_access int, green_oa_any_version int, green_oa int, "
              "best_openaire_guidelines_score double")
    full = [dict(dict.fromkeys(["domain", "datasourcetype", "certificates", "opendoar_link",
                                "open_access", "green_oa_any_version", "green_oa",
                                "best_openaire_guidelines_score"]),
                 peer_reviewed=False, openairecompatibility="x", data_source_id="s", **r)
            for r in rows]
    cols = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], schema)


def test_one_hop_panel_inheritance(spark):
    g = grants(spark, [(1, "a", "t", "H2020", "LS", "A", "T", None),
                       (2, "b", "t", "H2020", None, None, None, 1),
                       (3, "c", "t", "H2020", None, None, None, 2),
                       (4, "d", "t", "H2020", "PE", "B", "U", 1)])
    out = {r.grant_id: (r.reference_evaluation_panel, r.reference_evaluation_domain,
                        r.reference_evaluation_panel_orig)
           for r in P.grants_tidy(g).collect()}
    assert out == {1: ("A", "LS", "A"), 2: ("A", None, None), 3: (None, None, None),
                   4: ("B", "PE", "B")}


def test_two_titles_give_two_rows_and_foreign_panel_gets_no_title(spark):
    g = grants(spark, [(1, "a", "t", "H2020", "LS", "A", "T1", None),
                       (2, "b", "t", "H2020", "LS", "A", "T2", None),
                       (3, "c", "t", "FP7", "PE", "Z", "Old", None),
                       (4, "d", "t", "H2020", None, None, None, 3)])
    cohort = P.cohort_grants(P.grants_tidy(g), g)
    rows = sorted((r.grant_id, r.reference_evaluation_panel, r.reference_evaluation_panel_title)
                  for r in cohort.collect())
    assert rows == [(1, "A", "T1"), (1, "A", "T2"), (2, "A", "T1"), (2, "A", "T2"),
                    (4, "Z", None)]


def test_null_panel_survives_the_panel_join(spark):
    g = grants(spark, [(1, "a", "t", "H2020", None, None, None, None),
                       (2, "b", "t", "H2020", None, None, None, None)])
    d = deposits(spark, [dict(oaire_result_id="w1", corda_id=1, oaire_result_type="publication",
                              officialname="Repo")])
    cohort = P.cohort_grants(P.grants_tidy(g), g)
    pw = P.panel_works(P.panel_deposits(d, cohort), P.projects_by_panel(cohort)).collect()
    assert [(r.reference_evaluation_panel, r.works, r.projects_with_repo_works, r.projects)
            for r in pw] == [(None, 1, 1, 2)]


def test_coverage_by_type_counts_grants_outside_the_cohort(spark):
    g = grants(spark, [(1, "a", "t", "H2020", "LS", "A", "T", None),
                       (2, "b", "t", "FP7", "LS", "A", "T", None)])
    d = deposits(spark, [dict(oaire_result_id="w1", corda_id=1, oaire_result_type="publication",
                              officialname="R"),
                         dict(oaire_result_id="w2", corda_id=2, oaire_result_type="publication",
                              officialname="R")])
    cohort = P.cohort_grants(P.grants_tidy(g), g)
    (row,) = P.coverage_by_type(cohort, d).collect()
    assert (row.n, row.prop) == (2, 2.0)


def test_known_deposits_and_zenodo_spelling(spark):
    g = grants(spark, [(1, "a", "t", "H2020", "LS", "A", "T", None)])
    d = deposits(spark, [dict(oaire_result_id=w, corda_id=1, oaire_result_type="publication",
                              officialname=n)
                         for w, n in [("w1", "ZENODO"), ("w2", "Unknown Repository"),
                                      ("w3", None)]])
    cohort = P.cohort_grants(P.grants_tidy(g), g)
    rows = P.panel_deposits(d, cohort).collect()
    assert [(r.oaire_result_id, r.officialname) for r in rows] == [("w1", "Zenodo")]


def test_reconciliation_ignores_null_graph_ids(spark):
    funder = spark.createDataFrame([(1,), (2,), (2,)], "project_number long")
    graph = spark.createDataFrame([(1,), (None,)], "corda_id long")
    out = dict(L.project_reconciliation(funder, graph).collect())
    assert out == {1: "matched", 2: "missing"}


def test_count_distinct_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "v string")
    assert df.agg(count_distinct_values("v")).first()[0] == 2
    assert df.agg(F.count_distinct("v")).first()[0] == 1


def test_top_five_keeps_ties_and_shares_use_all_rows(spark):
    counts = [9, 8, 7, 6, 5, 5, 1]
    rows = []
    for i, n in enumerate(counts):
        for w in range(n):
            rows.append((f"w{i}-{w}", f"R{i}", "publication", "LS"))
    pd = spark.createDataFrame(rows, "oaire_result_id string, officialname string, "
                                     "oaire_result_type string, reference_evaluation_domain string")
    out = P.top_repositories_by_domain(pd).orderBy("position").collect()
    assert [r.articles for r in out] == [9, 8, 7, 6, 5, 5]
    assert abs(out[0].prop - 9 / 41) < 1e-12
    assert [r.position for r in out] == [1, 2, 3, 4, 5, 6]


def test_url_hosts(spark):
    # made-up URLs; 'u:p' is invented user info, not a real credential
    df = spark.createDataFrame([("a.org/10.1/X",), ("https://A.org:80/x#y",),
                                ("http://u:p@a.org/x y",), ("www.a.org",), ("",), (None,),
                                ("  HTTPS://Ärchiv.Example/r  ",)], "u string")
    assert [r[0] for r in df.select(url_host("u")).collect()] == \
        ["a.org", "a.org", "a.org", "www.a.org", None, None, "ärchiv.example"]


def test_dataset_links_use_each_rows_own_url(spark):
    datasets = spark.createDataFrame([("d1", 9, "http://one.org/x"), ("d2", 1, "two.org/a"),
                                      ("d2", 2, "two.org/a")],
                                     "dataset_id string, project_number long, sourceurl string")
    funder = spark.createDataFrame([(1, "ERC-X"), (1, "ERC-X"), (2, "ERC-Y")],
                                   "project_number long, topic_unique_programme_part_descr string")
    out = sorted(tuple(r) for r in L.dataset_links(datasets, funder).collect())
    assert out == [("d2", "two.org/a", 1, "two.org"), ("d2", "two.org/a", 2, "two.org")]


def test_ratio_and_id_text(spark):
    df = spark.createDataFrame([(1, 0, 101000001.0)], "a long, b long, c double")
    row = df.select(ratio("a", "b").alias("r"),
                    F.col("c").cast("long").cast("string").alias("s")).first()
    assert row.r is None and row.s == "101000001"


def test_percent_and_thousands_labels(spark):
    df = spark.createDataFrame([(0.01, 1234567), (0.0625, 5), (1.0, 0)], "x double, n long")
    out = [(r.p, r.t) for r in df.select(percent_label("x").alias("p"),
                                         thousands_label("n").alias("t")).collect()]
    assert out == [(" 1.0%", "1,234,567"), (" 6.2%", "5"), ("100.0%", "0")]


def test_unknown_sources_kept_then_dropped(spark):
    urls = spark.createDataFrame([("w1", "opendoar____::x", 1, "h", "publication"),
                                  ("w1", "missing::y", 1, "h", "publication"),
                                  ("w1", None, 1, "h", "publication")],
                                 "oaire_result_id string, data_source_id string, corda_id long, "
                                 "domain string, oaire_result_type string")
    ds = spark.createDataFrame(
        [("10|opendoar____::x", ["opendoar____::7", "other::9"], "Repo", {"value": "Repository"},
          "lvl", ["Bio"], None)], EXTRACTS["datasources"])
    ws = L.work_sources(urls, ds)
    assert ws.count() == 3
    links = L.registry_links(urls, ds).collect()
    assert [r.opendoar_link for r in links] == ["https://v2.sherpa.ac.uk/id/repository/7"]
    pubs = spark.createDataFrame([("w1", "10.1/x", None, None, None, None)],
                                 EXTRACTS["final_pubs"])
    facts = L.deposit_facts(ws, L.registry_links(urls, ds), pubs)
    assert {r.peer_reviewed for r in facts.collect()} == {True}
    repo = L.repository_deposits(facts).collect()
    assert [r.data_source_id for r in repo] == ["opendoar____::x"]


def test_unknown_only_audit(spark):
    cd = spark.createDataFrame([("w1", "Unknown Repository"), ("w1", "Unknown Repository"),
                                ("w2", "Unknown Repository"), ("w2", "Repo"),
                                ("w3", "Unknown Repository"), ("w3", None)],
                               "oaire_result_id string, officialname string")
    assert [r.oaire_result_id for r in P.unknown_only_works(cd).collect()] == ["w1"]


def test_unknown_repository_hosts(spark):
    from repotrace.plans import profiles as Pr
    cd = spark.createDataFrame([
        ("w1", "Unknown Repository", "biorxiv.org", True),
        ("w1", "Unknown Repository", "biorxiv.org", True),    # repeated row
        ("w1", "Unknown Repository", "example.org", True),    # second host of w1
        ("w4", "Unknown Repository", "biorxiv.org", False),
        ("w5", "Unknown Repository", None, False),             # URL without a host
        ("w2", "Unknown Repository", "biorxiv.org", True),
        ("w2", "Repo", "repo.example", True),                  # also in a named repository
        ("w3", "Unknown Repository", "biorxiv.org", False),
        ("w3", None, "biorxiv.org", False)],                   # NULL name counts as a name
        "oaire_result_id string, officialname string, domain string, peer_reviewed boolean")
    out = {tuple(r) for r in Pr.unknown_repository_hosts(cd).collect()}
    assert out == {("biorxiv.org", 2, 1), ("example.org", 1, 1), (None, 1, 0)}


def test_reconciliation_splits_the_funder_list(spark, data_dir):
    lk = L.linkage(spark, f"{data_dir}/odd")
    rec = L.project_reconciliation(lk.funder_projects, lk.projects)
    numbers = lk.funder_projects.select("project_number").distinct().count()
    assert rec.count() == numbers
    matched = rec.where(F.col("status") == "matched").count()
    semi = lk.funder_projects.select("project_number").distinct().join(
        lk.projects.select(F.col("corda_id").alias("project_number")), "project_number",
        "left_semi").count()
    assert matched == semi


def test_shared_title_works(spark):
    from repotrace.plans import identity as I
    projects = spark.createDataFrame([("p1",)], "oaire_project_id string")
    links = spark.createDataFrame([(w, "p1") for w in ["w1", "w2", "w3", "w4", "w5", "w6", "w7"]]
                                  + [("w1", "p1"), ("w9", "p2")],
                                  "oaire_result_id string, oaire_project_id string")
    result = spark.createDataFrame([
        ("w1", "publication", "Ice Sheets: a Review"),
        ("w2", "publication", "ice sheets -- a review!"),     # same words, other case and marks
        ("w3", "dataset", "  Ice   sheets a REVIEW "),
        ("w4", "publication", "Économie des glaces"),
        ("w5", "publication", "économie des glaces"),          # accented letters are letters
        ("w6", "publication", None),
        ("w7", "publication", "?!"),                            # nothing left after reduction
        ("w9", "publication", "Ice sheets a review")],         # outside the programme
        "oaire_result_id string, oaire_result_type string, title string")
    out = {tuple(r) for r in I.shared_title_works(projects, links, result).collect()}
    assert out == {("ice sheets a review", "w1", "publication", 3),
                   ("ice sheets a review", "w2", "publication", 3),
                   ("ice sheets a review", "w3", "dataset", 3),
                   ("économie des glaces", "w4", "publication", 2),
                   ("économie des glaces", "w5", "publication", 2)}
