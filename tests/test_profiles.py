"""Hand-worked cases for the profile products, on small invented rows."""

from datetime import date

from repotrace.plans import profiles as Pr

PANEL = "reference_evaluation_panel"
DEPOSIT = (f"{PANEL} string, oaire_result_id string, data_source_id string, officialname string, "
           "grant_id long, oaire_result_type string, peer_reviewed boolean, open_access int, "
           "green_oa int, green_oa_any_version int, opendoar_link string")


def deposits(spark):
    """Four works of two panels and of no panel; w1 lies in two repositories."""
    return spark.createDataFrame([
        ("A", "w1", "s1", "R1", 1, "publication", True, 1, 0, 1, "link/1"),
        ("A", "w1", "s2", "R2", 1, "publication", True, 1, 0, 1, None),
        ("A", "w2", "s1", "R1", 2, "publication", True, None, None, None, "link/1"),
        ("B", "w3", "s2", "R2", 3, "dataset", False, 1, 1, 1, "link/9"),
        (None, "w4", "s2", "R2", 3, "publication", True, 0, 1, 1, None)], DEPOSIT)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_open_access_shares_count_reviewed_works_once(spark):
    assert rows(Pr.oa_share_by_panel(deposits(spark))) == {
        ("A", 2, 1, 0, 1, 0.5, 0.0), (None, 1, 0, 1, 1, 0.0, 1.0)}


def test_repository_profile_counts_works_not_rows(spark):
    # works, peer-reviewed works, open-access ones among them, grants
    assert rows(Pr.repository_oa_profile(deposits(spark))) == {
        ("s1", "R1", 2, 2, 1, 2), ("s2", "R2", 3, 2, 1, 2)}


def test_registry_coverage_needs_a_registry_record(spark):
    registry = spark.createDataFrame([("link/1",), ("link/2",)], "opendoar_uri string")
    assert rows(Pr.registry_coverage_by_panel(deposits(spark), registry)) == {
        ("A", 2, 2, 1.0), ("B", 1, 0, 0.0), (None, 1, 0, 0.0)}


def test_works_without_a_date_form_the_null_year(spark):
    result = spark.createDataFrame(
        [("w1", date(2020, 5, 1)), ("w2", date(2020, 1, 1)), ("w3", None)],
        "oaire_result_id string, date_of_acceptance date")
    assert rows(Pr.deposits_by_year(deposits(spark), result)) == {
        (2020, "publication", 2, 2, 2), (None, "dataset", 1, 1, 1), (None, "publication", 1, 1, 1)}


def test_graph_gap_counts_missing_among_listed_grants(spark):
    cohort = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, None)],
                                   f"grant_id long, {PANEL} string")
    listed = spark.createDataFrame([(1,), (1,), (2,), (9,)], "project_number long")
    status = spark.createDataFrame([(1, "matched"), (2, "missing"), (9, "missing")],
                                   "project_number long, status string")
    got = {r[PANEL]: (r.cohort, r.listed, r.missing)
           for r in Pr.graph_gap_by_panel(cohort, listed, status).collect()}
    assert got == {"A": (3, 2, 1), None: (1, 0, 0)}


def test_shared_dois_ignore_case_blanks_and_repeats(spark):
    dois = spark.createDataFrame([(" 10.1/AB", "w2"), ("10.1/ab", "w1"), ("10.1/ab", "w1"),
                                  ("10.1/c", "w1"), ("10.1/C", "w1")],
                                 "doi string, oaire_result_id string")
    assert [tuple(r) for r in Pr.shared_doi_works(dois).collect()] == [("10.1/ab", 2, ["w1", "w2"])]


def test_dataset_hosts_rank_by_datasets_then_name(spark):
    links = spark.createDataFrame([("d1", 1, "b.org"), ("d1", 2, "b.org"), ("d2", 1, "a.org"),
                                   ("d3", 1, "c.org"), ("d4", 1, "c.org"), ("d5", 1, None)],
                                  "id string, project_number long, domain string")
    assert [tuple(r) for r in Pr.dataset_hosts_ranking(links, 2).orderBy("position").collect()] == [
        (1, "c.org", 2, 1), (2, "a.org", 1, 1)]
