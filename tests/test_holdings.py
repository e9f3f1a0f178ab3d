"""Shortlist, overlap, release changes, rollup and audits against reference SQL and brute force."""

import os
import random

import pytest

from repotrace.operators import coverage
from repotrace.operators.name_match import similar_names
from repotrace.plans import audits, holdings
from repotrace.plans import reference_sql as R
from repotrace.sources.extracts import Extracts
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = [
    (holdings.run_repository_overlap, R.REPOSITORY_OVERLAP_SQL),
    (holdings.run_usage_release_changes, R.USAGE_RELEASE_CHANGES_SQL),
    (holdings.run_usage_rollup, R.USAGE_ROLLUP_SQL),
    (holdings.run_dataset_sharing_by_panel, R.DATASET_SHARING_BY_PANEL_SQL),
    (holdings.run_organisation_deposit_profile, R.ORGANISATION_DEPOSIT_PROFILE_SQL),
    (audits.run_orphan_quarantine, R.ORPHAN_QUARANTINE_SQL),
    (audits.run_registry_name_match, R.REGISTRY_NAME_MATCH_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_equals_reference_sql(spark, data_dir, run, sql, size):
    folder = os.path.join(data_dir, size)
    a, b = spark_rows(run(spark, folder)), duck_rows(duck(folder), sql)
    assert a == b, diff(a, b)


def one_by_one(sets, k):
    covered, out = set(), []
    while sets and len(out) < k:
        name = min(sets, key=lambda s: (-len(sets[s] - covered), s))
        new = sets[name] - covered
        if not new:
            break
        covered |= new
        out.append((len(out) + 1, name, len(new), len(covered)))
    return out


@pytest.mark.parametrize("candidates", [1, 3, 12])
def test_greedy_cover_equals_choosing_one_by_one(spark, candidates, monkeypatch):
    monkeypatch.setattr(coverage, "CANDIDATES", candidates)
    rng = random.Random(candidates)
    sets = {f"s{i}": {rng.randint(0, 60) for _ in range(rng.choice([1, 5, 5, 20]))} for i in range(30)}
    rows = [(s, e) for s, own in sets.items() for e in own] * 2 + [(None, 1), ("s1", None)]
    table = spark.createDataFrame(rows, "s string, e long")
    for k in (4, 99):
        assert [tuple(r) for r in coverage.greedy_cover(table, "s", "e", k).orderBy("position").collect()] == (
            one_by_one(sets, k))
    assert coverage.greedy_cover(table.limit(0), "s", "e", 5).count() == 0


def test_shortlist_of_the_extracts(spark, data_dir):
    held = holdings.panel_holdings(Extracts(spark, f"{data_dir}/sf0.01"))
    sets = {}
    for r in held.select("data_source_id", "grant_id").distinct().collect():
        sets.setdefault(r.data_source_id, set()).add(r.grant_id)
    got = holdings.repository_shortlist(held).orderBy("position").collect()
    assert [tuple(r) for r in got] == one_by_one(sets, 52) and len(got) > 12


def test_overlap_reads_only_the_columns_it_needs(spark, data_dir):
    plan = holdings.repository_overlap(holdings.panel_holdings(
        Extracts(spark, f"{data_dir}/sf0.01")))._jdf.queryExecution().executedPlan().toString()
    for unused in ("oaire_url", "collected_at", "final_pubs", "startdate", "CartesianProduct"):
        assert unused not in plan


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similar_names_equal_all_pairs(spark, threshold):
    rng = random.Random(9)
    name = lambda: rng.choice([" ", "-", ", "]).join(rng.choices(
        ["Ice", "ice", "Archive", "7", "Über", "uber", "of", "data", "université"], k=rng.randint(0, 6)))
    a = [(i, name()) for i in range(60)] + [(60, None), (61, "...")]
    b = [(i, name()) for i in range(60)] + [(60, None)]
    words = lambda n: {w for w in (n or "").lower().replace("-", " ").replace(",", " ").split() if w.strip(".")}
    want = {(i, j): len(words(m) & words(n)) / len(words(m) | words(n)) for i, m in a for j, n in b
            if words(m) | words(n)}
    got = similar_names(spark.createDataFrame(a, "i long, m string"), "i", "m",
                        spark.createDataFrame(b, "j long, n string"), "j", "n", threshold).collect()
    assert {(r.i, r.j): r.similarity for r in got} == {p: s for p, s in want.items() if s >= threshold}
    assert len(got) == len({(r.i, r.j) for r in got})


def test_orphan_ids_are_written_once_each(spark, scratch):
    # ids made up for the test; w9 is no work and x no source
    rows = spark.createDataFrame([("w1", "s"), ("w9", "s"), ("w9", "x"), (None, "x")], "work string, source string")
    works = spark.createDataFrame([("w1",), ("w1",)], "id string")
    sources = spark.createDataFrame([("10|s",)], "id string")
    assert spark_rows(audits.orphan_ids(rows, "work", works, "id")) == spark_rows(
        spark.createDataFrame([("w9",)], "work string"))
    assert spark_rows(audits.orphan_ids(rows, "source", sources, "id", "10|")) == spark_rows(
        spark.createDataFrame([("x",)], "source string"))
