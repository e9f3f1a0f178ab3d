"""Every exact product equals its reference SQL run by DuckDB on the same Parquet files."""

import pytest

from repotrace.plans import ( linkage, merge, panels,
                             )
from repotrace.plans import reference_sql as R
from tests.compare import diff, duck, duck_rows, spark_rows

SLOW = [(merge.run_deposit_monthly_merge, R.DEPOSIT_MONTHLY_MERGE_SQL)]


def _check(spark, folder, runner, sql):
    got = spark_rows(runner(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("runner,sql", SLOW, ids=[c[0].__name__ for c in SLOW])
def test_monthly_merge_matches_full_build(spark, data_dir, runner, sql):
    _check(spark, _resolve(data_dir, "sf0.001"), runner, sql)


def _resolve(data_dir, scale):
    import os
    if scale == "odd":
        sibling = os.path.join(os.path.dirname(data_dir), "odd")
        inside = os.path.join(data_dir, "odd")
        return inside if os.path.isdir(inside) else sibling
    return f"{data_dir}/{scale}"
