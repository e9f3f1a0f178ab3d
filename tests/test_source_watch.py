"""Streams that watch hosting sources, on URL records that the tests build."""

import datetime
import os
from collections import defaultdict

from repotrace.plans import reference_sql as R
from repotrace.sources.extracts import Extracts
from repotrace.sources.schemas import EXTRACTS
from repotrace.streaming import source_watch as watch
from tests.compare import duck, duck_rows, spark_rows

DAY = datetime.datetime(2022, 10, 1)


def arrive(spark, folder, rows):
    """Add a file of (work, source, days after DAY) records."""
    spark.createDataFrame([(w, "u", s, DAY + datetime.timedelta(days=d)) for w, s, d in rows],
                          EXTRACTS["result_urls"]).coalesce(1).write.mode("append").parquet(folder)


def test_reports_come_and_go_while_records_arrive(spark, scratch):
    source, state = f"{scratch}/urls", f"{scratch}/state"
    run = lambda: {r.data_source_id: (r.last_collected_at, r.silent_days)
                   for r in watch.silent_sources(spark, source, state, 90).collect()}
    arrive(spark, source, [("w", "a", 0), ("w", "b", 0.96), ("w", None, 91)])
    assert run() == {"a": (DAY, 91), "b": (DAY + datetime.timedelta(days=0.96), 90)}
    # a late record with an old time changes nothing, a new one withdraws the report
    arrive(spark, source, [("w", "a", -5), ("w", "b", 60), ("w", "c", 1)])
    assert run() == {"a": (DAY, 91)}
    assert run() == {"a": (DAY, 91)}


def test_silent_sources_equal_reference_sql(spark, data_dir):
    for size in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, size)
        assert spark_rows(watch.run_silent_sources(spark, folder)) == duck_rows(duck(folder), R.SILENT_SOURCES_SQL)


def test_sketches_fold_new_records_in_and_stay_close(spark, data_dir, scratch):
    source, state = f"{scratch}/urls", f"{scratch}/state"
    urls = Extracts(spark, f"{data_dir}/sf0.01").result_urls
    first, second = urls.randomSplit([0.5, 0.5], 3)
    for part in (first, second, first.limit(50)):
        part.write.mode("append").parquet(source)
        sketches = watch.monthly_sketches(spark, source, state)
    works, months = defaultdict(set), set()
    for r in urls.collect():
        month = r.collected_at.year * 12 + r.collected_at.month - 1
        months.add((r.data_source_id, month))
        for later in range(12):
            works[r.data_source_id, month + later].add(r.oaire_result_id)
    got = {(r.data_source_id, r.month.year * 12 + r.month.month - 1): r.works_year
           for r in watch.works_in_period(sketches).collect()}
    assert got.keys() == months and min(got.values()) >= 1
    far = [k for k, n in got.items() if abs(n - len(works[k])) > 0.05 * len(works[k])]
    assert len(far) <= 0.05 * len(got)
