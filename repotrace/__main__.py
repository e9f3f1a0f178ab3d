"""Command line for the end-to-end jobs.

    python -m repotrace deposits  --extracts DIR --output DIR
    python -m repotrace panels    --extracts DIR --output DIR
    python -m repotrace report    --extracts DIR --output DIR
    python -m repotrace catalogue --extracts DIR --output DIR
    python -m repotrace open-access --extracts DIR --output DIR
    python -m repotrace validate  --extracts DIR

``--output`` is a folder of versioned tables (see ``repotrace.sources.store``); it should be
on shared storage when the session runs on a cluster. The session is taken from the
environment (``spark-submit`` settings); ``--master`` is for runs on one machine.
"""

from __future__ import annotations

import argparse

from repotrace.plans import jobs
from repotrace.session import build_session
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="repotrace")
    parser.add_argument("job", choices=["deposits", "panels", "report", "catalogue",
                                        "open-access", "validate"])
    parser.add_argument("--extracts", required=True, help="folder of the extracts, <table>.parquet, .json, "
                                                      ".xlsx or .csv")
    parser.add_argument("--output", help="folder of written tables")
    parser.add_argument("--master", help="Spark master for runs on one machine")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    ex = Extracts(spark, args.extracts)
    if args.job == "validate":
        jobs.run_extract_validation(spark, args.extracts).orderBy("table_name", "rule").show(100)
        return
    if not args.output:
        parser.error("--output is required for this job")
    store = TableStore(spark, args.output)
    if args.job in ("deposits", "panels", "report", "catalogue"):
        deposits = jobs.deposit_fact_build(ex, store)
        if args.job in ("panels", "report", "catalogue"):
            jobs.panel_usage_report(ex.grants, deposits, store)
        if args.job == "report":
            jobs.usage_share_table(store)
        if args.job == "catalogue":
            jobs.catalogue_export(ex.registry, store)
    elif args.job == "open-access":
        jobs.oa_location_report(ex, store)
    for name in ["funded_work_urls", "funded_work_dois", "deposit_facts", "repository_deposits",
                 "repo_works_by_panel", "panel_works", "usage_table", "catalogue",
                 "catalogue_top", "oa_location_counts"]:
        if store.has(name):
            print(f"{name}: {store.path(name)}")


if __name__ == "__main__":
    main()
