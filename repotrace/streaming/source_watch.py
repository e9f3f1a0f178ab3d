"""Watching hosting sources while URL records arrive: which have gone silent, and monthly summaries.

Both streams hand each batch to an ordinary Spark job, and both results may be computed from a batch
again without harm. So a stopped stream resumes from its checkpoint and needs no log of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.session import input_folder
from repotrace.sources.extracts import Extracts
from repotrace.sources.store import TableStore
from repotrace.streaming.url_streams import FILES_PER_BATCH, arriving

SKETCH = "data_source_id string, month date, sketch binary, batch long"


def silent_sources(spark: SparkSession, source: str, state: str, days: int = 90,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Sources whose latest URL record is more than ``days`` full days older than the latest of all.

    The stream keeps the latest time of every source, the NULL source included. Each batch replaces
    the report: a source appears once it has been silent for long enough, and is gone again when a
    newer record has come. Late records with old times change nothing.
    """
    store = TableStore(spark, state)
    now = F.max("last_collected_at")
    silent = F.col("now") - F.col("last_collected_at")

    def report(latest: DataFrame, batch: int) -> None:
        # one row for each source, so the table is small and its latest time one row
        rows = latest.crossJoin(F.broadcast(latest.agg(now.alias("now"))))
        store.write("silent_sources", rows.where(
            F.col("data_source_id").isNotNull() & (silent > F.make_dt_interval(F.lit(days)))).select(
            "data_source_id", F.col("last_collected_at").cast("timestamp").alias("last_collected_at"),
            F.extract(F.lit("DAY"), silent).cast("int").alias("silent_days")))

    (arriving(spark, source, "result_urls", max_files_per_trigger).groupBy("data_source_id")
     .agg(F.max("collected_at").alias("last_collected_at")).writeStream.outputMode("complete")
     .foreachBatch(report).option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True)
     .start().awaitTermination())
    return store.read("silent_sources")


def monthly_sketches(spark: SparkSession, source: str, state: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Fold newly arrived URL records into the stored summaries: (data_source_id, month, sketch).

    A sketch of some 4 kB at most estimates the distinct works of its source and month, and sketches
    can be merged. Each batch adds its own to the table under its number; a batch that runs again
    replaces them. Earlier records are never read again.
    """
    table = f"{state}/sketches"

    def fold(records: DataFrame, batch: int) -> None:
        month = F.trunc(F.col("collected_at").cast("date"), "month")
        (records.groupBy("data_source_id", month.alias("month"))
         .agg(F.hll_sketch_agg("oaire_result_id", 12).alias("sketch"))
         .write.mode("overwrite").parquet(f"{table}/batch={batch}"))

    (arriving(spark, source, "result_urls", max_files_per_trigger).writeStream.foreachBatch(fold)
     .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(SKETCH).parquet(table).groupBy("data_source_id", "month").agg(
        F.hll_union_agg("sketch").alias("sketch"))


def works_in_period(sketches: DataFrame, months: int = 12) -> DataFrame:
    """(data_source_id, month, works_year): the estimated distinct works of each source in a month with
    records and the ``months`` - 1 before it, from the summaries alone."""
    later = F.explode(F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month")))
    own = F.max(F.col("month") == F.col("period"))
    return (sketches.select("*", later.alias("period")).groupBy("data_source_id", "period")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("works_year"), own.alias("own"))
            .where("own").select("data_source_id", F.col("period").alias("month"), "works_year"))


def run_silent_sources(spark: SparkSession, folder: str) -> DataFrame:
    return silent_sources(spark, Extracts(spark, folder).path("result_urls"),
                          input_folder(spark, "silent_sources", folder), max_files_per_trigger=FILES_PER_BATCH)


def run_monthly_usage_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return works_in_period(monthly_sketches(spark, Extracts(spark, folder).path("result_urls"),
                                            input_folder(spark, "monthly_sketches", folder), FILES_PER_BATCH))
