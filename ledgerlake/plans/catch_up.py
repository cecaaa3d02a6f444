"""One run from the broker to the reports.

The unread messages are added to the bronze tables, undecodable ones to the
rejects, and the warehouse is refreshed from the enlarged tables. The streams'
checkpoints remember what was read, so the next run reads only what is new.
Bronze tables that were there before are left where they are: their broker
positions are not stored again, and new rows go to the tables of the ingest.

All rows that a run adds count as ingested at one time, later than every row
before. A run that was stopped is taken up again with its own time, so that it
makes no difference where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.upsert import table_exists
from ledgerlake.plans.refresh import RefreshResult, refresh_warehouse
from ledgerlake.session import lasting_dir
from ledgerlake.sources.bronze import BRONZE_TABLES, Bronze, read_bronze, stream_path
from ledgerlake.streaming import ingest

_RUNS = "run_at timestamp, finished boolean"


def enlarged(spark: SparkSession, stored: Bronze, layout: ingest.IngestLayout) -> Bronze:
    """The stored bronze tables with the rows that the ingest added."""
    return Bronze(**{t: stored.table(t).unionByName(ingest.read_ingested(spark, layout, t))
                     if table_exists(spark, layout.table(t)) else stored.table(t) for t in BRONZE_TABLES})


def _run_time(spark: SparkSession, bronze: Bronze, runs: str) -> datetime:
    """The time of the run that was not finished, else a new one after all bronze rows."""
    if table_exists(spark, runs):
        last = (spark.read.schema(_RUNS).parquet(runs).groupBy("run_at").agg(F.max("finished").alias("finished"))
                .orderBy(F.desc("run_at")).first())
        if last and not last.finished:
            return last.run_at.astimezone(timezone.utc)
    newest = [bronze.table(t).agg(F.max("_ingested_at")).first()[0] for t in BRONZE_TABLES]
    after = [t.astimezone(timezone.utc) + timedelta(microseconds=1) for t in newest if t]
    return max([datetime.now(timezone.utc), *after])


def catch_up(spark: SparkSession, make_source: Callable[[], DataFrame], stored: Bronze, layout: ingest.IngestLayout,
             warehouse_dir: str, fail_on_check: bool = True) -> RefreshResult:
    """Add the unread messages of ``make_source()`` to the bronze tables and refresh the warehouse."""
    runs = f"{layout.root}/_runs"
    run_at = _run_time(spark, enlarged(spark, stored, layout), runs)

    def note(finished: bool) -> None:
        spark.createDataFrame([(run_at, finished)], _RUNS).coalesce(1).write.mode("append").parquet(runs)

    note(False)
    ingest.run_ingest(spark, make_source, layout, trigger={"availableNow": True},
                      shuffle_partitions=spark.sparkContext.defaultParallelism, ingested_at=F.lit(run_at),
                      elsewhere={t: stored.table(t) for t in BRONZE_TABLES})
    note(True)
    return refresh_warehouse(spark, enlarged(spark, stored, layout), warehouse_dir, fail_on_check)


def catch_up_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the backlog, refresh all tables, and return account performance as written."""
    layout = ingest.IngestLayout(lasting_dir(spark, "catch_up"))
    result = catch_up(spark, lambda: ingest.message_stream(spark, stream_path(source_dir, "topic_messages")),
                      read_bronze(spark, source_dir), layout, f"{layout.root}/warehouse", fail_on_check=False)
    return result.tables["gold_account_performance"]
