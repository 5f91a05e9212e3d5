"""The live detector as scheduled runs: one a day, each resuming where the last stopped.

A run takes up all messages that have arrived since, stores and refuses orders as the
continuous job does, and ends. What it did is then logged once per day. The log's numbers
are read from the stored tables by day of publication, so a run that broke off and is
started again logs what an unbroken one would have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.sources.store import BatchTable
from tokoshield.streaming.jobs import LiveRun

RUN_LOG = "run_day date, messages long, stored long, rejected long, copies long, orders_total long"


class ScheduledRuns:
    """Daily runs over the message files that arrive in ``feed``, with all state under ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str, feed: str, root: str) -> None:
        self.spark, self.base_dir, self.feed, self.root = spark, base_dir, feed, root.rstrip("/")
        self.log = BatchTable(spark, f"{self.root}/run-log", RUN_LOG)

    def run(self, day: dt.date) -> None:
        """Process what has arrived, and log the messages published on ``day`` (UTC)."""
        live = LiveRun(self.spark, self.base_dir, "scheduled-runs", root=self.root, feed=self.feed)
        detector = live.detect()
        published = F.to_date("publish_time")
        arrived = self.spark.read.parquet(self.feed).filter(published == F.lit(day))
        numbers = (arrived.agg(F.count_distinct("message_id").alias("messages"))
                   .crossJoin(detector.stored().agg(F.count_if(published == F.lit(day)).alias("stored"),
                                                    F.count_if(published <= F.lit(day)).alias("so_far")))
                   .crossJoin(detector.rejected().agg(F.count_if(published == F.lit(day)).alias("rejected")))
                   .crossJoin(live.orders.agg(F.count("*").alias("history"))))  # one row each
        entry = numbers.select(F.lit(day).alias("run_day"), "messages", "stored", "rejected",
                               (F.col("messages") - F.col("stored") - F.col("rejected")).alias("copies"),
                               (F.col("history") + F.col("so_far")).alias("orders_total"))
        self.log.append(entry.filter("messages > 0"), day.toordinal())
