"""Streaming jobs over the order feed.

Each job reads ``order_messages`` as a stream of Parquet files, runs the detector
(``FraudDetector``) and, where asked, a monitor that follows it, until the available
input is consumed (``availableNow``); then it returns the table the job maintains.

Checkpoints and tables live in one folder. By default that is a new one under the
shared checkpoint folder. With ``root="..."`` a job keeps them there, and the next call
with the same root goes on where the last one stopped. With ``feed="..."`` it reads the
message files that arrive in that folder instead of the message table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.operators.measures import order_totals
from tokoshield.plans.bronze import Bronze, normalize_types, with_created_day
from tokoshield.plans.warehouse import Warehouse, refresh, release_tested
from tokoshield.session import ensure_checkpoint_dir, job_dir, use_utc
from tokoshield.sources import tables
from tokoshield.sources.store import TableStore
from tokoshield.streaming import monitors as mon
from tokoshield.streaming.detector import FraudDetector, read_message_stream, stored_order_columns
from tokoshield.operators.admission import REJECT_COLUMNS

#: The message table below its folder, as a pattern that matches a single file as well as a
#: folder of files.
MESSAGE_TABLE = f"{{{tables.MESSAGES}.parquet}}"


class LiveRun:
    """The detector and what follows it, with all state under ``root``."""

    def __init__(self, spark: SparkSession, base_dir: str, name: str, root: str | None = None,
                 feed: str | None = None, files_per_batch: int | None = None) -> None:
        use_utc(spark)
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.feed = feed
        self.files_per_batch = files_per_batch
        self.root = (root or job_dir(spark, name)).rstrip("/")
        self.orders = tables.orders(spark, base_dir)
        self.detector = FraudDetector(spark, f"{self.root}/detector", tables.users(spark, base_dir),
                                      tables.products(spark, base_dir), self.orders)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def messages(self) -> DataFrame:
        if self.feed:
            return read_message_stream(self.spark, self.feed, max_files_per_trigger=self.files_per_batch)
        return read_message_stream(self.spark, f"{self.base_dir.rstrip('/')}/{MESSAGE_TABLE}")

    def detect(self) -> FraudDetector:
        self.detector.start(self.messages(), self.checkpoint("detector")).awaitTermination()
        return self.detector

    def follow(self, totals, keys, **options) -> mon.Monitor:
        """A monitor that will run behind the detector."""
        monitor = mon.Monitor(self.detector.orders, f"{self.root}/monitor", totals, keys, **options)
        self.detector.followers.append(monitor.catch_up)
        return monitor

    def monitor(self, totals, keys, **options) -> DataFrame:
        """Run the detector with a monitor behind it; the monitor's result."""
        monitor = self.follow(totals, keys, **options)
        self.detect()
        return monitor.result()


def run_stream_fraud_detection(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Orders the live detector appends to the orders table."""
    run = LiveRun(spark, base_dir, "stream-fraud-detection", **where)
    return stored_order_columns(run.detect().stored())


def run_quarantine_order_messages(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Messages the live detector refuses, with the first reason."""
    return LiveRun(spark, base_dir, "quarantine", **where).detect().rejected().select(*REJECT_COLUMNS)


def run_stream_hourly_fraud_windows(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Accepted orders, frauds and blocked value per hour of arrival."""
    run = LiveRun(spark, base_dir, "hourly-fraud-windows", **where)
    return run.monitor(mon.hourly_fraud_windows, ["window_start", "window_end"])


def run_stream_hot_product_alerts(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Products with five or more fraud orders within ten minutes of arrival. The alert is
    stored when the fifth comes; the totals count those that follow as well."""
    run = LiveRun(spark, base_dir, "hot-product-alerts", **where)
    return run.monitor(lambda stored: mon.hot_product_windows(stored, min_frauds=1),
                       ["window_start", "product_id"], alert_when="fraud_orders >= 5")


def run_stream_user_velocity_alerts(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Users with three or more orders within five minutes of arrival. The alert is stored
    when the third comes; the totals count those that follow as well."""
    run = LiveRun(spark, base_dir, "user-velocity-alerts", **where)
    return run.monitor(lambda stored: mon.user_velocity_windows(stored, min_orders=1),
                       ["window_start", "user_id"], alert_when="orders >= 3")


def run_stream_rule_hit_totals(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Running totals of each fraud rule on the live stream."""
    return LiveRun(spark, base_dir, "rule-hit-totals", **where).monitor(mon.rule_hit_totals, ["reason"])


def run_stream_live_payment_method_mart(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """The payment-method mart over stored history plus the live stream. The mart table is
    written anew after every micro-batch."""
    run = LiveRun(spark, base_dir, "live-payment-mart", **where)
    base = TableStore(spark, f"{run.root}/history-totals")
    if not base.exists():
        base.replace(order_totals(run.orders, ["payment_method"]).select(
            "payment_method", "total_orders", "genuine_orders", "fraud_orders", "gross_revenue",
            "net_revenue"))
    live = run.follow(mon.payment_method_totals, ["payment_method"],
                      finish=lambda sums: mon.finish_payment_mart(base.read().unionByName(sums)))
    mart = TableStore(spark, f"{run.root}/mart_payment_method_analysis")
    write = lambda _: mart.replace(live.result().coalesce(1))  # one row per payment method
    run.detector.followers.append(write)
    if not mart.exists():
        write(None)
    run.detect()
    return mart.read()


def land_orders(run: LiveRun) -> Bronze:
    """Run the detector and add each micro-batch to bronze orders, which start as a full
    load of the orders table.

    The detector stores an order_id once, and never one that the orders table has. So its
    rows have new keys, and merging them by order_id means adding them to their days. A
    replayed micro-batch adds nothing."""
    bronze = Bronze(run.spark, f"{run.root}/bronze")
    store = bronze.store("orders")
    if not store.exists():
        bronze.load_full("orders", run.orders)
    run.detector.followers.append(lambda batch_id: store.append(
        with_created_day(normalize_types(stored_order_columns(run.detector.orders.of([batch_id])))), batch_id))
    run.detect()
    return bronze


def run_stream_orders_to_bronze(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Bronze orders kept current by the live detector's stored orders."""
    return land_orders(LiveRun(spark, base_dir, "stream-orders-to-bronze", **where)).table("orders")


def run_fact_order_high_water_mark(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """The order fact built from the stored orders, then extended by those orders of the
    live stream that are newer than its newest row."""
    live = run_stream_orders_to_bronze(spark, base_dir, **where)
    wh = Warehouse(spark, job_dir(spark, "fact-order-high-water-mark"))
    wh.build_fact(tables.orders(spark, base_dir))
    wh.add_newer_orders(live)
    return wh.table("fact_order")


def run_audited_feed_to_marts(spark: SparkSession, base_dir: str, root: str | None = None,
                              feed: str | None = None) -> DataFrame:
    """From the order feed to released marts: the detector's orders go to bronze, all
    models are built from there where readers don't see them, and those that pass their
    data tests are released. One row per model: (model, layer, rows, failed_tests,
    released)."""
    root = (root or job_dir(spark, "audited-feed")).rstrip("/")
    orders = run_stream_orders_to_bronze(spark, base_dir, root=root, feed=feed)
    candidate = Warehouse(spark, f"{root}/candidates")
    written = refresh(candidate, tables.users(spark, base_dir), tables.products(spark, base_dir), orders)
    failed = release_tested(candidate, Warehouse(spark, f"{root}/released"))
    tests = spark.createDataFrame(list(failed.items()), "model string, failed_tests bigint")
    return written.join(tests, "model").withColumn("released", F.col("failed_tests") == 0)


def dedup_redeliveries(messages: DataFrame) -> DataFrame:
    """Keep each message_id once, however late a message or a copy arrives.

    The state holds every id seen, since a message can be delivered for the first
    time long after newer ones; keep it in the RocksDB state store, on disk."""
    return messages.dropDuplicates(["message_id"])


def run_stream_dedup_redeliveries(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """The live feed with redelivered copies dropped."""
    run = LiveRun(spark, base_dir, "dedup-redeliveries", **where)
    out = f"{run.root}/deduplicated"
    (dedup_redeliveries(run.messages()).writeStream.format("parquet")
     .option("path", out).option("checkpointLocation", run.checkpoint("dedup"))
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(out)


def quarantine_reasons_daily(rejects: DataFrame) -> DataFrame:
    """Refused messages per UTC publish day and first reason."""
    return (rejects.groupBy(F.to_date("publish_time").alias("publish_date"), "reason")
            .agg(F.count("*").alias("messages"),
                 F.count_distinct("order_id").alias("order_ids"),
                 F.min("publish_time").alias("first_seen"),
                 F.max("publish_time").alias("last_seen")))


def run_quarantine_reasons_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refused order messages per publish day and reason (batch detector)."""
    use_utc(spark)
    from tokoshield.streaming.detector import detect
    _, rejects = detect(tables.messages(spark, base_dir), tables.users(spark, base_dir),
                        tables.products(spark, base_dir), tables.orders(spark, base_dir))
    return quarantine_reasons_daily(rejects)


def stored_verdict_lines(stored: DataFrame) -> DataFrame:
    """The detector's display line for each order it stored, with arrival time."""
    from tokoshield.functions.text import reason_labels
    from tokoshield.operators.scoring import verdict_lines
    scored = stored.select("message_id", "publish_time", "order_id", "status",
                           reason_labels(F.col("fraud_reasons")).alias("fraud_reasons"))
    return verdict_lines(scored).join(scored.select("message_id", "publish_time"), "message_id")


def run_stream_verdict_feed(spark: SparkSession, base_dir: str, **where: str) -> DataFrame:
    """Verdict lines of the orders the live detector stores, by arrival."""
    stored = LiveRun(spark, base_dir, "stream-verdict-feed", **where).detect().stored()
    return stored_verdict_lines(stored).select("message_id", "line", "publish_time")
