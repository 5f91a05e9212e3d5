"""The fraud detector: decode, validate, score and store order messages.

``detect`` is the batch form over a whole message table. ``FraudDetector``
runs the same steps on every micro-batch of a Structured Streaming query
(``foreachBatch``) and keeps three append-only tables under its root:

* ``orders``   - stored orders: the sixteen order columns plus the storing
                 message's ``message_id`` and ``publish_time``;
* ``rejects``  - refused messages with the first reason, one row per
                 message_id (a replayable dead-letter table);
* ``keys``     - the order_id and payload hash of every candidate, and the message_id
                 of every reject, by which a later redelivery or producer retry is
                 recognised. A micro-batch looks its keys up there (``KeyLedger``)
                 instead of reading all orders stored before.

Each table commits a micro-batch whole (``BatchTable``). A micro-batch decides
against the state of earlier batches only, and skips a table that holds it
already, so a batch replayed after a failure completes what is missing and
changes nothing else: the query restarts from its checkpoint without loss or
duplicates. Event time plays no part in admission, so back-dated orders of any
age are accepted.

``followers`` are called after each micro-batch with its id, once its orders are
committed, and again when it is replayed. Monitors keep up with the detector this way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.operators import admission as adm
from tokoshield.operators import decode as dec
from tokoshield.operators.scoring import STORED_ORDER_COLUMNS
from tokoshield.session import ensure_checkpoint_dir
from tokoshield.sources.ledger import BUCKETS, KeyLedger
from tokoshield.sources.store import BatchTable

#: The batch under which the keys of the orders table are held that was there at the start.
HISTORY = -(1 << 62)
MESSAGE_SCHEMA = "message_id string, publish_time timestamp, data binary"
STORED_SCHEMA = ", ".join([
    "order_id string", "user_id bigint", "product_id bigint", "quantity bigint",
    "amount string", "amount_numeric bigint", "country_code string", "payment_method string",
    "card_brand string", "card_country string", "bank_code string",
    "ewallet_provider string", "billing_address string", "status string",
    "fraud_reasons string", "created_at timestamp", "message_id string",
    "publish_time timestamp"])
REJECT_SCHEMA = "message_id string, publish_time timestamp, reason string, order_id string, data binary"


def detect(messages: DataFrame, users: DataFrame, products: DataFrame,
           stored_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Batch detector: (rows to store, rejected messages) for a whole table."""
    ensure_checkpoint_dir(messages.sparkSession)
    screened = adm.screen(dec.distinct_messages(messages), users, products)
    admitted = adm.admit(screened.filter(F.col("reason").isNull()),
                         stored_orders.select("order_id")).checkpoint()
    return adm.stored_rows(admitted), adm.rejects(screened, admitted)


def order_keys(rows: DataFrame) -> DataFrame:
    return rows.select(F.concat(F.lit("o:"), "order_id").alias("key"), F.col("payload_hash").alias("note"))


def known_orders(keys: DataFrame) -> DataFrame:
    """(order_id, payload_hash) of the keys of orders."""
    return keys.select(F.substr("key", F.lit(3)).alias("order_id"), F.col("note").alias("payload_hash"))


def message_key(column: str) -> Column:
    return F.concat(F.lit("m:"), column)


def read_message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order messages arriving as Parquet files in ``folder``, which may be a pattern."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


class FraudDetector:
    """Streaming detector writing its tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, users: DataFrame, products: DataFrame,
                 stored_orders: DataFrame, buckets: int = BUCKETS) -> None:
        self.spark = spark
        root = root.rstrip("/")
        self.users = users.select("user_id")
        self.products = products.select("product_id")
        self.stored_orders = stored_orders.select("order_id")
        self.orders = BatchTable(spark, f"{root}/orders", STORED_SCHEMA)
        self.rejects = BatchTable(spark, f"{root}/rejects", REJECT_SCHEMA)
        self.keys = KeyLedger(spark, f"{root}/keys", buckets)
        self.replays = BatchTable(spark, f"{root}/replays", "message_id string, result string")
        self.followers: list[Callable[[int], None]] = []

    def stored(self) -> DataFrame:
        """Orders stored so far, with their message id and publish time."""
        return self.orders.rows()

    def rejected(self) -> DataFrame:
        return self.rejects.rows()

    def open_rejects(self) -> DataFrame:
        """Rejects that no replay has stored or found to be copies."""
        done = self.replays.rows().filter(F.col("result").isin("stored", "copy"))
        return self.rejects.rows().join(done, "message_id", "left_anti")

    def replay_rejects(self) -> DataFrame:
        """Decide all open rejects anew, for instance after missing customers have been
        registered, and store the orders that are accepted now.

        One row per reject: (message_id, order_id, first_reason, result), where result is
        'stored', 'copy' of an earlier reject, or the reason that applies now. Replays
        count down from batch -1, so every later micro-batch knows their orders; one that
        was broken off goes on under the same number."""
        ensure_checkpoint_dir(self.spark)
        self._hold_history()
        turn, rejects = -1 - len(self.replays.batches()), self.open_rejects()
        screened = adm.screen(rejects.select("message_id", "publish_time", "data"), self.users, self.products)
        candidates = screened.filter(F.col("reason").isNull())
        known = self._known_orders(candidates, lambda batch: batch != turn)
        admitted = adm.admit(candidates, known.select("order_id")).checkpoint()
        self.keys.add(order_keys(admitted), turn)
        self.orders.append(adm.stored_rows(admitted), turn)
        decided = F.when(F.col("outcome") == "silent", "copy").otherwise(F.col("outcome"))
        self.replays.append(admitted.select("message_id", decided.alias("result")).unionByName(
            screened.filter(F.col("reason").isNotNull()).select("message_id", F.col("reason").alias("result"))), turn)
        return (rejects.select("message_id", "order_id", F.col("reason").alias("first_reason"))
                .join(self.replays.of([turn]), "message_id"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id not in self.rejects.batches():  # the last of the three to be written
            self._decide(batch, batch_id)
        for follow in self.followers:
            follow(batch_id)

    def _decide(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(self.spark)
        screened = adm.screen(dec.distinct_messages(batch), self.users, self.products)
        self._hold_history()
        candidates = screened.filter(F.col("reason").isNull())
        # Orders and messages are looked up together, so that all earlier keys are read once.
        wanted = order_keys(candidates.withColumn("payload_hash", F.lit(None))).select("key").unionByName(
            screened.select(message_key("message_id").alias("key")))
        found = self.keys.find(wanted, lambda batch: batch < batch_id).checkpoint()
        known = known_orders(found.filter(F.col("key").startswith("o:")))
        admitted = adm.admit(candidates, known.select("order_id"), known.filter("payload_hash IS NOT NULL")).checkpoint()
        refused = adm.rejects(screened, admitted).withColumn("key", message_key("message_id"))
        refused = refused.join(found.select("key").hint("merge"), "key", "left_anti").dropDuplicates(["message_id"]).checkpoint()
        self.keys.add(order_keys(admitted).unionByName(refused.select("key", F.lit(None).cast("string").alias("note"))), batch_id)
        self.orders.append(adm.stored_rows(admitted), batch_id)
        self.rejects.append(refused.drop("key"), batch_id)

    def _hold_history(self) -> None:
        """Take up the keys of the orders table once, when the detector first runs."""
        self.keys.add(order_keys(self.stored_orders.withColumn("payload_hash", F.lit(None).cast("string"))), HISTORY)

    def _known_orders(self, candidates: DataFrame, batches: Callable[[int], bool]) -> DataFrame:
        """(order_id, payload_hash) of what some batches hold of the candidates' orders. Of
        each order with a candidate, one was stored, so every order found is in the table."""
        return known_orders(self.keys.find(order_keys(candidates.withColumn("payload_hash", F.lit(None))), batches))

    def start(self, messages: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str | None = None):
        writer = (messages.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", checkpoint))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def stored_order_columns(df: DataFrame) -> DataFrame:
    return df.select(*STORED_ORDER_COLUMNS)
