"""The nightly warehouse: silver star schema, gold marts and data tests.

A warehouse is one folder holding one versioned table per model (see
``sources.store``). :func:`refresh` builds silver and then gold in one
application and reports the rows written per model; :func:`run_data_tests`
runs the seventeen declared data tests over the written models.

The ``run_*`` functions are the jobs: they read the operational tables from
``base_dir``, write their models under a fresh folder in the shared
checkpoint folder, and return the written table read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.operators.measures import one_row_per_order
from tokoshield.operators.merge import high_water_mark_filter
from tokoshield.operators.quality import failure_counts
from tokoshield.plans import gold, silver
from tokoshield.plans.bronze import merge_keyed
from tokoshield.session import job_dir, use_utc
from tokoshield.sources import tables
from tokoshield.sources.store import TableStore

SILVER_MODELS = ["dim_date", "dim_payment_method", "dim_products", "dim_users", "fact_order"]
GOLD_MODELS = ["mart_daily_sales_performance", "mart_fraud_by_product",
               "mart_fraud_prevented_revenue", "mart_payment_method_analysis"]


class Warehouse:
    """Paths and stores of the silver and gold models under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._stores: dict[str, TableStore] = {}

    def store(self, model: str) -> TableStore:
        if model not in self._stores:
            partition = [silver.FACT_PARTITION] if model == "fact_order" else []
            layer = "silver" if model in SILVER_MODELS else "gold"
            self._stores[model] = TableStore(self.spark, f"{self.root}/{layer}/{model}",
                                             partition)
        return self._stores[model]

    def table(self, model: str) -> DataFrame | None:
        if model == "dim_payment_method":
            return self.spark.table(self.view_name)
        df = self.store(model).read()
        if df is not None and model == "fact_order":
            df = df.select(*silver.FACT_COLUMNS)
        return df

    @property
    def view_name(self) -> str:
        """Each warehouse has a view of its own, named after its folder."""
        return f"dim_payment_method_{crc32(self.root.encode()):08x}"

    # -- writers --------------------------------------------------------------
    def write_dim_date(self, dim: DataFrame) -> None:
        self.store("dim_date").replace(dim.orderBy("date_id"))

    def write_fact(self, fact: DataFrame) -> None:
        self.store("fact_order").replace(silver.with_fact_partition(fact))

    def append_fact(self, rows: DataFrame) -> None:
        self.store("fact_order").append(silver.with_fact_partition(rows))

    def write_mart(self, name: str, mart: DataFrame) -> None:
        self.store(name).replace(mart.sortWithinPartitions(*gold.MART_SORT[name]))

    # -- incremental runs -------------------------------------------------------------
    def extend_dates(self, orders: DataFrame) -> None:
        """Add unseen order dates to dim_date, keeping every existing date_id."""
        self.write_dim_date(silver.dim_date_incremental(self.table("dim_date"), orders))

    def add_unseen_orders(self, orders: DataFrame) -> None:
        """Extend dim_date, then append fact rows for orders not loaded yet,
        however back-dated; loaded rows are never rewritten."""
        self.extend_dates(orders)
        self.append_fact(silver.fact_order_new_rows(orders, self.table("dim_date"),
                                                    self.table("fact_order")))

    def add_newer_orders(self, orders: DataFrame) -> str:
        """Extend dim_date, then merge by order_id only the orders newer than the fact's
        newest row; returns what was done. This reads less than ``add_unseen_orders`` but
        leaves out back-dated and undated orders. A fact without any time takes all."""
        self.extend_dates(orders)
        newer = high_water_mark_filter(orders, self.table("fact_order"), "created_at", "last_updated")
        rows = silver.with_fact_partition(silver.fact_order(newer, self.table("dim_date")))
        return merge_keyed(self.store("fact_order"), rows, "order_id", "last_updated")

    def build_fact(self, orders: DataFrame) -> None:
        """Full build of dim_date and the fact from ``orders``."""
        self.write_dim_date(silver.dim_date(orders))
        self.write_fact(silver.fact_order(orders, self.table("dim_date")))


def _run_all(tasks) -> list:
    """Run independent Spark actions concurrently from a few driver threads;
    the scheduler interleaves their tasks on the executors."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def build_silver(wh: Warehouse, users: DataFrame, products: DataFrame,
                 orders: DataFrame) -> None:
    """Full build of the five silver models: the dimensions side by side,
    then the fact, which needs the date dimension."""
    _run_all([
        lambda: wh.write_dim_date(silver.dim_date(orders)),
        lambda: wh.store("dim_products").replace(silver.dim_products(products)),
        lambda: wh.store("dim_users").replace(silver.dim_users(users)),
    ])
    silver.publish_view(silver.dim_payment_method(orders), wh.view_name)
    wh.write_fact(silver.fact_order(orders, wh.table("dim_date")))


def build_gold(wh: Warehouse) -> None:
    """Rebuild the four marts in full from the written silver models; the
    marts are independent and are written side by side."""
    fact, dates = wh.table("fact_order"), wh.table("dim_date")
    products, unique = wh.table("dim_products"), one_row_per_order(fact)
    _run_all([
        lambda: wh.write_mart("mart_daily_sales_performance",
                              gold.mart_daily_sales_performance(fact, dates, unique)),
        lambda: wh.write_mart("mart_fraud_by_product",
                              gold.mart_fraud_by_product(fact, products, unique)),
        lambda: wh.write_mart("mart_fraud_prevented_revenue",
                              gold.mart_fraud_prevented_revenue(fact, dates, unique)),
        lambda: wh.write_mart("mart_payment_method_analysis",
                              gold.mart_payment_method_analysis(fact, unique)),
    ])


def refresh(wh: Warehouse, users: DataFrame, products: DataFrame,
            orders: DataFrame) -> DataFrame:
    """Build silver, then gold; one row per model: (model, layer, rows)."""
    build_silver(wh, users, products, orders)
    build_gold(wh)
    models = SILVER_MODELS + GOLD_MODELS
    counts = _run_all([lambda m=m: wh.table(m).count() for m in models])
    rows = [(m, "silver" if m in SILVER_MODELS else "gold", n) for m, n in zip(models, counts)]
    return wh.spark.createDataFrame(rows, "model string, layer string, rows bigint")


def data_tests(wh: Warehouse) -> DataFrame:
    """The seventeen declared data tests over the written models."""
    checks = [
        failure_counts(wh.table("dim_users"), "dim_users", unique=["user_id"],
                       not_null=["user_id"]),
        failure_counts(wh.table("dim_products"), "dim_products", unique=["product_id"],
                       not_null=["product_id"]),
        failure_counts(wh.table("fact_order"), "fact_order", not_null=["order_id"],
                       unique_combinations=[["order_id"]]),
        failure_counts(wh.table("mart_daily_sales_performance"), "mart_daily_sales_performance",
                       unique=["order_date"],
                       not_null=["order_date", "year", "month", "quarter"]),
        failure_counts(wh.table("mart_fraud_by_product"), "mart_fraud_by_product",
                       not_null=["product_id", "product_name"]),
        failure_counts(wh.table("mart_fraud_prevented_revenue"), "mart_fraud_prevented_revenue",
                       unique=["order_month"],
                       not_null=["order_month", "monthly_fraud_prevented_revenue"]),
        failure_counts(wh.table("mart_payment_method_analysis"), "mart_payment_method_analysis",
                       not_null=["payment_method"]),
    ]
    out = checks[0]
    for part in checks[1:]:
        out = out.unionByName(part)
    return out


def release_tested(candidate: Warehouse, released: Warehouse) -> dict[str, int]:
    """Release every model of ``candidate`` whose data tests all pass, or that has none:
    it becomes the next version of the model in ``released``. Of the others, readers keep
    the version released earlier, if any. Returns the number of failed tests per model."""
    failed = {model: 0 for model in SILVER_MODELS + GOLD_MODELS}
    failed |= {r["model"]: r["failed"] for r in
               data_tests(candidate).groupBy("model").agg(F.count_if(~F.col("passed")).alias("failed")).collect()}

    def publish(model: str) -> None:
        rows = candidate.table(model)
        if model == "dim_payment_method":
            silver.publish_view(rows, released.view_name)
        elif model == "fact_order":
            released.write_fact(rows)
        elif model == "dim_date":
            released.write_dim_date(rows)
        elif model in GOLD_MODELS:
            released.write_mart(model, rows)
        else:
            released.store(model).replace(rows)

    _run_all([lambda m=model: publish(m) for model, failures in failed.items() if not failures])
    return failed


# -- jobs over an operational snapshot ---------------------------------------------

def _sources(spark: SparkSession, base_dir: str):
    use_utc(spark)
    return (tables.users(spark, base_dir), tables.products(spark, base_dir),
            tables.orders(spark, base_dir))


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, job_dir(spark, name))


def run_dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the date dimension built from the stored orders."""
    _, _, orders = _sources(spark, base_dir)
    wh = _warehouse(spark, "dim-date")
    wh.write_dim_date(silver.dim_date(orders))
    return wh.table("dim_date")


def run_dim_payment_method(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the payment-method dimension as a view."""
    _, _, orders = _sources(spark, base_dir)
    return silver.publish_view(silver.dim_payment_method(orders), "dim_payment_method")


def run_dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build of the product dimension, then an incremental run."""
    _, products, _ = _sources(spark, base_dir)
    wh = _warehouse(spark, "dim-products")
    store = wh.store("dim_products")
    store.replace(silver.dim_products(products))
    store.replace(silver.dim_products(products, store.read()))
    return store.read()


def run_dim_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full build of the customer dimension, then an incremental run."""
    users, _, _ = _sources(spark, base_dir)
    wh = _warehouse(spark, "dim-users")
    store = wh.store("dim_users")
    store.replace(silver.dim_users(users))
    store.replace(silver.dim_users(users, store.read()))
    return store.read()


def run_fact_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the order fact, partitioned by order day."""
    _, _, orders = _sources(spark, base_dir)
    wh = _warehouse(spark, "fact-order")
    wh.build_fact(orders)
    return wh.table("fact_order")


def _mart_job(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Build the silver models the mart reads (date dimension, fact and, for
    the product mart, the product dimension), then write the mart."""
    _, products, orders = _sources(spark, base_dir)
    wh = _warehouse(spark, name.replace("_", "-"))
    wh.build_fact(orders)
    if name == "mart_fraud_by_product":
        wh.store("dim_products").replace(silver.dim_products(products))
    fact, dates = wh.table("fact_order"), wh.table("dim_date")
    builders = {
        "mart_daily_sales_performance": lambda: gold.mart_daily_sales_performance(fact, dates),
        "mart_fraud_by_product": lambda: gold.mart_fraud_by_product(
            fact, wh.table("dim_products")),
        "mart_fraud_prevented_revenue": lambda: gold.mart_fraud_prevented_revenue(fact, dates),
        "mart_payment_method_analysis": lambda: gold.mart_payment_method_analysis(fact),
    }
    wh.write_mart(name, builders[name]())
    return wh.table(name)


def run_mart_daily_sales_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver, then write the daily sales mart."""
    return _mart_job(spark, base_dir, "mart_daily_sales_performance")


def run_mart_fraud_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver, then write the fraud-by-product mart."""
    return _mart_job(spark, base_dir, "mart_fraud_by_product")


def run_mart_fraud_prevented_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver, then write the monthly fraud-prevented mart."""
    return _mart_job(spark, base_dir, "mart_fraud_prevented_revenue")


def run_mart_payment_method_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver, then write the payment-method mart."""
    return _mart_job(spark, base_dir, "mart_payment_method_analysis")


def run_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly refresh: silver, then gold; rows written per model."""
    users, products, orders = _sources(spark, base_dir)
    return refresh(_warehouse(spark, "refresh"), users, products, orders)


def run_data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh a warehouse from the snapshot, then run its data tests."""
    users, products, orders = _sources(spark, base_dir)
    wh = _warehouse(spark, "data-tests")
    refresh(wh, users, products, orders)
    return data_tests(wh)


def payment_method_fraud_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-memory first slice: payment-method mart straight from the stored
    orders (date dimension, fact, mart), writing nothing."""
    _, _, orders = _sources(spark, base_dir)
    fact = silver.fact_order(orders, silver.dim_date(orders))
    return gold.mart_payment_method_analysis(fact)
