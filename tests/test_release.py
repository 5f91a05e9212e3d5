"""Only models that pass their data tests are released."""

from __future__ import annotations

from pyspark.sql import functions as F

from tokoshield.plans.warehouse import GOLD_MODELS, SILVER_MODELS, Warehouse, refresh, release_tested
from tokoshield.session import job_dir
from tokoshield.sources import tables
from tokoshield.streaming import jobs
from tests.compare import normalized, spark_rows


def rows_of(df):
    return normalized(spark_rows(df), df.columns)


def test_refused_model_keeps_its_earlier_version(spark, sf001):
    users, orders = tables.users(spark, sf001), tables.orders(spark, sf001).filter("created_at IS NOT NULL")
    known = tables.products(spark, sf001).withColumn("product_name", F.coalesce("product_name", F.lit("unnamed")))
    orders = orders.join(known.select("product_id"), "product_id", "left_semi")
    root = job_dir(spark, "release-test")
    candidate, released = Warehouse(spark, f"{root}/candidates"), Warehouse(spark, f"{root}/released")
    refresh(candidate, users, known, orders)
    assert set(release_tested(candidate, released).values()) == {0}
    before = rows_of(released.table("mart_fraud_by_product"))
    assert before

    # Without names, the product mart fails its test; the others go on.
    refresh(candidate, users, known.withColumn("product_name", F.lit(None).cast("string")), orders.filter("quantity > 1"))
    failed = release_tested(candidate, released)
    assert {model for model, n in failed.items() if n} == {"mart_fraud_by_product"}
    assert rows_of(released.table("mart_fraud_by_product")) == before
    assert released.table("fact_order").count() == orders.filter("quantity > 1").count()


def test_feed_to_marts_can_run_again(spark, sf001):
    root = job_dir(spark, "audited-feed-test")
    first = rows_of(jobs.run_audited_feed_to_marts(spark, sf001, root=root))
    released = Warehouse(spark, f"{root}/released")
    names = [row[0] for row in first if row[-1] and row[0] != "dim_payment_method"]
    tables_before = {name: rows_of(released.table(name)) for name in names}
    assert {row[0] for row in first} == set(SILVER_MODELS + GOLD_MODELS)
    assert rows_of(jobs.run_audited_feed_to_marts(spark, sf001, root=root)) == first
    assert {name: rows_of(released.table(name)) for name in names} == tables_before
