"""Reports over the stored orders: fraud mix by country, hour, card, rule,
quantity, price band and category; trends by day and month; top products;
consistency audits of stored rows; approximate summaries.

Every report is a ``DataFrame -> DataFrame`` function over the orders (and
products where needed) plus a ``run_*`` job over an operational snapshot.
Group-bys aggregate partially before their shuffle, so hot keys (the flash
sale product, the reseller account, the home country) are reduced map-side.
Per-product attributes are attached after aggregating orders per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoshield.functions import calendar as cal
from tokoshield.functions.rules import (DEFAULT_RULES, FRAUDS, GENUINE, NETWORK_RULE_LABELS,
                                        fired_labels, stored_order_fields)
from tokoshield.functions.text import reason_labels, rupiah_label, strip_space
from tokoshield.operators.joins import lookup_join
from tokoshield.operators.measures import ratio
from tokoshield.operators.ranking import top_k_groups
from tokoshield.session import use_utc
from tokoshield.sources import tables



def _is_fraud():
    return F.col("status") == FRAUDS


def _is_genuine():
    return F.col("status") == GENUINE


def _amount():
    return F.col("amount_numeric")

INT32_MAX = 2_147_483_647


def _count_fraud():
    return F.count_if(_is_fraud()).alias("fraud_orders")


def _labels():
    return reason_labels(F.col("fraud_reasons"))


# -- fraud mix ------------------------------------------------------------------------

def fraud_rate_by_country(orders: DataFrame) -> DataFrame:
    """Per stored country code (null is a group): orders, frauds, fraud rate,
    gross revenue and the value of fraudulent orders."""
    return (orders.groupBy("country_code")
            .agg(F.count("*").alias("orders"), _count_fraud(),
                 F.sum(_amount()).alias("gross_revenue"),
                 F.sum(F.when(_is_fraud(), _amount())).alias("blocked_amount"))
            .select("country_code", "orders", "fraud_orders",
                    ratio("fraud_orders", "orders").alias("fraud_rate"),
                    "gross_revenue", "blocked_amount"))


def fraud_rate_by_hour(orders: DataFrame) -> DataFrame:
    """Per UTC hour of the order time (null is a group): orders, frauds,
    fraud rate and gross revenue."""
    return (orders.groupBy(F.hour("created_at").cast("int").alias("hour"))
            .agg(F.count("*").alias("orders"), _count_fraud(),
                 F.sum(_amount()).alias("gross_revenue"))
            .select("hour", "orders", "fraud_orders",
                    ratio("fraud_orders", "orders").alias("fraud_rate"), "gross_revenue"))


def fraud_by_card_origin(orders: DataFrame, card_methods=("credit_card", "debit_card")) -> DataFrame:
    """Card orders per (method, brand, issuing country): orders, frauds, fraud
    rate, foreign-card flags and value."""
    cards = orders.filter(F.col("payment_method").isin(*card_methods))
    return (cards.groupBy("payment_method", "card_brand", "card_country")
            .agg(F.count("*").alias("orders"), _count_fraud(),
                 F.count_if(F.array_contains(_labels(), "foreign_card_in_id"))
                 .alias("foreign_card_flags"),
                 F.sum(_amount()).alias("amount"))
            .select("payment_method", "card_brand", "card_country", "orders", "fraud_orders",
                    ratio("fraud_orders", "orders").alias("fraud_rate"),
                    "foreign_card_flags", "amount"))


def fraud_reason_breakdown(orders: DataFrame) -> DataFrame:
    """Per label: rows carrying it, their value, and their share of fraud rows."""
    fraud_rows = orders.agg(F.count_if(_is_fraud())).scalar()
    per_label = (orders.select(F.explode(F.array_distinct(_labels())).alias("reason"), _amount())
                 .groupBy("reason")
                 .agg(F.count("*").alias("orders"), F.sum(_amount()).alias("amount")))
    return per_label.select(
        "reason", "orders", "amount",
        F.try_divide(F.col("orders").cast("double"), fraud_rows.cast("double"))
        .alias("share_of_fraud_orders"))


def fraud_reason_combinations(orders: DataFrame) -> DataFrame:
    """Fraudulent orders per exact stored reasons text: number of labels,
    orders and value."""
    return (orders.filter(_is_fraud()).groupBy("fraud_reasons")
            .agg(F.count("*").alias("orders"), F.sum(_amount()).alias("amount"))
            .select("fraud_reasons",
                    F.size(reason_labels(F.col("fraud_reasons"))).cast("int").alias("reason_count"),
                    "orders", "amount"))


def quantity_tier_mix(orders: DataFrame) -> DataFrame:
    """Per quantity: orders, frauds, large-order rule flags, fraud rate and units."""
    return (orders.groupBy("quantity")
            .agg(F.count("*").alias("orders"), _count_fraud(),
                 F.count_if(F.array_contains(_labels(), "high_qty_on_exp_products"))
                 .alias("high_qty_flags"),
                 F.sum("quantity").alias("units"))
            .select("quantity", "orders", "fraud_orders", "high_qty_flags",
                    ratio("fraud_orders", "orders").alias("fraud_rate"), "units"))


# Unit-price bands, in rupiah: (label, exclusive upper bound); the last band is open.
PRICE_BANDS = (("under_1m", 1_000_000), ("1m_10m", 10_000_000), ("10m_100m", 100_000_000),
               ("100m_1b", 1_000_000_000))


def _price_band(price):
    expr = F.when(price.isNull(), F.lit("unknown"))
    for label, bound in PRICE_BANDS:
        expr = expr.when(price < bound, F.lit(label))
    return expr.otherwise(F.lit("1b_plus"))


def product_price_band_mix(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per unit-price band ('unknown' without a price): distinct products,
    orders, frauds, fraud rate and gross revenue."""
    per_product = orders.groupBy("product_id").agg(
        F.count("*").alias("orders"), _count_fraud(), F.sum(_amount()).alias("gross_revenue"))
    priced = lookup_join(per_product, products.select("product_id", "price"), "product_id")
    return (priced.groupBy(_price_band(F.col("price")).alias("band"))
            .agg(F.count("product_id").alias("products"), F.sum("orders").alias("orders"),
                 F.sum("fraud_orders").alias("fraud_orders"),
                 F.sum("gross_revenue").alias("gross_revenue"))
            .select("band", "products", "orders", "fraud_orders",
                    ratio("fraud_orders", "orders").alias("fraud_rate"), "gross_revenue"))


def category_key(category):
    """Category without surrounding white space, lower-cased; 'unknown' if missing."""
    return F.coalesce(F.lower(strip_space(category)), F.lit("unknown"))


def category_monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per UTC month and cleaned category key: orders, genuine orders, genuine
    revenue (0 when none) and genuine units."""
    month = cal.month_start(cal.utc_date(F.col("created_at")))
    per_product = (orders.filter(F.col("created_at").isNotNull())
                   .groupBy(month.alias("order_month"), "product_id")
                   .agg(F.count("*").alias("orders"),
                        F.count_if(_is_genuine()).alias("genuine_orders"),
                        F.sum(F.when(_is_genuine(), _amount())).alias("genuine_revenue"),
                        F.sum(F.when(_is_genuine(), F.col("quantity")).otherwise(F.lit(0))).alias("genuine_units")))
    named = lookup_join(per_product, products.select("product_id", "category"), "product_id")
    return (named.groupBy("order_month", category_key(F.col("category")).alias("category_key"))
            .agg(F.sum("orders").alias("orders"), F.sum("genuine_orders").alias("genuine_orders"),
                 F.coalesce(F.sum("genuine_revenue"), F.lit(0)).alias("genuine_revenue"),
                 F.sum("genuine_units").alias("genuine_units")))


# -- trends -------------------------------------------------------------------------

def daily_payment_method_trend(orders: DataFrame) -> DataFrame:
    """Per UTC order day and payment method: orders, frauds, gross revenue
    and genuine revenue (other rows add 0)."""
    return (orders.filter(F.col("created_at").isNotNull())
            .groupBy(cal.utc_date(F.col("created_at")).alias("order_date"), "payment_method")
            .agg(F.count("*").alias("orders"), _count_fraud(),
                 F.sum(_amount()).alias("gross_revenue"),
                 F.sum(F.when(_is_genuine(), _amount()).otherwise(F.lit(0))).alias("net_revenue")))


def rolling_7day_fraud_rate(orders: DataFrame) -> DataFrame:
    """Trailing seven-day fraud rate per order day.

    Orders are first reduced to one row per day; the range window then runs
    over days (bounded by the calendar), so day gaps count as empty days.
    """
    daily = (orders.filter(F.col("created_at").isNotNull())
             .groupBy(cal.utc_date(F.col("created_at")).alias("order_date"))
             .agg(F.count("*").alias("orders_day"), F.count_if(_is_fraud()).alias("fraud_day")))
    trailing = Window.orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select(
        "order_date", "orders_day",
        F.sum("orders_day").over(trailing).alias("orders_7d"),
        F.sum("fraud_day").over(trailing).alias("fraud_7d"),
    ).withColumn("fraud_rate_7d", ratio("fraud_7d", "orders_7d"))


def monthly_revenue_running_total(orders: DataFrame) -> DataFrame:
    """Genuine orders per UTC month with their revenue and the running
    total since the first month."""
    monthly = (orders.filter(_is_genuine() & F.col("created_at").isNotNull())
               .groupBy(cal.month_start(cal.utc_date(F.col("created_at"))).alias("order_month"))
               .agg(F.count("*").alias("orders"),
                    F.coalesce(F.sum(_amount()), F.lit(0)).alias("net_revenue")))
    running = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("order_month", "orders", "net_revenue",
                          F.sum("net_revenue").over(running).alias("running_net_revenue"))


def top_products_by_units(orders: DataFrame, products: DataFrame, year: int = 2026,
                          k: int = 10) -> DataFrame:
    """The k products with most genuine units in a UTC calendar year."""
    start = F.lit(f"{year}-01-01 00:00:00").cast("timestamp")
    end = F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp")
    keep = (_is_genuine() & F.col("product_id").isNotNull()
            & (F.col("created_at") >= start) & (F.col("created_at") < end))
    top = top_k_groups(orders, "product_id", "quantity", k, keep, measure_name="units")
    named = top.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select("rank", "product_id", "product_name", "units")


# -- audits of stored rows --------------------------------------------------------------

def orders_over_int32_limit(orders: DataFrame) -> DataFrame:
    """Orders whose total exceeds the 32-bit integer range."""
    return (orders.filter(_amount() > INT32_MAX)
            .select("order_id", "product_id", "quantity", "amount_numeric", "status",
                    "created_at"))


def amount_consistency_check(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose total or display label disagrees with price x quantity."""
    priced = products.filter(F.col("price").isNotNull()).select("product_id", "price")
    checked = lookup_join(orders.select("order_id", "product_id", "quantity", "amount_numeric",
                                        "amount"), priced, "product_id", how="inner")
    expected = (F.col("price") * F.col("quantity").cast("decimal(20,0)")).cast("decimal(22,2)")
    out = checked.select(
        "order_id", expected.alias("expected"), "amount_numeric", "amount")
    out = out.select(
        "*",
        F.coalesce(F.col("amount_numeric").cast("decimal(22,2)") == F.col("expected"),
                   F.lit(False)).alias("numeric_ok"),
        F.coalesce(F.col("amount") == rupiah_label(F.col("expected")),
                   F.lit(False)).alias("label_ok"))
    return out.filter(~F.col("numeric_ok") | ~F.col("label_ok"))


# Payment fields each method must fill; every other field must be empty.
PAYMENT_FIELDS = ("card_brand", "card_country", "bank_code", "ewallet_provider",
                  "billing_address")
REQUIRED_PAYMENT_FIELDS = {
    "credit_card": ("card_brand", "card_country", "billing_address"),
    "debit_card": ("card_brand", "card_country", "billing_address"),
    "ewallet": ("ewallet_provider",),
    "virtual_account": ("bank_code",),
}


def payment_field_consistency(orders: DataFrame) -> DataFrame:
    """Orders whose payment fields do not fit the method, with the
    offending fields in a fixed order."""
    method = F.col("payment_method")
    breaches = []
    for name in PAYMENT_FIELDS:
        needs = [m for m, fields in REQUIRED_PAYMENT_FIELDS.items() if name in fields]
        required = F.coalesce(method.isin(*needs), F.lit(False))
        value = F.col(name)
        breach = F.when(required, value.isNull()).otherwise(value.isNotNull())
        breaches.append(F.when(breach, F.lit(name)))
    bad = F.array_compact(F.array(*breaches))
    return (orders.select("order_id", "payment_method", bad.alias("bad_fields"))
            .filter(F.size("bad_fields") > 0))


def stored_verdict_audit(orders: DataFrame) -> DataFrame:
    """Orders whose stored verdict disagrees with the rules that need no
    network flags (the VPN/proxy rule cannot be re-checked)."""
    checkable = [r for r in DEFAULT_RULES if r.label not in NETWORK_RULE_LABELS]
    labels = [r.label for r in checkable]
    expected = fired_labels(stored_order_fields(), checkable)
    audited = orders.select("order_id", "status", expected.alias("expected_labels"),
                            _labels().alias("stored_labels"))
    stored = F.col("stored_labels")
    missing = F.exists("expected_labels", lambda x: ~F.array_contains(stored, x))
    extra = F.exists(stored, lambda x: x.isin(*labels)
                     & ~F.array_contains(F.col("expected_labels"), x))
    status_wrong = F.col("status").eqNullSafe(F.lit(FRAUDS)) != (F.size(stored) > 0)
    return (audited.filter(missing | extra | status_wrong)
            .select("order_id", "expected_labels", "stored_labels", "status"))


# -- approximate summaries ---------------------------------------------------------------

def approx_daily_distinct_buyers(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct buyers per day by HyperLogLog++ (relative standard error ``rsd``)."""
    return (orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(cal.utc_date(F.col("created_at")).alias("order_date"))
            .agg(F.count("*").alias("orders"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers")))


def approx_amount_percentiles_by_method(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile totals per method; rank error about
    1/``accuracy`` of the group size."""
    q = F.percentile_approx(_amount(), [0.5, 0.9, 0.99], accuracy)
    return (orders.filter(_amount().isNotNull()).groupBy("payment_method")
            .agg(F.count("*").alias("orders"), q.alias("_q"))
            .select("payment_method", "orders", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# -- bursts -----------------------------------------------------------------------------

def user_order_velocity(orders: DataFrame, window_seconds: int = 3600,
                        min_orders: int = 5, slice_seconds: int = 60) -> DataFrame:
    """Most orders any user placed within ``window_seconds`` of one of their
    order times, for users reaching ``min_orders``.

    For an order at time t in time slice s (``slice_seconds`` wide), the
    orders in [t, t + w) are: the user's orders in slice s at or after t, the
    orders of the whole slices s+1 .. s+k-1 (k = w / slice), and the orders of
    slice s+k before t + w. The middle term comes from per-(user, slice)
    counts; the last one from slice s+k shifted back by w into slice s. Every
    window therefore runs over one user's orders in one slice (plus the
    shifted ones), so even an account with a third of all orders in one hour
    is spread over many small groups.
    """
    w, width = window_seconds, slice_seconds
    if w % width:
        raise ValueError("window_seconds must be a multiple of slice_seconds")
    k = w // width
    base = (orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
            .select("user_id", F.unix_seconds("created_at").alias("t")))
    own = base.select("user_id", "t", F.floor(F.col("t") / width).alias("slice"),
                      F.lit(1).alias("own"), F.lit(0).alias("shifted"))
    moved = base.select("user_id", (F.col("t") - w).alias("t"),
                        F.floor((F.col("t") - w) / width).alias("slice"),
                        F.lit(0).alias("own"), F.lit(1).alias("shifted"))
    in_slice = Window.partitionBy("user_id", "slice").orderBy("t")
    partial = (own.unionByName(moved)
               .withColumn("later_own", F.sum("own").over(
                   in_slice.rangeBetween(0, Window.unboundedFollowing)))
               .withColumn("earlier_next", F.coalesce(F.sum("shifted").over(
                   in_slice.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .filter(F.col("own") == 1))
    per_slice = own.groupBy("user_id", "slice").agg(F.count("*").alias("n"))
    following = Window.partitionBy("user_id").orderBy("slice").rangeBetween(1, k - 1)
    middle = per_slice.select("user_id", "slice", F.coalesce(
        F.sum("n").over(following), F.lit(0)).alias("middle"))
    counted = partial.join(middle, ["user_id", "slice"]).select(
        "user_id", "t", (F.col("later_own") + F.col("middle") + F.col("earlier_next"))
        .alias("n"))
    best = counted.groupBy("user_id").agg(
        F.max(F.struct(F.col("n").alias("n"), (-F.col("t")).alias("neg_t"))).alias("_best"),
        F.count("*").alias("orders"))
    return (best.select("user_id", F.col("_best.n").alias("max_orders_1h"),
                        F.timestamp_seconds(-F.col("_best.neg_t")).alias("burst_start"), "orders")
            .filter(F.col("max_orders_1h") >= min_orders))


# -- jobs ---------------------------------------------------------------------------------

def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.orders(spark, base_dir)


def _with_products(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_orders(spark, base_dir), tables.products(spark, base_dir))
    job.__doc__ = fn.__doc__
    return job


def _orders_only(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(_orders(spark, base_dir))
    job.__doc__ = fn.__doc__
    return job


run_fraud_rate_by_country = _orders_only(fraud_rate_by_country)
run_fraud_rate_by_hour = _orders_only(fraud_rate_by_hour)
run_fraud_by_card_origin = _orders_only(fraud_by_card_origin)
run_fraud_reason_breakdown = _orders_only(fraud_reason_breakdown)
run_fraud_reason_combinations = _orders_only(fraud_reason_combinations)
run_quantity_tier_mix = _orders_only(quantity_tier_mix)
run_product_price_band_mix = _with_products(product_price_band_mix)
run_category_monthly_sales = _with_products(category_monthly_sales)
run_daily_payment_method_trend = _orders_only(daily_payment_method_trend)
run_rolling_7day_fraud_rate = _orders_only(rolling_7day_fraud_rate)
run_monthly_revenue_running_total = _orders_only(monthly_revenue_running_total)
run_top_products_by_units = _with_products(top_products_by_units)
run_orders_over_int32_limit = _orders_only(orders_over_int32_limit)
run_amount_consistency_check = _with_products(amount_consistency_check)
run_payment_field_consistency = _orders_only(payment_field_consistency)
run_stored_verdict_audit = _orders_only(stored_verdict_audit)
run_approx_daily_distinct_buyers = _orders_only(approx_daily_distinct_buyers)
run_approx_amount_percentiles_by_method = _orders_only(approx_amount_percentiles_by_method)
run_user_order_velocity = _orders_only(user_order_velocity)
