"""Seeded users and products, generated as whole tables by Spark.

Users get Indonesian-style names from our own word lists and emails derived
from them; products get a category of the existing catalog, as often as it
occurs there, a price within that category's usual range, and a name. Every value
comes from ``xxhash64`` of (seed, row number, field), so a table is the same
under any partitioning. One row per hour from ``start``, as the hourly
generators create them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokoshield.plans.synthetic import pick, pick_even, triangular, uniform
from tokoshield.session import use_utc
from tokoshield.sources import tables

# Our own name lists (the generators' names are invented, not from a name library).
FIRST_NAMES = ["Adi", "Ayu", "Bayu", "Citra", "Dewi", "Dimas", "Eka", "Fajar", "Gita", "Hadi",
               "Indah", "Joko", "Kartika", "Lestari", "Made", "Nanda", "Putri", "Rizky",
               "Sari", "Teguh", "Wulan", "Yoga"]
LAST_NAMES = ["Santoso", "Wijaya", "Saputra", "Pratama", "Lestari", "Hidayat", "Kusuma",
              "Nugroho", "Setiawan", "Wibowo", "Permana", "Halim", "Utami", "Siregar",
              "Nasution", "Simanjuntak", "Gunawan", "Purnomo"]
# Email providers and their weights in percent.
EMAIL_PROVIDERS = [("gmail", 75), ("outlook", 20), ("yahoo", 5)]

# Product names are a colour, the category, a series and a number.
COLOURS = ["Amber", "Coral", "Indigo", "Jade", "Mint", "Ochre", "Plum", "Slate", "Teal", "Umber"]
SERIES = ["Bromo", "Kelimutu", "Merapi", "Rinjani", "Semeru", "Toba"]
PRICE_STEP = 10_000

# Prices per category and kind of product, in million rupiah: lowest, common from, common to, highest.
PRICE_RANGES = {
    "Timepieces": {"watch": (4.5, 8, 85, 350), "chronograph": (6.5, 12, 120, 450), "tourbillon": (85, 150, 800, 2500)},
    "Perfume": {"eau de parfum": (0.18, 0.25, 0.68, 1.2), "parfum": (0.28, 0.38, 0.98, 2.8), "extrait": (0.45, 0.68, 1.8, 4.5)},
    "Bags": {"handbag": (2.2, 3.8, 28, 85), "birkin": (12, 28, 120, 500), "kelly": (9.5, 18, 85, 380), "tote": (1.8, 2.9, 18, 42)},
    "Jewelry": {"ring": (3.8, 8.5, 125, 1200), "necklace": (5.2, 12, 280, 2800), "earrings": (2.9, 6.8, 98, 950)},
    "Shoes": {"sneaker": (0.68, 0.89, 4.2, 18), "loafer": (0.78, 1.1, 3.2, 6.8)},
    "Outerwear": {"jacket": (2.8, 4.2, 18, 48), "coat": (3.9, 6.5, 32, 92)},
}
COMMON_SHARE = 0.8

#: 2025-11-24 00:00:00 UTC, for tables that continue nothing.
FIRST_HOUR = 1_763_942_400


def _rows(spark: SparkSession, n: int, start: int, first_id: int) -> DataFrame:
    return spark.range(n).select(
        (F.col("id") + first_id).alias("row_id"),
        F.timestamp_seconds(F.lit(start) + F.col("id") * 3600).alias("created_at"))


def generate_users(spark: SparkSession, n: int, seed: int = 42,
                   start: int = FIRST_HOUR, first_id: int = 1) -> DataFrame:
    """``n`` users, one per hour from ``start`` (epoch seconds), ids from ``first_id``."""
    rows = _rows(spark, n, start, first_id)

    def u(field: str) -> Column:
        return uniform(seed, F.col("row_id"), field)

    first = pick_even(u("first"), FIRST_NAMES)
    last = pick_even(u("last"), LAST_NAMES)
    provider = pick(u("provider"), EMAIL_PROVIDERS)
    number = (F.floor(u("number") * 99) + 1).cast("string")
    local = F.when(u("pattern") < 0.5, F.concat(F.lower(first), F.lit("_"), F.lower(last))) \
        .otherwise(F.concat(F.lower(last), number))
    return rows.select(
        F.col("row_id").alias("user_id"), F.concat_ws(" ", first, last).alias("name"),
        F.concat(local, F.lit("@"), provider, F.lit(".com")).alias("email"), "created_at")


def category_prices(catalog: DataFrame) -> DataFrame:
    """Per category, with case and spacing cleaned: its share of the catalog as the
    range [from_share, to_share), and the middle half of its prices."""
    label = F.initcap(F.trim("category"))
    sizes = (catalog.filter(F.col("category").isNotNull() & F.col("price").isNotNull())
             .groupBy(label.alias("category"))
             .agg(F.count("*").alias("n"), F.percentile_approx("price", [0.25, 0.75], 10_000).alias("prices")))
    so_far = Window.orderBy("category").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(Window.partitionBy())
    return sizes.select("category", ((F.sum("n").over(so_far) - F.col("n")) / total).alias("from_share"),
                        (F.sum("n").over(so_far) / total).alias("to_share"),
                        F.col("prices")[0].alias("low"), F.col("prices")[1].alias("high"))


def generate_products(catalog: DataFrame, n: int, seed: int = 42, start: int = FIRST_HOUR,
                      first_id: int = 1) -> DataFrame:
    """``n`` products like those of ``catalog``, one per hour from ``start`` (epoch
    seconds), ids from ``first_id``. A catalog without priced categories gives none."""
    def u(field: str) -> Column:
        return uniform(seed, F.col("row_id"), field)

    rows = _rows(catalog.sparkSession, n, start, first_id).withColumn("_u", u("category"))
    # One row for each category of the shop.
    drawn = rows.join(F.broadcast(category_prices(catalog)),
                      (F.col("_u") >= F.col("from_share")) & (F.col("_u") < F.col("to_share")))
    steps = F.floor((F.col("high") - F.col("low")) / PRICE_STEP * u("price"))
    price = F.ceil(F.col("low") / PRICE_STEP) * PRICE_STEP + steps * PRICE_STEP
    name = F.concat_ws(" ", pick_even(u("colour"), COLOURS), "category", pick_even(u("series"), SERIES),
                       (F.floor(u("number") * 900) + 100).cast("string"))
    return drawn.select(F.col("row_id").alias("product_id"), name.alias("product_name"), "category",
                        price.cast("decimal(12,2)").alias("price"), "created_at")


def reprice(products: DataFrame, seed: int = 42) -> DataFrame:
    """(product_id, kind, common, price): a new price for every product.

    A kind is drawn from those of the product's category, or of any category if its own
    is not in ``PRICE_RANGES``. Four of five prices lie in the kind's common range, the
    others anywhere in its whole range; both peak at three quarters of the upper end.
    Prices are multiples of ``PRICE_STEP``, halves going to the even one. Everything is
    drawn from the product's id, without a shuffle."""
    def u(field: str) -> Column:
        return uniform(seed, F.col("product_id"), field)

    def kinds(category: str) -> Column:
        return F.array(*[F.struct(F.lit(kind).alias("kind"), *[F.lit(round(x * 1e6, 2)).alias(name) for name, x in
                                  zip(("lowest", "common_from", "common_to", "highest"), prices)])
                         for kind, prices in PRICE_RANGES[category].items()])

    listed = F.create_map(*[x for c in PRICE_RANGES for x in (F.lit(c.lower()), kinds(c))])
    own = F.lower(F.trim("category"))
    category = F.when(own.isin([c.lower() for c in PRICE_RANGES]), own) \
        .otherwise(F.lower(pick_even(u("category"), list(PRICE_RANGES))))
    drawn = (products.select("product_id", listed[category].alias("kinds"), (u("common") < COMMON_SHARE).alias("common"))
             .select("product_id", "common", F.col("kinds")[F.floor(u("kind") * F.size("kinds")).cast("int")].alias("k")))
    low = F.when(F.col("common"), F.col("k.common_from")).otherwise(F.col("k.lowest"))
    high = F.when(F.col("common"), F.col("k.common_to")).otherwise(F.col("k.highest"))
    price = F.bround(triangular(u("price"), low, 0.75 * high, high) / PRICE_STEP) * PRICE_STEP
    return drawn.select("product_id", "k.kind", "common", price.cast("decimal(12,2)").alias("price"))


def _continue_after(df: DataFrame, key: str) -> tuple[int, int, int]:
    """Row count, next id and next hour in epoch seconds after an existing table."""
    row = df.agg(F.count("*"), F.max(key), F.unix_seconds(F.max("created_at"))).first()
    return row[0], (row[1] or 0) + 1, row[2] + 3600 if row[2] else FIRST_HOUR


def run_generate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many new users as shop_users holds, continuing its ids hourly after
    its latest sign-up."""
    use_utc(spark)
    n, first_id, start = _continue_after(tables.users(spark, base_dir), "user_id")
    return generate_users(spark, n, start=start, first_id=first_id)


def run_generate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many new products as shop_products holds, continuing its ids hourly
    after its latest listing."""
    use_utc(spark)
    catalog = tables.products(spark, base_dir)
    n, first_id, start = _continue_after(catalog, "product_id")
    return generate_products(catalog, n, start=start, first_id=first_id)


def run_reprice_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """New prices for all of shop_products."""
    return reprice(tables.products(spark, base_dir))
