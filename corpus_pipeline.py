"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder with the Parquet tables) and returns what
it keeps. ``run`` writes every result as Parquet to the cluster's shared folder and
reads it again for the next stage, so a failure costs one stage at most. All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.llm import decontaminate, language, packing, secrets, simhash, tokens
from tokoshield.llm.queries import read
from tokoshield.session import job_dir, ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that can be in no language because they have no letter."""
    ship_package(spark)
    model = language.train(docs)
    if not model.languages:  # no document names its language
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, model, language_col="_language").filter(F.col("_language") != language.UNDETERMINED).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id. Rows
    without an id come last, and rows that share an id are told apart by their texts."""
    ship_package(spark)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    docs = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2, id_col="_row")
    kept = groups.filter("_row = component_id").select("_row").distinct()
    return docs.join(kept, "_row").dropDuplicates(["_row"]).drop("_row")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    found = decontaminate.find_contamination(docs, read(spark, sf_dir, "benchmark"), window=10)
    return found.filter(F.size("hits") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    ship_package(spark)
    found = secrets.find_secrets(docs, spans_col="_secrets").withColumn("text", secrets.redacted(F.col("text"), F.col("_secrets")))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 1024 tokens."""
    ship_package(spark)
    return packing.pack(tokens.pieces(docs, tokens.vocabulary_file(), longest=1024, end_id=2), capacity=1024)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_texts),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder, docs = job_dir(spark, "corpus"), read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
