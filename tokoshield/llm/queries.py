"""The corpus jobs as functions of (spark, folder holding the Parquet tables).

Each applies one operator to its whole table and shapes the result as a report.
Functions that write intermediate results put them in the cluster's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokoshield.llm import (context_limits, decontaminate, fill_middle, language, language_model, packing, quality,
                            repeated_text, secrets, shingle_join, simhash, token_alignment, tokens, vector_search)
from tokoshield.session import ensure_checkpoint_dir, ship_package


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A table for jobs that run package code inside tasks."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def _sha256_list(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the smallest doc_id among
    its near duplicates."""
    found = simhash.near_duplicates(read(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many secrets each document holds, and where. ``base_sha256`` covers
    passwords, access keys and hexadecimal keys; ``spans`` covers all rules."""
    found = secrets.find_secrets(read(spark, sf_dir, "documents").select("doc_id", "text"))
    as_text = lambda spans: F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    of = lambda *kinds: F.filter("secrets", lambda x: x["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        _sha256_list(as_text(of("assign", "access", "hex"))).alias("base_sha256"),
        F.array_join(as_text(F.col("secrets")), ",").alias("spans"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its words inside passages of ten words or more that it
    shares with the benchmark, and the benchmark items they come from."""
    found = decontaminate.find_contamination(
        read(spark, sf_dir, "documents").select("doc_id", "text"), read(spark, sf_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda x: x["item"])))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        _sha256_list(items).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
                        F.array_max(F.transform("matches", lambda x: x["words"])).alias("longest_match"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = language.held_out("doc_id", 5, 0)
    model = language.train(documents.filter(~held_out))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as pieces of training sequences of 1024 tokens, with the
    CRC-32 of each piece's ids."""
    pieces = tokens.pieces(read(spark, sf_dir, "documents"), tokens.vocabulary_file(), longest=1024, end_id=2)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def context_limit_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document length in tokens, as a context limit: how many documents
    would be truncated and how many tokens would remain."""
    counts = tokens.token_counts(read(spark, sf_dir, "documents"), tokens.vocabulary_file())
    return context_limits.context_limits(context_limits.length_histogram(counts))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the
    labelled ones. From 0.3 on, a document counts as good."""
    found = quality.with_statistics(read(spark, sf_dir, "documents")).checkpoint()
    held_out = language.held_out("doc_id", 5, 0)
    labels = read(spark, sf_dir, "labels").select("doc_id", "quality").filter(~held_out)
    score = quality.train(found.join(labels, "doc_id"), "quality").score()
    return found.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                        (score >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return vector_search.search(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model that learned
    from six sevenths of them, and under a plain word model for comparison."""
    documents = read(spark, sf_dir, "documents")
    held_out = language.held_out("doc_id", 7, 2)
    found = language_model.score_texts(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 400 bytes, and the
    SHA-256 of what is left without them."""
    found = repeated_text.remove_repeated(read(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with 85 % or more of their four-word shingles in common."""
    return shingle_join.similar_documents(read(spark, sf_dir, "documents"), shingle_words=4, percent=85)


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document is cut and rearranged for fill-in-the-middle training, with the
    SHA-256 of the result and of the text rebuilt from it."""
    found = fill_middle.fill_in_middle(read(spark, sf_dir, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(text, 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    found = token_alignment.align(read(spark, sf_dir, "documents"), tokens.vocabulary_file(), token_alignment.piece_model(),
                                  keep_groups=digest)
    return found.withColumnRenamed("groups", "groups_sha256")
