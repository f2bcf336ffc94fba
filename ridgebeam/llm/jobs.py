"""Corpus jobs. Each reads Parquet tables from an input directory and returns one row per document, page or match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, sort_array

from ridgebeam.llm.archives import convert_to_warc
from ridgebeam.llm.byte_bpe import ByteBpe, with_token_ids
from ridgebeam.llm.decontamination import build_contamination_report
from ridgebeam.llm.inputs import (
    QUALITY_HOLDOUT,
    RANK_FILE,
    TOXICITY_HOLDOUT,
    read,
    read_documents,
    resolve_tokenizer_path,
    read_training_labels,
)
from ridgebeam.llm.licenses import with_licenses
from ridgebeam.llm.near_duplicates import SimilaritySettings, find_near_duplicate_groups
from ridgebeam.llm.quality import fit_quality_model
from ridgebeam.llm.token_counts import with_token_counts
from ridgebeam.llm.top_k import build_index, quantise, search
from ridgebeam.llm.toxicity import fit_toxicity_model, with_toxicity
from ridgebeam.llm.url_filters import UrlRule, fit_reputation, classify_urls, label_spam
from ridgebeam.sources.folders import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def quality_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for quality with a neural network trained on the non-holdout labels."""
    docs = read_documents(spark, input_dir)
    model = fit_quality_model(
        docs, read_training_labels(spark, input_dir, "quality", QUALITY_HOLDOUT)
    )
    scored = docs.select(
        "doc_id",
        QUALITY_HOLDOUT.holds().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def toxicity_scores(
    spark: SparkSession, input_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity from its toxic passages, with a model trained on the non-holdout labels."""
    docs = read_documents(spark, input_dir)
    model = fit_toxicity_model(
        docs, read_training_labels(spark, input_dir, "toxic", TOXICITY_HOLDOUT)
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        TOXICITY_HOLDOUT.holds().alias("held_out"),
        "toxicity.score",
        (col("toxicity.score") >= threshold).cast("int").alias("predicted"),
        size("toxicity.passages").alias("n_passages"),
    )


def near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Assign every document a near-duplicate group id, and flag the document to keep in each group."""
    docs = read_documents(spark, input_dir)
    return find_near_duplicate_groups(
        docs, SimilaritySettings(shingle_words, percent)
    ).drop("row_key")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matched item ids."""
    report = build_contamination_report(
        read_documents(spark, input_dir), read(spark, input_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            concat_ws(",", sort_array(col("item_ids").cast("array<string>"))), 256
        ).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, rank_file: str = RANK_FILE
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes for comparison."""
    vocabulary = ByteBpe.from_rank_file(resolve_tokenizer_path(rank_file))
    encoded = with_token_ids(read_documents(spark, input_dir), vocabulary)
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(vocabulary.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those with more than ``limit`` tokens."""
    counts = with_token_counts(
        read_documents(spark, input_dir), resolve_tokenizer_path(tokenizer_file), limit
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licences, their most restrictive category and the supporting sentence ids."""
    return with_licenses(read_documents(spark, input_dir)).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "license_category",
        array_join("license_sentences", ",").alias("license_sentences"),
    )


def url_verdicts(
    spark: SparkSession, input_dir: str, max_bad_rate: float = 0.5
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the spam rate of its host."""
    pages = read(spark, input_dir, "pages")
    classified = classify_urls(
        pages, fit_reputation(label_spam(pages)), URL_RULES, max_bad_rate
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def top_inner_products(
    spark: SparkSession, input_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = materialize(quantise(read(spark, input_dir, "embeddings")))
    return search(
        build_index(vectors), vectors.where(col("vec_id") % query_every == 0), k
    )


def convert_archives(
    spark: SparkSession, input_dir: str, output_dir: str, min_revisit_bytes: int = 100
) -> DataFrame:
    """Convert a directory of ARC files to WARC, deduplicating payloads, and return a per-file report."""
    return convert_to_warc(spark, input_dir, output_dir, min_revisit_bytes)
