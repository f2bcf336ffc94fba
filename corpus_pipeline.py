"""Corpus preprocessing: filter by quality and toxicity, deduplicate, decontaminate, then tokenize.

Each stage takes the session, the output of the previous stage, and the input directory, which contains
``labels`` and ``benchmark``. The filters preserve all input columns, treat null text as empty, and apply
no special handling to null or duplicate ids. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgebeam import cli
from ridgebeam.llm.byte_bpe import ByteBpe, with_token_ids
from ridgebeam.llm.decontamination import drop_contaminated
from ridgebeam.llm.inputs import (
    QUALITY_HOLDOUT,
    RANK_FILE,
    TOXICITY_HOLDOUT,
    read,
    read_documents,
    resolve_tokenizer_path,
    read_training_labels,
)
from ridgebeam.llm.near_duplicates import drop_near_duplicates
from ridgebeam.llm.quality import fit_quality_model, filter_by_quality
from ridgebeam.llm.toxicity import drop_toxic, fit_toxicity_model
from ridgebeam.sources.folders import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a neural network on the quality labels and keep the documents it classifies as high quality."""
    labels = read_training_labels(spark, sf_dir, "quality", QUALITY_HOLDOUT)
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the toxicity labels and drop the documents in which it detects toxic passages."""
    labels = read_training_labels(spark, sf_dir, "toxic", TOXICITY_HOLDOUT)
    return drop_toxic(docs, fit_toxicity_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark, using a threshold of 5% of their words."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, using lossless byte-level BPE."""
    return with_token_ids(
        docs, ByteBpe.from_rank_file(resolve_tokenizer_path(RANK_FILE))
    ).drop("text")


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input directory's ``documents``, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
