"""Input tables and tokenizer files for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgebeam.llm.examples import Holdout
from ridgebeam.sources.folders import exists, hadoop_path
from ridgebeam.sources.schemas import InputError, require_columns

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_HOLDOUT = Holdout(folds=4, fold=2)
TOXICITY_HOLDOUT = Holdout(folds=3, fold=1)

COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}

# Spark's default input split size.
_SPLIT_BYTES = 1 << 27


def read(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet`` and validate that the required ones are present."""
    path = f"{input_dir}/{table}.parquet"
    if not exists(spark, path):
        raise InputError(f"{input_dir} holds no table {table}")
    df = spark.read.parquet(path)
    require_columns(df.columns, COLUMNS[table], path)
    return df


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents. Text processing costs more than I/O, so a few small files are repartitioned across cores."""
    docs = read(spark, input_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    file_system, path = hadoop_path(spark, f"{input_dir}/documents.parquet")
    has_few_files = 2 * len(docs.inputFiles()) <= parallelism
    is_small = (
        has_few_files
        and file_system.getContentSummary(path).getLength()
        <= parallelism * _SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str, holdout: Holdout
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for labelled documents outside the holdout fold."""
    return (
        read(spark, input_dir, "labels")
        .where(~holdout.holds())
        .select("doc_id", col(label_col).alias("label"))
    )


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)
    if not os.path.isfile(path):
        raise InputError(
            f"There is no tokenizer file {path}; give its full path, or set TOKENIZER_DIR"
        )
    return path
