"""Helpers for building small test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridgebeam.sources.tables import create_small_table

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

# Synthetic edge cases for tokenizers and text splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "It's what they've said, isn't it?  I'LL see 1234567 3.14",
    "  leading,   inner\t\tand trailing white space \r\n ",
    "no\xa0break \u2003 em \u3000ideographic\u2028line\x85next \x1c\x1d! separators",
    "naïve ÉCOLE Straße İstanbul 漢字かな 한글 😀👩\u200d👩\u200d👧 ▁<unk> <s>",
    "null \x00 byte \ufeff \ufffd \U0010ffff",
    "before <|endoftext|>after  <|endoftext|> <|endoftext|",
    "x" * 5000,
    " " * 3000 + "y",
]

_SYLLABLES = "ba re mi to lu na ke so di va po ne".split()


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic sentences in which short words are common and long ones rare."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 2, 3, 4))))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(("", "", "", "", "", "", ",", ".")) for word in words
    )


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_table(spark, "documents", list(enumerate(texts)))


def make_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return create_small_table(spark, rows, SCHEMAS[name]).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that an operator should ignore, to test for collisions with its internal column names."""
    return df.withColumns({name: lit("extra") for name in names})


def write_corpus(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()
