"""Organize data extracted from stored pages into numbered shards for downstream analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from ridgebeam.config import DEFAULT_CRAWL, CrawlSettings
from ridgebeam.contractors.profiles import FETCH_ORDER
from ridgebeam.crawl import worklists
from ridgebeam.operators.joins import semi_join, join_lookup
from ridgebeam.operators.ranking import with_rank
from ridgebeam.sources.schemas import PROFILES, Table


def get_next_shard_number(existing_df: DataFrame) -> int:
    """Return the highest shard number in ``existing_df`` plus one, or 0 if there are no shards."""
    return existing_df.agg(coalesce(F.max("shard") + 1, lit(0))).first()[0]


def build_profile_shards(
    records_df: DataFrame, first_shard: int, crawl: CrawlSettings = DEFAULT_CRAWL
) -> DataFrame:
    """Convert stored profile records to the ``profiles`` schema, with one batch per shard in fetch order."""
    row_index = col("rank") - 1
    shard_cols = {
        "shard": floor(row_index / crawl.batch_size) + first_shard,
        "row_no": row_index % crawl.batch_size,
    }
    return (
        with_rank(records_df, FETCH_ORDER).withColumns(shard_cols).to(PROFILES.schema)
    )


def find_new_rows(
    extracted_df: DataFrame, existing_df: DataFrame, table: Table
) -> DataFrame:
    """Return extracted rows missing from the table's existing shards. Duplicates follow EXCEPT ALL semantics."""
    columns = [field.name for field in table.fields]
    return extracted_df.select(columns).exceptAll(
        semi_join(existing_df, extracted_df, "permit_id").select(columns)
    )


def assign_shards(
    permit_ids_df: DataFrame, first_shard: int, crawl: CrawlSettings = DEFAULT_CRAWL
) -> DataFrame:
    """Assign a ``shard`` to each distinct ``permit_id``, with one batch of permits per shard."""
    batched_df = worklists.assign_batches(permit_ids_df.distinct(), crawl)
    return batched_df.select("permit_id", (col("batch") + first_shard).alias("shard"))


def build_shard_rows(
    new_rows_df: DataFrame, shard_lookup_df: DataFrame, table: Table
) -> DataFrame:
    """Convert new rows to the table's schema, numbering them within each shard in column value order."""
    ranked_df = with_rank(
        join_lookup(new_rows_df, shard_lookup_df, "permit_id"),
        new_rows_df.columns,
        groups=["shard"],
    )
    return ranked_df.withColumn("row_no", col("rank") - 1).to(table.schema)
