"""Detect and remove training documents that overlap a benchmark, using phrase search over a positional index."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    when,
)

from ridgebeam.llm.keys import row_key, drop_rows_by_key
from ridgebeam.llm.phrase_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
    extract_terms,
)
from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for detecting benchmark overlap."""

    # Sliding window (n-gram) size in words. A shorter benchmark item forms a single window.
    window_words: int = 13
    # A document is contaminated if matching windows cover at least this percentage of its words.
    percent: int = 5
    # Matches with words up to this many positions off are reported as near matches, not as contamination.
    slop: int = 1


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    index: DataFrame | None = None,
) -> DataFrame:
    """Measure the overlap of each document (``doc_id``, ``text``) with the ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by exact window matches), ``item_ids``
    (sorted ids of the exactly matched items), ``near_item_ids`` (items with only near matches)
    and ``contaminated``. Pass a prebuilt ``index`` of ``docs`` to reuse it across benchmarks.

    Null text in either input has no words. Items with a null id can match but are not listed; duplicate
    items count once. Each row is evaluated independently, even if its id is null or duplicated. Texts
    are indexed without truncation, and other columns are not read. Empty ``docs`` yields an empty report;
    an empty benchmark flags no documents.
    """
    index = build_index(docs) if index is None else index
    windows, phrase_items = _windows(benchmark, settings.window_words)
    matches = materialize(find_phrases(index, windows, settings.slop))

    positions = explode(sequence("start", col("start") + col("length") - 1)).alias(
        "position"
    )
    covered_positions = matches.where("distance = 0").select("doc_no", positions)
    hit_counts = covered_positions.groupBy("doc_no").agg(
        count_distinct("position").alias("n_hit")
    )
    item_matches = join_lookup(
        matches.select("doc_no", "phrase_id", "distance").distinct(),
        phrase_items,
        "phrase_id",
    )
    items_by_doc = item_matches.groupBy("doc_no").agg(
        sort_array(collect_set(when(col("distance") == 0, col("item_id")))).alias(
            "exact"
        ),
        sort_array(collect_set("item_id")).alias("exact_or_near"),
    )

    report = (
        get_indexed_documents(index)
        .join(hit_counts, "doc_no", "left")
        .join(items_by_doc, "doc_no", "left")
    )
    n_words = col("n_words")
    n_hit = coalesce("n_hit", lit(0))
    return report.select(
        "doc_id",
        n_words,
        n_hit.alias("n_hit"),
        coalesce("exact", array()).alias("item_ids"),
        coalesce(array_except("exact_or_near", "exact"), array()).alias(
            "near_item_ids"
        ),
        ((n_hit > 0) & (100 * n_hit >= settings.percent * n_words)).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Each row is evaluated on its own text, regardless of its id."""
    report = build_contamination_report(
        docs.select(row_key().alias("doc_id"), "text"),
        benchmark,
        replace(settings, slop=0),
    )
    return drop_rows_by_key(
        docs, materialize(report.where("contaminated").select("doc_id").distinct())
    )


def _windows(benchmark: DataFrame, window_words: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct windows as phrases, and a mapping from ``phrase_id`` to each ``item_id`` containing it."""
    items = benchmark.select(
        "item_id", extract_terms("text").alias("item_terms")
    ).where(size("item_terms") > 0)
    starts = sequence(lit(1), greatest(size("item_terms") - window_words + 1, lit(1)))
    exploded = items.select("*", explode(starts).alias("start"))
    item_windows = exploded.select(
        "item_id", F.slice("item_terms", col("start"), window_words).alias("terms")
    ).distinct()
    phrases = materialize(
        item_windows.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    return phrases, join_lookup(item_windows, phrases, "terms").select(
        "phrase_id", "item_id"
    )
