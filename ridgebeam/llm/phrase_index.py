"""A positional inverted index and phrase search, implemented using only DataFrame operations.

The index is partitioned by document, like the shards of a search engine, so building it needs no
shuffle and even a very frequent term's posting list is never collected into a single partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_first,
    coalesce,
    col,
    every,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from ridgebeam.llm.keys import prefilter
from ridgebeam.operators.joins import join_lookup
from ridgebeam.sources.folders import materialize

# Java regex uses a lookup table for individual characters in a class, which is much faster than range checks.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MATCH_COLUMNS = ("doc_no", "phrase_id", "start", "length")


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and any non-ASCII characters, lowercasing A-Z."""
    return transform(_extract_words(text), _normalise_term)


def build_index(docs: DataFrame) -> DataFrame:
    """Build and materialize the index of ``docs``: ``term``, ``doc_no`` and zero-based ``position`` per word.

    Each row gets a unique ``doc_no``, so ids may be null or duplicated. Its first posting carries the
    ``document`` metadata. A text with no words, including a null one, gets a null-term posting to carry it.
    """
    numbered_docs = docs.select(
        monotonically_increasing_id().alias("doc_no"),
        "doc_id",
        _extract_words("text").alias("words"),
    )
    metadata = struct(
        "doc_id", coalesce(array_size("words"), lit(0)).cast("long").alias("n_words")
    )
    docs_with_metadata = numbered_docs.select(
        "doc_no", metadata.alias("document"), "words"
    )
    words = docs_with_metadata.select(
        "doc_no", "document", posexplode_outer("words").alias("position", "word")
    )
    first_posting_metadata = when(
        coalesce("position", lit(0)) == 0, col("document")
    ).alias("document")
    return materialize(
        words.select(
            _normalise_term(col("word")).alias("term"),
            "doc_no",
            "position",
            first_posting_metadata,
        )
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_no``, ``doc_id`` and ``n_words`` for every indexed document."""
    return index.where("document.n_words IS NOT NULL").select("doc_no", "document.*")


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases`` (a unique ``phrase_id`` and its ``terms``) in a materialized index.

    Candidate ``start`` positions are the positions of a phrase's rarest term minus its offset in the
    phrase. Candidates are intersected with the postings of the second rarest term, then with those of
    all other terms, which minimizes work on the long posting lists of frequent terms.

    Each term may be up to ``slop`` words from its expected position relative to the rarest term. Returns
    ``doc_no``, ``phrase_id``, ``start``, ``length`` and ``distance``, the maximum displacement of any term
    (0 for an exact match). Use :func:`get_indexed_documents` to map ``doc_no`` to ``doc_id``. An empty
    phrase matches nothing. Ties in term frequency go to the earliest term.
    """
    phrase_terms = _rank_phrase_terms(index, phrases)
    anchor_terms = phrase_terms.where("rarity = 1")
    start = (col("position") - col("offset")).alias("start")
    anchor_postings = join_lookup(
        prefilter(index, anchor_terms, "term"), anchor_terms, "term"
    )
    candidates = anchor_postings.select(
        "doc_no", "phrase_id", start, "length", lit(0).alias("distance")
    ).distinct()

    candidates = materialize(
        _intersect_postings(
            materialize(candidates), index, phrase_terms.where("rarity = 2"), slop
        )
    )
    # Few documents remain, so a document-level filter stays effective at scales that saturate finer-grained ones.
    return _intersect_postings(
        candidates,
        prefilter(index, candidates, "doc_no"),
        phrase_terms.where("rarity > 2"),
        slop,
    )


def _extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _normalise_term(word: Column) -> Column:
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, _CAPITALS, _CAPITALS.lower())
    )


def _rank_phrase_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each term with its ``offset`` and ``rarity`` rank within its phrase (1 for the fewest postings)."""
    phrase_terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    term_counts = prefilter(index, phrase_terms, "term").groupBy("term").count()
    rarity_window = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = join_lookup(phrase_terms, term_counts, "term", "left").withColumn(
        "rarity", row_number().over(rarity_window)
    )
    return materialize(ranked.drop("count"))


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, phrase_terms: DataFrame, slop: int
) -> DataFrame:
    """Keep the ``candidates`` that have a posting within ``slop`` for each of their ``phrase_terms``, if any."""
    required_terms = join_lookup(
        candidates,
        phrase_terms.select("phrase_id", "offset", "term"),
        "phrase_id",
        "left",
    )
    probes = required_terms.withColumn(
        "shift", explode(sequence(lit(-slop), lit(slop)))
    )
    probes = probes.withColumn("position", col("start") + col("offset") + col("shift"))
    postings = prefilter(
        prefilter(index, phrase_terms, "term"), required_terms, "doc_no", "term"
    ).withColumn("found", lit(True))

    probe_results = probes.join(postings, ["doc_no", "position", "term"], "left")
    min_displacement = F.min(when(col("found") | isnull("term"), F.abs("shift"))).alias(
        "out_of_place"
    )
    term_displacements = probe_results.groupBy(
        *_MATCH_COLUMNS, "distance", "offset"
    ).agg(min_displacement)
    match_results = term_displacements.groupBy(*_MATCH_COLUMNS).agg(
        F.max(greatest("distance", "out_of_place")).alias("distance"),
        every(isnotnull("out_of_place")).alias("complete"),
    )
    return match_results.where("complete").drop("complete")
