"""Licence detection by sentence matching (based on German, Manabe and Inoue 2010), in a single projection.

Each text is split into sentences, and the legal ones are normalised and mapped to the ids of
known licence sentences. Rules are then matched in order against the resulting id sequence.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from ridgebeam.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    GRANT_PATTERN,
    NAMED_LICENSES,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_NORMALISATIONS,
    LicenseRule,
    get_grant_sentence_id,
)

UNKNOWN = "unknown"

# Matches a sentence end (except in "v. 2.0") or a line without letters or digits, such as a comment paragraph break.
_SENTENCE_BREAK = r"[.!?](?<!\bv\.)(?=\s)|\n[^\n\p{L}\p{N}]*+(?=\n)"
# A common notice header. Directly before a licence, "all rights reserved" does not override the licence grant.
_COPYRIGHT_PREFIX = r"(?: (?:copyright|rights-reserved)(?= )){0,20}"


def with_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licences in the full ``text`` of each row, adding or replacing these columns:

    - ``license_sentences``: the ids of its legal sentences in order, with "unknown" for unrecognised ones;
    - ``licenses``: the distinct licences matched by the rules, in order of appearance;
    - ``license_category``: the most restrictive of their categories. If no licence matches, "unknown" when
      there are legal sentences and "none" otherwise, including for null or empty text.

    Earlier rules take precedence. Duplicate rows are preserved, and empty input yields empty output.
    """
    ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    strictest_category = get(
        lit(list(CATEGORIES)),
        array_max(transform("licenses", lambda name: rank_map[name])),
    )
    fallback_category = when(size("license_sentences") > 0, UNKNOWN).otherwise("none")
    return (
        docs.withColumn("license_sentences", extract_sentence_ids("text"))
        .withColumn("licenses", match_rules(col("license_sentences"), rules))
        .withColumn("license_category", coalesce(strictest_category, fallback_category))
    )


def extract_sentence_ids(text: Column | str) -> Column:
    """Return the ids of the legal sentences in a text. A sentence with several clauses yields one id per clause."""
    candidates = F.filter(array(lower(text)), _has_license_keyword)
    sentences = F.filter(
        flatten(transform(candidates, lambda x: split(x, _SENTENCE_BREAK))),
        _has_license_keyword,
    )
    return flatten(transform(transform(sentences, _normalise), _classify_sentence))


def match_rules(sentence_ids: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """Return the licences found in a sequence of sentence ids. Each rule replaces its matches with its licence."""
    sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    rewrites = lit(
        [
            [
                rf"{_COPYRIGHT_PREFIX} \Q{' '.join(rule.sentences)}\E(?= )",
                f" ={rule.license}",
            ]
            for rule in rules
        ]
    )
    rewritten = aggregate(
        rewrites,
        sequence,
        lambda acc, rewrite: regexp_replace(acc, rewrite[0], rewrite[1]),
    )
    licenses = array_distinct(regexp_extract_all(rewritten, lit(r"=(\S+)")))
    return when(size(sentence_ids) > 0, licenses).otherwise(array())


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _normalise(sentence: Column) -> Column:
    symbol_rewrites = (
        ("©", " copyright "),
        (r"(?<=\d)\+", " or later "),
        (r"[^a-z0-9]+", " "),
    )
    padded = concat(lit(" "), sentence, lit(" "))
    return reduce(
        lambda text, rewrite: regexp_replace(text, *rewrite),
        symbol_rewrites + SPELLING_NORMALISATIONS,
        padded,
    )


def _classify_sentence(sentence: Column) -> Column:
    def locate_patterns(patterns: dict[str, str]) -> Column:
        starts = (
            regexp_instr(sentence, lit(f" (?:{pattern}) "))
            for pattern in patterns.values()
        )
        return arrays_zip(array(*starts).alias("at"), lit(list(patterns)).alias("id"))

    is_grant = sentence.rlike(GRANT_PATTERN) & ~sentence.rlike(NEGATION_PATTERN)
    name_matches = when(
        is_grant,
        locate_patterns(
            {
                get_grant_sentence_id(name): pattern
                for name, (_, pattern) in NAMED_LICENSES.items()
            }
        ),
    ).otherwise(array())
    matched_ids = sort_array(
        F.filter(
            concat(name_matches, locate_patterns(SENTENCE_PATTERNS)),
            lambda match: match["at"] > 0,
        )
    )["id"]
    fallback_ids = when(
        sentence.rlike(" (?:licens|copyright)"), lit([UNKNOWN])
    ).otherwise(array())
    return transform(
        array(matched_ids), lambda ids: when(size(ids) > 0, ids).otherwise(fallback_ids)
    )[0]
