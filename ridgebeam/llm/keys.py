"""Row keys for a corpus, and a Bloom prefilter that reduces the data shuffled by a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    concat_ws,
    isnull,
    lit,
    md5,
    pmod,
    shiftright,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

FILTER_WORDS_SETTING = "spark.ridgebeam.filterWords"

_FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 4


def row_key() -> Column:
    """Return a 128-bit hash of ``doc_id`` and ``text`` that distinguishes rows even with null or duplicate ids."""
    return unhex(md5(concat_ws(":", isnull("doc_id"), "doc_id", xxhash64("text"))))


def prefilter(df: DataFrame, keys: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys``, plus some false positives, without shuffling ``df``.

    The key columns must have the same types on both sides. Keys are hashed into a blocked Bloom filter of
    up to about half a million 64-bit words, configurable via ``FILTER_WORDS_SETTING``. This bounds the
    broadcast size regardless of key count. Above roughly twenty keys per word most rows pass the filter,
    so it must be followed by an exact join.
    """
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, None) or _FILTER_WORDS
    )
    key_hash = xxhash64(*key_cols)
    word_idx = pmod(shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_idx = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit_idx))
    bloom = keys.groupBy(word_idx.alias("_filter_word")).agg(
        bit_or(mask).alias("_filter_bits")
    )
    might_contain = (word_idx == bloom["_filter_word"]) & (
        mask.bitwiseAND(bitwise_not(bloom["_filter_bits"])) == 0
    )
    return df.join(broadcast(bloom), might_contain, "left_semi")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`row_key` is in the single-column DataFrame ``keys``."""
    keys = keys.toDF("_unwanted_key")
    return docs.join(keys, row_key().eqNullSafe(keys["_unwanted_key"]), "left_anti")
