"""Bloom filter pre-filtering for joins, so that large rows are shuffled only if they might match.

Join keys are stored in a register-blocked Bloom filter, which keeps all bits of a key in one word (Putze et al., 2007).
It uses at most two bytes per key, so it can still be broadcast when the key set itself is far too large.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

MAX_BLOOM_FILTER_BYTES = 256 * 1024 * 1024

_PAGE_WORDS = 512
_PAGE_BYTES = 8 * _PAGE_WORDS
_BITS_PER_KEY = 3
# The false positive rate is about 1% at the target load and 50% at the maximum load.
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, max_bytes: int = MAX_BLOOM_FILTER_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that might match `keys` on its columns and rows that cannot.

    Matching is null-safe. `keys` is read more than once, so it should be materialized. At most `max_bytes` are
    broadcast; if there are too many keys for a filter of that size to be selective, all rows are possible matches.
    """
    num_keys = keys.count()
    num_pages = min(
        ceil((num_keys + 1) / (_TARGET_KEYS_PER_WORD * _PAGE_WORDS)),
        max_bytes // _PAGE_BYTES,
    )
    num_words = num_pages * _PAGE_WORDS
    if num_keys >= _MAX_KEYS_PER_WORD * num_words:
        return df, df.limit(0)

    bloom_df = _build_bloom_filter(
        keys.select(
            *(keys[name].try_cast(df.schema[name].dataType) for name in keys.columns)
        ),
        num_words,
    )
    word_index, mask = _word_index_and_mask(
        [df[name] for name in keys.columns], num_words
    )
    matched_bits = bloom_df["words"][(word_index % _PAGE_WORDS).cast("int")].bitwiseAND(
        mask
    )
    may_match = (bloom_df["page"] == _page_index(word_index)) & (matched_bits == mask)
    return df.join(broadcast(bloom_df), may_match, "left_semi"), df.join(
        broadcast(bloom_df), may_match, "left_anti"
    )


def _build_bloom_filter(keys: DataFrame, num_words: int) -> DataFrame:
    """Build the Bloom filter as one row per `page`, each with an array of `words`."""
    word_index, mask = _word_index_and_mask(
        [keys[name] for name in keys.columns], num_words
    )
    zeros_df = keys.sparkSession.range(num_words).select("id", lit(0))
    masks_df = keys.select(word_index.alias("word"), mask.alias("bits")).union(zeros_df)
    words_df = masks_df.groupBy("word").agg(bit_or("bits").alias("bits"))
    sorted_words = sort_array(collect_list(struct("word", "bits")))
    return words_df.groupBy(_page_index(col("word")).alias("page")).agg(
        sorted_words["bits"].alias("words")
    )


def _word_index_and_mask(
    key_cols: list[Column], num_words: int
) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Each bit position uses six hash bits, and the index uses the rest."""
    key_hash = xxhash64(*key_cols)
    bit_positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
    return word_index, reduce(lambda left, right: left.bitwiseOR(right), bits)


def _page_index(word_index: Column) -> Column:
    return call_function("div", word_index, lit(_PAGE_WORDS))
