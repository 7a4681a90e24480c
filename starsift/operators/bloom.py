"""A Bloom filter that drops most unmatched rows before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from starsift.workspace import get_cached_row_count, ensure_materialized

# Maximum size of the broadcast filter in 64-bit words. Works well for up to about 30 million keys.
MAX_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 3


def _split(
    df: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass a Bloom filter built from ``keys`` and the rows that do not."""
    keys = ensure_materialized(keys)
    n_keys = get_cached_row_count(keys)
    if n_keys > 32 * MAX_WORDS:
        return df, df.limit(0)
    hash_sql = f"xxhash64({', '.join(columns)})"
    word_index_sql = f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {min(n_keys // _KEYS_PER_WORD + 1, MAX_WORDS)}"
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    bloom_filter = broadcast(
        keys.groupBy(expr(f"{word_index_sql} AS _word")).agg(
            expr(f"bit_or({bitmask_sql}) AS _bits")
        )
    )
    might_contain = expr(f"{word_index_sql} = _word AND (({bitmask_sql}) & ~_bits) = 0")
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Keep the rows whose ``columns`` match ``keys``, with a false positive rate of about 1%, without shuffling ``df``.

    Each column must have the same type in both tables. The false positive rate rises as the keys outgrow the
    maximum filter size, and once the filter would be nearly saturated, all rows pass.
    """
    return _split(df, keys, columns)[0]


def without(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Run an exact anti join on ``columns``, reading ``df`` twice but shuffling only rows that pass the Bloom filter."""
    possible_matches, unmatched = _split(df, keys := ensure_materialized(keys), columns)
    return unmatched.unionByName(
        possible_matches.join(keys, list(columns), "left_anti")
    )


def split_possible_duplicates(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``columns`` and rows that are guaranteed to be unique.

    Only a hash of each row is shuffled, at the cost of reading ``df`` three times.
    """
    hashed = df.withColumn("_hash", xxhash64(*columns))
    possible_duplicates, unique_rows = _split(
        hashed,
        hashed.groupBy("_hash").count().where("count > 1").drop("count"),
        ["_hash"],
    )
    return possible_duplicates.drop("_hash"), unique_rows.drop("_hash")
