"""MinHash signatures (Broder, 1997) and banded locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    expr,
    inline,
    try_divide,
)

from starsift.operators.ranking import with_row_numbers
from starsift.operators.sets import tiles
from starsift.operators.sets.overlap import OverlapThreshold, overlapping_pairs
from starsift.operators.skew import skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    ensure_materialized,
    project,
)

# Hashes are computed in groups. The hash range is split into a prime number of strata, and within a group each member
# steps through distinct strata, which guarantees it at least one low value. As in SuperMinHash (Ertl, 2017), this
# keeps every hash uniform while missing far fewer pairs of small sets than independent hashes would.
# A member's offset within the stratum is the same for all hashes, so it identifies the member behind each minimum.
_HASHES_PER_GROUP = 50
_N_STRATA = 53
_STRATUM_WIDTH = 2**50

# Bands per 64-bit word of a bitset, excluding the sign bit.
_BANDS_PER_WORD = 63

# Approximate maximum number of members per shard when intersecting sets.
SHARD_MEMBERS = 4_096


def _signature_groups(sets: DataFrame, n_hashes: int, seed: int) -> DataFrame:
    """Return ``(id, hash_group, n, minima)``. Minima are aggregated map-side, so large sets do not cause skew."""
    exploded = sets.selectExpr(
        "id",
        "member",
        f"explode(sequence(0, {(n_hashes - 1) // _HASHES_PER_GROUP})) AS hash_group",
    )
    hash_params = exploded.selectExpr(
        "id",
        "hash_group",
        f"pmod(xxhash64(member, {seed}), {_STRATUM_WIDTH})"
        f" + pmod(xxhash64(member, {seed}, hash_group, 'start'), {_N_STRATA}) * {_STRATUM_WIDTH} AS start",
        f"(1 + pmod(xxhash64(member, {seed}, hash_group, 'step'), {_N_STRATA - 1})) * {_STRATUM_WIDTH} AS step",
    )
    minima_sql = ", ".join(
        f"min((start + {index} * step) % {_N_STRATA * _STRATUM_WIDTH})"
        for index in range(_HASHES_PER_GROUP)
    )
    return hash_params.groupBy("id", "hash_group").agg(
        count("*").alias("n"), expr(f"array({minima_sql}) AS minima")
    )


def compute_signatures(
    sets: DataFrame, n_hashes: int = 100, seed: int = 0
) -> DataFrame:
    """Return ``(id, n, signature)``. For a given seed, a shorter signature is a prefix of a longer one."""
    ordered_minima_sql = (
        "flatten(sort_array(collect_list(struct(hash_group, minima))).minima)"
    )
    groups = _signature_groups(sets, n_hashes, seed)
    return groups.groupBy("id", "n").agg(
        expr(f"slice({ordered_minima_sql}, 1, {n_hashes}) AS signature")
    )


def _band_buckets(sets: DataFrame, bands: int, rows: int, seed: int) -> DataFrame:
    """Return ``(id, n, buckets)``, where a band's bucket is a hash of the members that produced its ``rows`` minima.

    In a small set, the same member produces the minimum in many bands. Joining on the bucket alone, rather
    than on band and bucket, matches two sets once for all of those bands.
    """
    if bands < 1 or rows < 1:
        raise ValueError("bands and rows must be at least 1")
    member_offsets_sql = ", ".join(
        f"signature[band * {rows} + {row}] % {_STRATUM_WIDTH}" for row in range(rows)
    )
    buckets_sql = f"transform(sequence(0, {bands - 1}), band -> xxhash64({member_offsets_sql})) AS buckets"
    return materialize(compute_signatures(sets, bands * rows, seed)).selectExpr(
        "id", "n", buckets_sql
    )


def band_candidates(sets: DataFrame, bands: int, rows: int, seed: int = 0) -> DataFrame:
    """Return ``(id1, id2, n_bands, first_band)`` for unverified candidate pairs that match on at least one band."""
    # The bands in which a set hashes to a given bucket are stored as a bitset, one column per 64-bit word.
    word_offsets = {
        f"from_{start}_": start for start in range(0, bands, _BANDS_PER_WORD)
    }
    bitset_aggs = (
        expr(
            f"bit_or(IF(band - band % {_BANDS_PER_WORD} = {start}, shiftleft(1L, band - {start}), 0)) AS {word}"
        )
        for word, start in word_offsets.items()
    )
    per_band = _band_buckets(sets, bands, rows, seed).selectExpr(
        "id", "posexplode_outer(buckets) AS (band, bucket)"
    )
    matches = tiles.bucket_matches(
        materialize(per_band.groupBy("id", "bucket").agg(*bitset_aggs)), "bucket"
    )
    shared_bands = matches.groupBy("id1", "id2").agg(
        *(expr(f"bit_or({word}1 & {word}2) AS {word}") for word in word_offsets)
    )
    n_bands_sql = " + ".join(f"bit_count({word})" for word in word_offsets)
    lowest_bits_sql = ", ".join(
        f"{start} + bit_count((nullif({word}, 0) & -{word}) - 1)"
        for word, start in word_offsets.items()
    )
    pairs = shared_bands.selectExpr(
        "id1",
        "id2",
        f"{n_bands_sql} AS n_bands",
        f"coalesce({lowest_bits_sql}) AS first_band",
    )
    return pairs.where("n_bands > 0")


def count_common_members(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the exact intersection size ``n_common`` to distinct ``(id1, id2, n1, n2)`` pairs.

    Each set is sharded by member hash. The shard count is a power of two (one unless the set is very
    large), so each shard of the larger set maps to exactly one shard of the smaller set.
    """

    def n_shards_sql(size_expr: str) -> str:
        return f"IF({size_expr} <= {SHARD_MEMBERS}, 1, shiftleft(1, int(ceil(log2({size_expr} / {SHARD_MEMBERS})))))"

    large_sets = sets.groupBy("id").count().where(f"count > {SHARD_MEMBERS}")
    shards = (
        skew_join(sets, large_sets, "id", "left")
        .groupBy(
            "id",
            expr(f"pmod(hash(member), {n_shards_sql('coalesce(count, 1)')}) AS shard"),
        )
        .agg(collect_list("member").alias("members"))
    )
    shard_pairs = pairs.selectExpr(
        "*", f"explode(sequence(0, {n_shards_sql('greatest(n1, n2)')} - 1)) AS shard"
    )
    for side in (1, 2):
        join_keys = [f"id{side}", f"shard{side}"]
        shard_pairs = shard_pairs.withColumn(
            f"shard{side}", expr(f"shard % {n_shards_sql(f'n{side}')}")
        )
        shard_pairs = shard_pairs.join(
            shards.toDF(*join_keys, f"members{side}"), join_keys
        )
    return shard_pairs.groupBy(*pairs.columns).agg(
        expr("sum(size(array_intersect(members1, members2))) AS n_common")
    )


def lsh_pairs(
    sets: DataFrame,
    threshold: OverlapThreshold,
    bands: int = 100,
    rows: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return ``(id1, id2, n1, n2, n_common)`` for pairs that meet ``threshold``, with no false positives.

    False negatives are possible: a pair with Jaccard similarity ``J`` is found with a probability of about
    ``1 - (1 - J ** rows) ** bands`` or higher.
    A frequent member creates a hot bucket of sets that share nothing else. Hot buckets skip the self-join and
    fall back to the exact search, so the result does not depend on the size at which a bucket counts as hot.
    """
    sets = ensure_materialized(sets)
    bucketed_sets = _band_buckets(sets, bands, rows, seed).where(
        threshold.met("n", "n", "n")
    )
    # With one row per band, a shared member either yields a shared bucket or never produced a minimum in one of the sets.
    n_unseen_sql = "n - size(buckets)" if rows == 1 else "n"
    buckets = bucketed_sets.withColumn("buckets", array_distinct("buckets")).selectExpr(
        "id", "n", f"{n_unseen_sql} AS n_unseen", "explode_outer(buckets) AS bucket"
    )
    hot_buckets = materialize(
        buckets.groupBy("bucket").count().where(f"count > {tiles.BLOCK_ROWS}")
    )

    small_buckets = (
        buckets.join(hot_buckets, "bucket", "left_anti")
        if get_cached_row_count(hot_buckets)
        else buckets
    )
    candidates = (
        tiles.bucket_matches(small_buckets, "bucket", largest=tiles.BLOCK_ROWS)
        .where(threshold.met("least(n1, n2)"))
        .groupBy("id1", "id2", "n1", "n2")
        .agg(expr("count(*) + max(n_unseen1 + n_unseen2) AS at_most"))
        .where(threshold.met("least(at_most, n1, n2)"))
    )
    verified_pairs = count_common_members(candidates.drop("at_most"), sets).where(
        threshold.met("n_common")
    )
    if not get_cached_row_count(hot_buckets):
        return verified_pairs
    hot_bucket_ids = (
        buckets.join(hot_buckets, "bucket", "left_semi").select("id").distinct()
    )
    hot_bucket_sets = skew_join(project(sets, "id", "member"), hot_bucket_ids, "id")
    exact_pairs = overlapping_pairs(hot_bucket_sets, threshold)
    for side in (1, 2):
        exact_pairs = exact_pairs.join(
            bucketed_sets.selectExpr(
                f"id AS id{side}", f"array_distinct(buckets) buckets{side}"
            ),
            f"id{side}",
        )
    return verified_pairs.union(
        exact_pairs.where("arrays_overlap(buckets1, buckets2)").select(
            verified_pairs.columns
        )
    ).distinct()


def recall_by_hash_count(
    sets: DataFrame,
    threshold: OverlapThreshold,
    hash_counts: Sequence[int],
    seed: int = 0,
) -> DataFrame:
    """Return ``(n_hashes, n_true, n_candidates, n_found, recall)`` for LSH with one row per band.

    Only the longest signature is computed: a pair is a candidate at every length that includes its first matching hash.
    Identical sets are deduplicated to one representative, whose pairs are weighted by the number of duplicates.
    """
    sets = ensure_materialized(sets)
    digest_sql = "struct(count(*) AS n, bit_xor(xxhash64(0, member)) AS low, bit_xor(xxhash64(1, member)) AS high) content"
    set_groups = (
        sets.groupBy("id")
        .agg(expr(digest_sql))
        .groupBy("content")
        .agg(F.min("id").alias("id"), count("*"))
    )
    set_groups = with_row_numbers(
        set_groups.toDF("content", "id", "size"), ["id"], "number"
    )
    # Encode each group's number and size in one label, so that the many pair rows stay narrow and need no size lookup.
    n_groups = max(get_cached_row_count(set_groups), 1)
    labels = set_groups.selectExpr("id", f"(size - 1) * {n_groups} + number AS label")
    distinct_sets = materialize(
        skew_join(sets, labels, "id").selectExpr("label AS id", "member")
    )

    true_pairs = overlapping_pairs(distinct_sets, threshold).selectExpr(
        "id1", "id2", "true AS is_true"
    )
    pairs = band_candidates(distinct_sets, max(hash_counts), 1, seed).join(
        true_pairs, ["id1", "id2"], "full"
    )
    pairs = pairs.withColumns(
        {f"size{side}": expr(f"id{side} DIV {n_groups} + 1") for side in (1, 2)}
    )
    duplicate_pairs = set_groups.selectExpr(
        threshold.met("content.n", "content.n", "content.n"),
        "0",
        "size * (size - 1) DIV 2",
    )
    pairs = pairs.selectExpr("is_true", "first_band", "size1 * size2 AS n_pairs").union(
        duplicate_pairs
    )

    def count_pairs_sql(condition: str) -> str:
        return f"coalesce(sum(n_pairs) FILTER (WHERE {condition}), 0)"

    metrics_sql = ", ".join(
        f"struct({n} AS n_hashes, {count_pairs_sql('is_true')} AS n_true, {count_pairs_sql(f'first_band < {n}')} AS n_candidates, "
        f"{count_pairs_sql(f'is_true AND first_band < {n}')} AS n_found)"
        for n in hash_counts
    )
    counts = pairs.selectExpr(f"array({metrics_sql}) AS settings").select(
        inline("settings")
    )
    return counts.withColumn("recall", try_divide("n_found", "n_true"))
