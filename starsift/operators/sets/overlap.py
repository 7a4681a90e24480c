"""Exact set similarity join: find the pairs of sets that meet an overlap threshold.

A self-join on every member is quadratic in the frequency of the most common one. However, two sets that must
share ``t`` members also share one outside the ``t - 1`` most frequent members of each (prefix filtering;
Chaudhuri, Ganti and Kaushik, 2006). Those frequent members form a set's suffix (the ``held`` columns) and the rest
its prefix. Candidates come from joining the prefixes; suffixes are checked only for candidates that can still qualify.

Candidates far outnumber the input rows, so they are kept narrow and pruned early: sets and members are encoded as
integers, and a 64-bit bitmap per set rules out most suffix members without a lookup in the other set.
The remaining members are compared in the two joins that decode the set ids, of which only the second shuffles the pairs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.numbering import IdEncoding
from starsift.operators.sets.tiles import BLOCK_ROWS, bucket_matches
from starsift.operators.skew import HotKeys, partitions_for_rows, skew_join
from starsift.workspace import (
    get_cached_row_count,
    materialize,
    materialize_with_metrics,
    ensure_materialized,
    project,
)

# A member of at most this many sets is cheaper to join on than to look up, so it always stays in the prefix.
RARE_MEMBER_SETS = 32
# Maximum suffix size, which bounds the lookups per pair. All other members stay in the prefix.
MAX_HELD_MEMBERS = 1_000
# A set with at most this many non-rare members stores them as an array in one row, which avoids the lookup join.
LISTED_MEMBERS = 64
# Approximate maximum number of matches aggregated per task.
TASK_MATCHES = 1_000_000
# Approximate bounds on the rows per bucket of the materialized sets.
MIN_BUCKET_ROWS = 10_000
MAX_BUCKET_ROWS = 1_000_000
# Relative tolerance subtracted from floating-point bounds, so that rounding never drops a qualifying pair.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum overlap, Jaccard similarity and set size for a pair to qualify. All bounds are inclusive."""

    min_common: int = 1
    min_jaccard: float = 0.0
    min_size: int = 1

    def __post_init__(self) -> None:
        if self.min_common < 1 or not 0 <= self.min_jaccard <= 1:
            raise ValueError(
                "min_common must be at least 1, and min_jaccard from 0 to 1"
            )

    def met(self, n_common: str, n1: str = "n1", n2: str = "n2") -> str:
        """Return a SQL predicate for whether sets of sizes ``n1`` and ``n2`` qualify with ``n_common`` shared members."""
        condition = f"{n_common} >= {self.min_common}"
        if self.min_size > 1:
            condition += f" AND least({n1}, {n2}) >= {self.min_size}"
        if self.min_jaccard > 0:
            condition += (
                f" AND {n_common} / ({n1} + {n2} - {n_common}) >= {self.min_jaccard}D"
            )
        return f"({condition})"

    def least_common(self) -> str:
        """Return SQL for a lower bound on the overlap that sets of sizes ``n1`` and ``n2`` need to qualify."""
        overlap_ratio = self.min_jaccard / (1 + self.min_jaccard) * (1 - _ROUNDING)
        return f"greatest({self.min_common}, ceil((n1 + n2) * {overlap_ratio}D))"


def to_memberships(df: DataFrame, key: str, member: str) -> DataFrame:
    """Select the ``key`` and ``member`` columns as distinct, non-null ``(id, member)`` rows."""
    non_null_rows = df.where(f"{key} IS NOT NULL AND {member} IS NOT NULL")
    return non_null_rows.selectExpr(f"{key} AS id", f"{member} AS member").distinct()


def _with_popularity(sets: DataFrame) -> DataFrame:
    """Encode each ``member`` as an integer and add its ``popularity``: the number of sets that contain it."""
    members = sets.groupBy("member").agg(F.expr("count(*) AS popularity"))
    # Sort first so that the generated ids are deterministic across task retries.
    members = members.sortWithinPartitions("member").withColumn(
        "number", monotonically_increasing_id()
    )
    return (
        skew_join(sets, members, "member")
        .drop("member")
        .withColumnRenamed("number", "member")
    )


def _compute_popularity_cutoffs(
    memberships: DataFrame, threshold: OverlapThreshold
) -> DataFrame:
    """Return ``(id, n, cutoff, n_held)``: a set's suffix is its ``n_held`` members with popularity above ``cutoff``.

    ``held_bits`` is a bitmap of the suffix members, and ``popular_bits`` a bitmap of all the set's non-rare members.
    The window runs over a set's distinct popularity values, of which there are at most
    ``sqrt(2 * rows)`` regardless of the set's size.
    """
    levels = memberships.groupBy(
        "id", F.expr(f"greatest(popularity, {RARE_MEMBER_SETS}) AS level")
    )
    levels = levels.agg(
        F.expr("count(*) AS count"),
        F.expr("bit_or(shiftleft(1L, hash(member) & 63)) AS bits"),
    )
    running_window = Window.partitionBy("id").orderBy(desc("level"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    levels = levels.withColumns(
        {
            "n": F.sum("count").over(full_window),
            "n_top": F.sum("count").over(running_window),
        }
    )
    suffix_meets_threshold = threshold.met(
        "n_top", "n", f"greatest(n_top, {threshold.min_size})"
    )
    in_suffix = f"level > {RARE_MEMBER_SETS} AND n_top <= {MAX_HELD_MEMBERS} AND NOT {suffix_meets_threshold}"
    return (
        levels.where(threshold.met("n", "n", "n"))
        .withColumn("held", F.expr(in_suffix))
        .groupBy("id", "n")
        .agg(
            F.expr("max(IF(held, 0, level)) AS cutoff"),
            F.expr("sum(IF(held, count, 0)) AS n_held"),
            F.expr("bit_or(IF(held, bits, 0)) AS held_bits"),
            F.expr(f"bit_or(IF(level > {RARE_MEMBER_SETS}, bits, 0)) AS popular_bits"),
            F.expr(
                f"sum(IF(level > {RARE_MEMBER_SETS}, count, 0)) <= {LISTED_MEMBERS} AS is_listed"
            ),
        )
    )


def _summarize_sets(encoded_sets: DataFrame, numbers: IdEncoding) -> DataFrame:
    """Return ``(number, id, n, held, popular)`` per set. The last two are structs of ``member`` and ``value`` arrays."""
    popular_rows = encoded_sets.where(f"is_listed AND popularity > {RARE_MEMBER_SETS}")
    popular_rows = popular_rows.selectExpr(
        "id AS number", "member", "value", "popularity > cutoff AS is_held"
    ).repartition("number")
    member_lists = popular_rows.groupBy("number").agg(
        F.expr("collect_list(IF(is_held, struct(member, value), NULL)) AS held"),
        F.expr("collect_list(struct(member, value)) AS popular"),
    )
    struct_exprs = (
        f"struct({name}.member AS member, {name}.value AS value) AS {name}"
        for name in ("held", "popular")
    )
    return materialize(
        numbers.table.join(member_lists, "number", "left").selectExpr(
            "number", "id", "n", *struct_exprs
        )
    )


def _join_on_prefix_members(
    encoded_sets: DataFrame,
    largest: int,
    threshold: OverlapThreshold,
    focus: str | None,
) -> DataFrame:
    """Return one row per ``(smaller, larger)`` pair of sets and member that is in both of their prefixes.

    Any other shared members are in the suffix of the set with the lower cutoff, and there are at most ``n_held`` of them.
    Matches dominate the shuffle, so the per-pair fields are packed into one integer, ``code``. The high bits hold the
    number of matches required; the low four bits flag which set is first and where to find the remaining members.
    """

    def max_suffix_overlap_sql(suffix_side: int, other_side: int) -> str:
        return f"n_held{suffix_side} - bit_count(held_bits{suffix_side} & ~popular_bits{other_side})"

    prefix_rows = encoded_sets.where("popularity BETWEEN 2 AND cutoff").drop(
        "popularity"
    )
    matches = (
        bucket_matches(prefix_rows, "member", largest, focus)
        .where(threshold.met("least(n1, n2)"))
        .selectExpr(
            "*", "cutoff1 <= cutoff2 AS first_holds", "n1 <= n2 AS smaller_first"
        )
        .selectExpr(
            "*",
            f"IF(first_holds, {max_suffix_overlap_sql(1, 2)}, {max_suffix_overlap_sql(2, 1)}) AS n_held",
        )
    )
    min_matches_sql = f"greatest({threshold.least_common()} - n_held, 1)"
    suffix_flags_sql = (
        "IF(smaller_first = first_holds, 2, 4) + IF(is_listed1 AND is_listed2, 0, 8)"
    )
    return matches.selectExpr(
        "IF(smaller_first, id1, id2) AS smaller",
        "IF(smaller_first, id2, id1) AS larger",
        f"16 * {min_matches_sql} + IF(n_held > 0, {suffix_flags_sql}, 0) + int(smaller_first) AS code",
        "value1",
        "value2",
    )


def _aggregate_matches(matches: DataFrame, sum_exprs: Mapping[str, str]) -> DataFrame:
    """Sum ``sum_exprs`` over each pair's ``matches`` and keep the pairs that can still qualify.

    ``smaller_holds`` indicates which set's suffix may contain further shared members, and is null if there can be none.
    """
    flag_exprs = (
        "(code & 1) > 0 AS smaller_first",
        "IF((code & 6) > 0, (code & 2) > 0, NULL) AS smaller_holds",
        "(code & 8) > 0 AS needs_lookup",
    )
    return (
        matches.groupBy("smaller", "larger", "code")
        .agg(
            *(
                F.expr(f"sum({expr}) AS joined_{name}")
                for name, expr in sum_exprs.items()
            )
        )
        .where("joined_n_common >= code DIV 16")
        .selectExpr("* EXCEPT (code)", *flag_exprs)
    )


def _join_set_summary(
    pairs: DataFrame, summaries: DataFrame, side: str, hot_sets: HotKeys | None = None
) -> DataFrame:
    """Add the ``id`` and ``n`` of the smaller or the larger set, and the ``list`` of its members left to compare."""
    summaries = summaries.withColumnRenamed("number", side)
    joined = (
        hot_sets.join(pairs, summaries, side)
        if hot_sets
        else pairs.join(summaries, side)
    )
    is_suffix_side = f"(smaller_holds = {side == 'smaller'})"
    members_sql = f"CASE WHEN needs_lookup THEN NULL WHEN {is_suffix_side} THEN held WHEN NOT {is_suffix_side} THEN popular END"
    return joined.selectExpr(
        *pairs.columns,
        f"id AS {side}_id",
        f"n AS {side}_n",
        f"{members_sql} AS {side}_list",
    )


def _null_safe_add_sql(first: str, second: str) -> str:
    """Return SQL that adds two values while ignoring nulls, like the ``sum`` aggregate."""
    return f"coalesce({first} + {second}, {first}, {second})"


def _add_suffix_overlap(
    candidates: DataFrame,
    encoded_sets: DataFrame,
    hot_sets: HotKeys,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Complete the totals by joining one set's suffix members to the other set, which can be of any size."""
    suffix_rows = encoded_sets.where("popularity > cutoff").selectExpr(
        "id AS holder", "member", "value AS holder_value"
    )
    popular_rows = encoded_sets.where(f"popularity > {RARE_MEMBER_SETS}")
    oriented_pairs = candidates.selectExpr(
        "*",
        "IF(smaller_holds, smaller, larger) AS holder",
        "IF(smaller_holds, larger, smaller) AS other",
    )
    lookups = oriented_pairs.selectExpr(
        "holder", "other", "smaller_holds = smaller_first AS first_holds"
    )
    suffix_totals = (
        hot_sets.join(lookups, suffix_rows, "holder")
        .join(
            popular_rows.selectExpr("id AS other", "member", "value AS other_value"),
            ["other", "member"],
        )
        .selectExpr(
            "*",
            "IF(first_holds, holder_value, other_value) AS value1",
            "IF(first_holds, other_value, holder_value) AS value2",
        )
        .groupBy("holder", "other")
        .agg(
            *(F.expr(f"sum({expr}) AS held_{name}") for name, expr in sum_exprs.items())
        )
    )
    total_cols = {
        f"joined_{name}": F.expr(_null_safe_add_sql(f"joined_{name}", f"held_{name}"))
        for name in sum_exprs
    }
    return (
        oriented_pairs.join(suffix_totals, ["holder", "other"], "left")
        .withColumns(total_cols)
        .select(candidates.columns)
    )


def _add_list_overlap(
    pairs: DataFrame, threshold: OverlapThreshold, sums: Mapping[str, str]
) -> DataFrame:
    """Add the overlap of the two member lists and return ``(id1, id2, n1, n2, n_common, *sums)`` for qualifying pairs."""
    side_exprs = (
        f"IF(smaller_first = {side == 1}, smaller_{name}, larger_{name}) AS {name}{side}"
        for name in ("id", "n", "list")
        for side in (1, 2)
    )
    value_exprs = (
        f"transform(shared, m -> list{side}.value[int(array_position(list{side}.member, m)) - 1]) AS values{side}"
        for side in (1, 2)
    )

    def total_sql(name: str) -> str:
        terms_sql = f"zip_with(values1, values2, (value1, value2) -> {sums[name]})"
        initial_col = f"joined_{name}"
        merge_sql = f"(so_far, term) -> cast({_null_safe_add_sql('so_far', 'term')} AS {dict(pairs.dtypes)[initial_col]})"
        return f"coalesce(aggregate({terms_sql}, {initial_col}, {merge_sql}), {initial_col}) AS {name}"

    pair_cols = "id1", "id2", "n1", "n2", "n_common"
    qualified = (
        pairs.selectExpr("*", *side_exprs)
        .selectExpr("*", "array_intersect(list1.member, list2.member) AS shared")
        .selectExpr(
            "*", "joined_n_common + coalesce(array_size(shared), 0) AS n_common"
        )
        .where(threshold.met("n_common"))
        .selectExpr("*", *value_exprs)
        .selectExpr(*pair_cols, *map(total_sql, sums))
    )
    # Pass the sums through a generator to block predicate pushdown, so that downstream filters do not recompute them.
    return (
        qualified.select(*pair_cols, inline(array(struct(*sums))))
        if sums
        else qualified
    )


def overlapping_pairs(
    sets: DataFrame,
    threshold: OverlapThreshold,
    sums: Mapping[str, str] | None = None,
    focus: str | DataFrame | None = None,
) -> DataFrame:
    """Return ``(id1, id2, n1, n2, n_common, *sums)`` for every pair that meets ``threshold``, with ``id1 < id2``.

    ``sums`` maps output column names to SQL expressions that are summed over the shared members. The expressions
    can reference the ``value`` column of ``sets`` as ``value1`` and ``value2``.

    ``focus`` is the name of a boolean column that is constant per set, or a DataFrame of distinct ``id`` values. If given,
    only pairs that include a focused set are returned, and ``id1`` is a focused set rather than the lower id.
    """
    sets = ensure_materialized(sets)
    hot_sets = HotKeys(sets, "id")
    n_rows = get_cached_row_count(sets)
    n_buckets = min(
        partitions_for_rows(sets, n_rows, MAX_BUCKET_ROWS),
        n_rows // MIN_BUCKET_ROWS + 1,
    )
    memberships = hot_sets.bucketed(_with_popularity(sets), "id", n_buckets)
    cutoffs = _compute_popularity_cutoffs(memberships, threshold)
    if isinstance(focus, DataFrame):
        focus_flags = focus.selectExpr("id", "true AS is_focused")
        focus = "is_focused"
        cutoffs = cutoffs.join(focus_flags, "id", "left").fillna({focus: False})
    numbers = IdEncoding(cutoffs, n_rows)
    encoded_sets, max_bucket_size, n_matches = materialize_with_metrics(
        hot_sets.join_bucketed(memberships, numbers.table, "id")
        .drop("id")
        .withColumnRenamed("number", "id"),
        "max(IF(popularity <= cutoff, popularity, 0))",
        f"sum(IF(popularity <= cutoff, least(popularity - 1, {BLOCK_ROWS}), 0)) DIV 2",
    )
    if not sums:
        encoded_sets = encoded_sets.withColumn("value", lit(1))
    sum_exprs = {"n_common": "1", **(sums or {})}
    matches = _join_on_prefix_members(encoded_sets, max_bucket_size, threshold, focus)
    # Partial aggregates are wider than raw matches, so map-side aggregation only helps when pairs repeat: few sets, or hot sets.
    if len(hot_sets) < 2 and n_matches < get_cached_row_count(numbers.table) ** 2 // 2:
        matches = matches.repartition(
            partitions_for_rows(sets, n_matches, TASK_MATCHES), "smaller"
        )
    summaries = _summarize_sets(encoded_sets, numbers)
    # The totals are already partitioned by the smaller set. Sorting by it makes its repeated summary compress well on disk.
    totals = _join_set_summary(
        _aggregate_matches(matches, sum_exprs), summaries, "smaller"
    )
    candidates, n_lookups = materialize_with_metrics(
        totals.sortWithinPartitions("smaller"), "count_if(needs_lookup)"
    )
    if n_lookups:
        looked_up = _add_suffix_overlap(
            candidates.where("needs_lookup"),
            encoded_sets,
            numbers.hot_numbers,
            sum_exprs,
        )
        candidates = candidates.where("NOT needs_lookup").unionByName(looked_up)
    pairs = _join_set_summary(candidates, summaries, "larger", numbers.hot_numbers)
    return _add_list_overlap(pairs, threshold, sums or {})


def changed_pairs(
    sets: DataFrame,
    changed_ids: DataFrame,
    min_common: int,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``(id1, id2, n_common, *sums)`` for the overlapping pairs that include a set in ``changed_ids``.

    ``changed_ids`` must be distinct, and ``id1`` is always one of them. ``sets`` is scanned twice, so that Bloom
    filters can drop almost all rows whose member is not in a changed set before the shuffle.
    """
    changed_ids = project(
        ensure_materialized(changed_ids),
        f"try_cast(id AS {dict(sets.dtypes)['id']}) AS id",
    )
    filtered_sets = apply_bloom_filter(
        sets,
        apply_bloom_filter(sets, changed_ids, "id").select("member").distinct(),
        "member",
    )
    return overlapping_pairs(
        filtered_sets, OverlapThreshold(min_common), sums, focus=changed_ids
    ).drop("n1", "n2")


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add ``sim``, the Jaccard similarity, to ``(n1, n2, n_common)`` rows."""
    return pairs.withColumn("sim", F.expr("n_common / (n1 + n2 - n_common)"))


def symmetrize_pairs(pairs: DataFrame, key: str, other_key: str) -> DataFrame:
    """Expand unordered ``(id1, id2, sim)`` pairs into ``(key, other_key, sim)`` rows, one for each direction."""
    directions_sql = f"array(struct(id1 AS {key}, id2 AS {other_key}), struct(id2 AS {key}, id1 AS {other_key}))"
    return pairs.selectExpr(f"inline({directions_sql})", "sim")
