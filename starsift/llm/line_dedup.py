"""Corpus-wide deduplication of exact and near-duplicate lines, keeping the first occurrence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    split,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starsift.llm.batches import map_batches, map_groups, rows_with_duplicate_keys
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    keyed_rows,
    keyed_texts,
    drop_lines_from_rows,
    drop_lines,
)
from starsift.llm.packing import packed, unpack_rows
from starsift.llm.segment_join import SAMPLE_LINES, EarliestMatches, EditBudget
from starsift.llm.tables import store
from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.ranking import top_k_per_group
from starsift.operators.skew import HotKeys, skew_join
from starsift.workspace import is_empty

# Approximate size in characters of one block of a bucket's distinct lines. A task holds two blocks.
BLOCK_CHARS = 2_000_000

_LINE_POSITION_SCHEMA = f"struct<{DOC_KEY_SCHEMA}, line_no int, doc_id long>"


def dedup_lines(docs: DataFrame, budget: EditBudget = EditBudget()) -> DataFrame:
    """Remove each line that is within the edit ``budget`` of an earlier line in the same or another document.

    Returns ``(doc_id, n_lines, removed, text)`` for each row. ``removed`` lists each zero-based ``line_no`` with the
    ``source_doc_id``, ``source_line_no`` and ``edits`` of its earliest match. Texts are split on line feeds, and
    lines are compared without normalization against the original input, including lines that are themselves
    removed. There are no false negatives. Only empty or ASCII-whitespace lines are exempt, to preserve layout.

    A null text is treated as one empty line, and a text that loses all its lines is kept as an empty string.
    Duplicate rows get identical results and are not matched against each other. Null ids sort last, and texts with
    the same id are ordered deterministically. Other columns are ignored, empty input returns no rows, and lines
    may have any length.
    """
    texts = keyed_texts(docs)
    return unpack_rows(
        packed(texts).join(
            _find_lines_to_remove(texts, budget), DOC_KEY_COLUMNS, "left"
        )
    ).select(
        "doc_id",
        expr(
            r"bigint(octet_length(text) - octet_length(replace(text, '\n')) + 1) AS n_lines"
        ),
        coalesce("removed", array()).alias("removed"),
        drop_lines(col("text"), col("removed.line_no")).alias("text"),
    )


def remove_duplicate_lines(
    docs: DataFrame,
    budget: EditBudget = EditBudget(),
    min_words: int = 0,
    max_lost_percent: int = 100,
) -> DataFrame:
    """Remove the same lines as ``dedup_lines``, preserving all input columns.

    A row that loses lines is dropped if fewer than ``min_words`` words remain, or if it lost more than
    ``max_lost_percent`` of its bytes. Such a row is likely a near-duplicate document of which only the edits remain.
    By default no rows are dropped.
    """
    removals = _find_lines_to_remove(keyed_texts(docs), budget).select(
        *DOC_KEY_COLUMNS, col("removed.line_no").alias("removed")
    )
    has_min_words = rf"text RLIKE r'^(?:\s*+\S++){{{min_words}}}+'"
    keep_condition = f"100L * octet_length(text) >= {100 - max_lost_percent}L * octet_length(document.text) AND {has_min_words}"
    return drop_lines_from_rows(
        keyed_rows(docs).join(removals, DOC_KEY_COLUMNS, "left"),
        "removed",
        keep_condition,
    )


def _find_lines_to_remove(texts: DataFrame, budget: EditBudget) -> DataFrame:
    """Return the lines to remove per document. Only lines that share a key with another line are shuffled."""
    lines = texts.select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    position = struct(*DOC_KEY_COLUMNS, "line_no", "doc_id").alias("place")
    lines = lines.select(xxhash64("line").alias("line_hash"), "line", position)
    lines = lines.where(col("line").rlike(r"\S"))

    key_fn = partial(_segment_keys, budget=budget)
    schema = "key long, n int, line_hash long, is_segment boolean"
    keys = rows_with_duplicate_keys(lines.drop("place"), key_fn, schema).groupBy(
        "key", "line_hash"
    )
    keys = store(
        keys.agg(F.sum("n").alias("n"), bool_or("is_segment").alias("is_segment"))
    )

    line_counts = store(keys.groupBy("line_hash").agg(F.max("n").alias("n")))
    hot_lines = HotKeys.from_counts(line_counts, "line_hash", "n")
    candidates = store(
        hot_lines.join(
            apply_bloom_filter(lines, line_counts, "line_hash"),
            line_counts.drop("n"),
            "line_hash",
        )
    )
    distinct_lines = store(
        candidates.groupBy("line_hash", "line").agg(F.min("place").alias("first"))
    )

    near_duplicates = _find_earliest_matches(distinct_lines, keys, budget)
    sources = distinct_lines.join(near_duplicates, "first", "left").selectExpr(
        "line_hash",
        "line AS same_line",
        "coalesce(near.source, first) AS source",
        "coalesce(near.edits, 0) AS edits",
    )
    duplicates = hot_lines.join(candidates, sources, "line_hash").where(
        "line = same_line AND source < place"
    )
    removal_sql = "struct(place.line_no, source.doc_id AS source_doc_id, source.line_no AS source_line_no, edits)"
    by_document = duplicates.groupBy(
        *(col("place")[name].alias(name) for name in DOC_KEY_COLUMNS)
    )
    return store(
        by_document.agg(expr(f"sort_array(collect_set({removal_sql})) AS removed"))
    )


def _find_earliest_matches(
    distinct_lines: DataFrame, keys: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return the earliest preceding near-duplicate of each distinct line, keyed by the line's ``first`` position."""
    entries = (
        _filter_candidate_buckets(keys)
        .join(distinct_lines, "line_hash")
        .select("key", "is_segment", "first", "line")
    )
    schema = f"first {_LINE_POSITION_SCHEMA}, source {_LINE_POSITION_SCHEMA}, edits int"
    matches = map_groups(
        _split_oversized_buckets(entries, budget),
        "key",
        partial(_search_buckets, budget=budget),
        schema,
    )
    return matches.groupBy("first").agg(F.min(struct("source", "edits")).alias("near"))


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep the buckets in which a segment of one line matches a substring of another."""
    buckets = (
        entries.groupBy("key")
        .agg(expr("count(*) > 1 AND bool_or(is_segment) AS is_hit"))
        .where("is_hit")
    )
    return skew_join(entries, buckets.select("key"), "key")


def _split_oversized_buckets(entries: DataFrame, budget: EditBudget) -> DataFrame:
    """Split buckets that are too large for one task, such that every matching pair still shares a bucket.

    A bucket is repartitioned by finer segments where that reduces the work. Otherwise it is divided into blocks,
    and each pair of blocks becomes a bucket.
    """
    entries = store(entries)
    bucket_sizes = entries.groupBy("key").agg(
        expr(f"least(ceil(sum(length(line)) / {BLOCK_CHARS}), count(*)) AS n_blocks")
    )
    oversized = store(bucket_sizes.where("n_blocks > 2"))
    if is_empty(oversized):
        return entries

    hot_keys = HotKeys(entries, "key")
    segment_entries = hot_keys.join(entries.where("is_segment"), oversized, "key")
    samples = top_k_per_group(
        segment_entries, ["key", "n_blocks"], [xxhash64("key", "line")], SAMPLE_LINES
    )
    samples = samples.groupBy("key", "n_blocks").agg(
        collect_list("line").alias("sample")
    )
    probes_schema = "probes map<int, array<struct<start: int, end: int, slot: int, is_segment: boolean>>>"
    split_plans = store(
        map_batches(
            samples,
            partial(_plan_bucket_splits, budget=budget),
            f"key long, n_blocks long, {probes_schema}",
        )
    )
    with_plans = hot_keys.join(entries, split_plans, "key", "left")

    block_exprs = (
        "pmod(xxhash64(line), n_blocks) AS own",
        "explode(sequence(0, n_blocks - 1)) AS other",
    )
    tiled = (
        with_plans.where("probes IS NULL")
        .fillna({"n_blocks": 1})
        .selectExpr("*", *block_exprs)
    )
    tile_key = xxhash64("key", least("own", "other"), greatest("own", "other"))
    tiled = (
        tiled.where("own != other OR n_blocks = 1")
        .withColumn("key", tile_key)
        .select(entries.columns)
    )

    refined = with_plans.select(
        "*", explode(col("probes")[F.length("line")]).alias("probe")
    )
    refined_key = expr(
        "xxhash64(key, probe.slot, substring(line, probe.start + 1, probe.end - probe.start)) AS key"
    )
    refined = refined.groupBy(refined_key, "first", "line").agg(
        expr("bool_or(is_segment AND probe.is_segment) is_segment")
    )
    return tiled.unionByName(
        _split_oversized_buckets(_filter_candidate_buckets(store(refined)), budget)
    )


def _plan_bucket_splits(batch: pa.RecordBatch, budget: EditBudget) -> Iterator[dict]:
    probes = [
        budget.finer_probes(sample) or None for sample in batch["sample"].to_pylist()
    ]
    yield {"key": batch["key"], "n_blocks": batch["n_blocks"], "probes": probes}


def _segment_keys(batch: pa.RecordBatch, budget: EditBudget) -> dict:
    """Hash each distinct line's probes into join keys. Probes include the line's own segments, so they also index it."""
    lines = batch["line"].to_pylist()
    line_counts = Counter(lines)
    line_hashes = dict(zip(lines, batch["line_hash"].to_pylist()))
    probes = {
        length: list(budget.probes(length)) for length in set(map(len, line_counts))
    }
    keys = (
        xxh3_64_intdigest(line[start:end].encode(), slot)
        for line in line_counts
        for start, end, slot, _ in probes[len(line)]
    )
    is_segment = {
        length: bytes(probe.is_segment for probe in probes[length]) for length in probes
    }
    n_probes = [len(probes[len(line)]) for line in line_counts]
    return {
        "key": np.fromiter(keys, np.uint64).view(np.int64),
        "n": np.repeat(list(line_counts.values()), n_probes),
        "line_hash": np.repeat(list(line_hashes.values()), n_probes),
        "is_segment": np.frombuffer(
            b"".join(is_segment[len(line)] for line in line_counts), bool
        ),
    }


def _search_buckets(batch: pa.RecordBatch, budget: EditBudget) -> Iterator[dict]:
    batch = batch.sort_by("first")
    lines = batch["line"].dictionary_encode()
    keys = batch["key"].to_numpy()
    line_ids = lines.indices.to_numpy()
    is_segment = batch["is_segment"].to_numpy(zero_copy_only=False)
    matches = EarliestMatches(lines.dictionary.to_pylist(), budget)
    key_order = np.argsort(keys, kind="stable")
    for bucket_rows in np.split(
        key_order, np.flatnonzero(np.diff(keys[key_order])) + 1
    ):
        matches.search(line_ids[bucket_rows], is_segment[bucket_rows])

    positions = batch["first"].take(np.flatnonzero(np.diff(line_ids, prepend=-1)))
    matched_ids = np.flatnonzero(matches.edits)
    sources = positions.take(matches.sources[matched_ids])
    yield {
        "first": positions.take(matched_ids),
        "source": sources,
        "edits": matches.edits[matched_ids],
    }
