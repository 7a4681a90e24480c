"""Near-duplicate document detection using SimHash (Charikar, 2002) and vantage-point trees."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_intdigest

from starsift.llm import vantage_trees
from starsift.llm.batches import select_columns, map_batches, map_groups
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    keyed_rows,
    keyed_texts,
)
from starsift.llm.tables import store
from starsift.operators.graph.components import connected_components
from starsift.operators.graph.kernels import contract_to_stars
from starsift.operators.skew import skew_join
from starsift.workspace import get_cached_row_count, ensure_materialized

SEED = 42
# The upper tree levels are fitted on one in SAMPLE_STEP distinct fingerprints, capped at MAX_SAMPLE_SIZE.
# Their leaves are shards of SAMPLED_PER_SHARD samples. Sampling affects partitioning only, not results.
SAMPLE_STEP = 256
MAX_SAMPLE_SIZE = 262_144
SAMPLED_PER_SHARD = 32

_SHINGLES_PER_BATCH = 65_535
_EDGES_PER_BATCH = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest ID in the connected component. The search is exact. Fingerprints are signed 64-bit integers.

    Null or empty text has fingerprint 0, which is matched like any other. ``component_id`` is null only if all
    IDs in the group are null. Duplicate rows get the same result, other columns are ignored, empty input
    returns no rows, and texts are never truncated.
    """
    groups = _with_group_representatives(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group: the smallest ID, with all its columns."""
    representatives = (
        _with_group_representatives(docs, shingle_words, max_distance)
        .select("leader.*")
        .select(DOC_KEY_COLUMNS)
        .distinct()
    )
    return (
        keyed_rows(docs)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(representatives, DOC_KEY_COLUMNS)
        .select("document.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed integer: the bits set in more than half of its shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, spanning: bool = False
) -> DataFrame:
    """Return ``(src, dst)``, ``src < dst``, for all pairs of distinct ``fingerprint`` values within ``max_distance``.

    With ``spanning``, each task returns only a spanning forest, which has the same connected components.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    fingerprints = ensure_materialized(fingerprints)
    fraction = min(
        1 / SAMPLE_STEP, MAX_SAMPLE_SIZE / max(get_cached_row_count(fingerprints), 1)
    )
    points = fingerprints.select("fingerprint")
    sample = (
        points.sample(fraction, seed=0)
        .limit(MAX_SAMPLE_SIZE)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )
    trees = points.sparkSession.sparkContext.broadcast(
        [
            vantage_trees.fit(sample, mask, max_distance, SAMPLED_PER_SHARD)
            for mask in vantage_trees.HALF_MASKS
        ]
    )

    def assign_shards(batch: pa.RecordBatch) -> Iterator[dict]:
        for tree_index, tree in enumerate(trees.value):
            for leaf_ids, leaf_points in vantage_trees.route(
                tree, batch["fingerprint"].to_numpy().view(np.uint64)
            ):
                yield {
                    "shard": 2 * leaf_ids + tree_index,
                    "fingerprint": leaf_points.view(np.int64),
                }

    shards = map_batches(points, assign_shards, "shard long, fingerprint long")
    search = partial(_search_shards, max_distance=max_distance, spanning=spanning)
    return map_groups(
        shards, "shard", search, "src long, dst long", order=["fingerprint"]
    ).distinct()


def _search_shards(
    batch: pa.RecordBatch, max_distance: int, spanning: bool
) -> Iterator[dict]:
    shards, starts = np.unique(batch["shard"], return_index=True)
    edge_batches = (
        pa.record_batch({"src": src.view(np.int64), "dst": dst.view(np.int64)})
        for shard, points in zip(
            shards,
            np.split(batch["fingerprint"].to_numpy().view(np.uint64), starts[1:]),
        )
        for src, dst in vantage_trees.find_close_pairs(
            points, vantage_trees.HALF_MASKS[shard % 2], max_distance
        )
    )
    return (
        select_columns(edges, ["src", "dst"])
        for edges in (_contract_edges(edge_batches) if spanning else edge_batches)
    )


def _contract_edges(edge_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally contract edges into star graphs to limit memory use and output size for dense clusters."""
    pending, n_new = [], 0
    for edges in edge_batches:
        pending.append(edges)
        n_new += len(edges)
        if n_new >= _EDGES_PER_BATCH:
            pending = list(contract_to_stars([pa.concat_batches(pending)], sys.maxsize))
            n_new = 0
    return contract_to_stars(pending and [pa.concat_batches(pending)], sys.maxsize)


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Add each row's fingerprint and its group's first document (``leader``). Searches distinct fingerprints only."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def add_fingerprints(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        yield select_columns(batch, ["doc_id", *DOC_KEY_COLUMNS]) | {
            "fingerprint": [fingerprint(t, shingle_words) for t in texts]
        }

    hashed_docs = store(
        map_batches(
            keyed_texts(docs),
            add_fingerprints,
            f"doc_id long, {DOC_KEY_SCHEMA}, fingerprint long",
        )
    )
    doc_struct = struct(*DOC_KEY_COLUMNS, "doc_id")
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(doc_struct).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_fingerprint_edges(fingerprints, max_distance, spanning=True)
    )
    grouped = fingerprints.join(
        components.withColumnRenamed("id", "fingerprint"), "fingerprint", "left"
    )
    grouped = grouped.where("n > 1 OR community IS NOT NULL")
    grouped = store(
        grouped.selectExpr(
            "fingerprint", "first", "coalesce(community, fingerprint) AS community"
        )
    )
    representatives = grouped.groupBy("community").agg(F.min("first").alias("leader"))
    representative_lookup = skew_join(grouped, representatives, "community").select(
        "fingerprint", "leader"
    )
    return skew_join(
        hashed_docs, representative_lookup, "fingerprint", "left"
    ).withColumn("leader", coalesce("leader", doc_struct))
