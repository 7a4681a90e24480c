"""Align two tokenizers over a corpus and compute the document frequency of each linked token id pair.

The first pass aligns the documents and computes partial pair counts per task. The distinct pairs are
partitioned into *shards* by their A id, and a minimal perfect hash is built for each shard. The partial counts
are converted to dense vectors indexed by that hash and summed with a tree aggregation. The second pass realigns
the documents and looks up their links, which avoids persisting token sequences between passes. Every hash slot
is verified against its key before use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from starsift.llm import arrays
from starsift.llm.batches import map_partitions
from starsift.llm.documents import text_or_empty
from starsift.llm.perfect_hash import PerfectHash
from starsift.llm.tables import store
from starsift.llm.token_groups import (
    AlignedTexts,
    Aligner,
    TokenizerPair,
    broadcast_tokenizers,
)
from starsift.llm.vector_sums import tree_sum
from starsift.operators.skew import shuffle_partitions
from starsift.workspace import get_cached_row_count, materialize_with_metrics

# Target number of distinct pairs per shard. All pairs for an A id (at most one per B id) go to the same shard.
SHARD_PAIRS = 100_000
# Target number of partial count or lookup rows per salted slice of a shard.
SLICE_ROWS = 500_000
# Maximum number of pairs (18 bytes each) to broadcast in the second pass. Above this, lookups use a shuffle.
BROADCAST_PAIRS = 4_000_000
# A task flushes its partial counts once they reach this many pairs.
TALLY_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
)
# Wide enough for two vocabularies of one million ids each.
_PAIR_BITS = 40
_PAIR_MASK = (1 << _PAIR_BITS) - 1


@dataclass(frozen=True)
class PairCounts:
    """Document frequencies of ``n_pairs`` linked token id pairs.

    Each row of ``shards`` holds the shard id, its perfect hash (``words`` and ``level_words``), and the ``keys``
    and ``counts`` arrays indexed by hash slot.
    """

    shards: DataFrame
    n_shards: int
    n_pairs: int
    tokenizers: TokenizerPair

    def table(self) -> DataFrame:
        """Return ``(a_id, b_id, n_documents)`` for every linked pair."""
        n_b = self.tokenizers.n_b
        slots = self.shards.selectExpr("inline(arrays_zip(keys, counts))")
        return slots.selectExpr(
            f"int(keys DIV {n_b}) AS a_id",
            f"int(keys % {n_b}) AS b_id",
            "counts AS n_documents",
        )


def align_documents(
    docs: DataFrame, path_a: str | None = None, path_b: str | None = None
) -> DataFrame:
    """Align byte-level tokenizer A with SentencePiece model B on each row, as described in ``token_groups``.

    Returns ``doc_id``, the token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and ``groups``, formatted as
    ``a1,a2|b1;a3|b2,b3``. A link's count is the number of rows in which its two ids are linked. ``count_sum`` sums
    these counts over a row's links, and ``n_best`` is the number of links with the highest count for their A id,
    including ties.

    Special token strings are encoded as plain text. Null or empty texts, and texts that do not round-trip through
    B (such as those containing U+2581), have no tokens and get zero counts and empty groups. Each row is treated
    as a separate document, regardless of its id or of duplicates. Other columns are ignored, empty input returns
    no rows, and texts are never truncated.
    """
    return score_alignments(
        docs, count_pairs(docs, broadcast_tokenizers(docs.sparkSession, path_a, path_b))
    )


def count_pairs(docs: DataFrame, tokenizers: TokenizerPair) -> PairCounts:
    """Count the rows in which each token id pair is linked."""
    count_fn = partial(_count_partition_pairs, tokenizers=tokenizers)
    partial_counts = store(
        map_partitions(_select_texts(docs), count_fn, "owner long, pair long, n long")
    )
    distinct_pairs = store(partial_counts.select("pair").distinct())
    n_pairs = get_cached_row_count(distinct_pairs)
    n_shards = n_pairs // SHARD_PAIRS + 1
    shard_expr = _shard_id_sql(tokenizers, n_shards)

    by_shard = (
        distinct_pairs.selectExpr("pair", shard_expr)
        .repartition(shuffle_partitions(docs), "shard")
        .groupBy("shard")
    )
    schema = "shard int, words array<long>, level_words array<long>, keys array<long>"
    hashes = store(by_shard.applyInArrow(_build_shard_hash, schema))
    schema = "name int, part int, vector array<long>"
    vectors, n_slices = _map_with_shards(
        partial_counts.selectExpr("*", shard_expr), hashes, _dense_counts, schema
    )
    counts = tree_sum(vectors, n_slices).toDF("shard", "counts")
    return PairCounts(
        store(hashes.hint("merge").join(counts, "shard")), n_shards, n_pairs, tokenizers
    )


def score_alignments(docs: DataFrame, counts: PairCounts) -> DataFrame:
    """Align and score documents, which must be a subset of those in ``counts``. See ``align_documents``."""
    tokenizers = counts.tokenizers
    score_schema = "n_best long, count_sum long"
    if counts.n_pairs <= BROADCAST_PAIRS:
        shards_bc = docs.sparkSession.sparkContext.broadcast(counts.shards.toArrow())
        score_fn = partial(
            _score_with_broadcast,
            tokenizers=tokenizers,
            shipped=shards_bc,
            n_shards=counts.n_shards,
        )
        return map_partitions(
            _select_texts(docs), score_fn, f"{_ALIGNMENT_SCHEMA}, {score_schema}"
        )

    schema = f"{_ALIGNMENT_SCHEMA}, links array<struct<pair: long, n: long>>"
    aligned = map_partitions(
        _select_texts(docs), partial(_extract_links, tokenizers=tokenizers), schema
    )
    aligned = store(aligned.withColumn("owner", monotonically_increasing_id()))
    lookups = aligned.selectExpr("owner", "inline(links)").selectExpr(
        "*", _shard_id_sql(tokenizers, counts.n_shards)
    )
    score_fn = partial(_score_shard_lookups, n_b=tokenizers.n_b)
    partial_scores, _ = _map_with_shards(
        lookups, counts.shards, score_fn, f"owner long, {score_schema}"
    )
    totals = partial_scores.groupBy("owner").agg(
        *(F.sum(name).alias(name) for name in ("n_best", "count_sum"))
    )
    return (
        aligned.drop("links")
        .join(totals, "owner", "left")
        .drop("owner")
        .fillna(0, ["n_best", "count_sum"])
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def _shard_id_sql(tokenizers: TokenizerPair, n_shards: int) -> str:
    return f"int(pair DIV {tokenizers.n_b} % {n_shards}) AS shard"


def _map_with_shards(
    rows: DataFrame, shards: DataFrame, kernel: Callable, schema: str
) -> tuple[DataFrame, int]:
    """Cogroup salted slices of ``rows`` with their shard and apply ``kernel`` to each.

    Returns the result and the maximum number of slices per shard.
    """
    slice_counts = rows.groupBy("shard").agg(
        expr(f"int(ceil(count(*) / {SLICE_ROWS})) AS n_slices")
    )
    slice_counts, max_slices = materialize_with_metrics(slice_counts, "max(n_slices)")
    # Safe to broadcast: the vocabulary sizes bound the number of pairs, and therefore of shards.
    rows, shards = (df.join(broadcast(slice_counts), "shard") for df in (rows, shards))
    rows = rows.selectExpr("*", "pmod(hash(owner), n_slices) AS slice").drop("n_slices")
    shards = shards.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice").drop(
        "n_slices"
    )
    keys = ("shard", "slice")
    left, right = (
        df.repartition(shuffle_partitions(df), *keys).groupBy(*keys)
        for df in (rows, shards)
    )
    result = left.cogroup(right).applyInArrow(
        lambda slice_rows, shard: pa.table(kernel(slice_rows, shard)), schema
    )
    return result, max_slices


def _get_shard_array(shard: pa.Table, name: str) -> np.ndarray:
    return shard[name][0].values.to_numpy()


def _lookup_slots(shard: pa.Table, pairs: np.ndarray) -> np.ndarray:
    perfect_hash = PerfectHash(
        *(_get_shard_array(shard, name) for name in PerfectHash._fields)
    )
    return perfect_hash.verified_slots(pairs, _get_shard_array(shard, "keys"))


def _scores_by_slot(shard: pa.Table, n_b: int) -> np.ndarray:
    """Return a two-row array with each slot's per-link contribution to ``n_best`` and ``count_sum``."""
    a_ids = _get_shard_array(shard, "keys") // n_b
    counts = _get_shard_array(shard, "counts")
    max_counts = np.zeros(a_ids.max() + 1, np.int64)
    np.maximum.at(max_counts, a_ids, counts)
    return np.array([counts == max_counts[a_ids], counts])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the values for each key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, inverse, values)
    return unique_keys, totals


def _pack_row_pair_keys(aligned: AlignedTexts) -> np.ndarray:
    """Pack each pair of each text into an integer key, with the row index in the high bits."""
    pairs, sizes = aligned.entries("pairs")
    return (np.arange(len(sizes)) << _PAIR_BITS).repeat(sizes) | pairs


def _count_partition_pairs(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[dict]:
    aligner = Aligner(tokenizers)
    empty = np.empty(0, np.int64)
    pairs = counts = empty
    flush_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        if len(pairs) >= TALLY_PAIRS:
            yield {"owner": np.full(len(pairs), flush_id), "pair": pairs, "n": counts}
            pairs = empty
            counts = empty
            flush_id = flush_id + 1
        keys = np.sort(_pack_row_pair_keys(aligner.align(batch["text"])))
        batch_pairs, n_rows = np.unique(
            keys[np.diff(keys, prepend=-1) != 0] & _PAIR_MASK, return_counts=True
        )
        pairs, counts = _sum_by_key(
            np.append(pairs, batch_pairs), np.append(counts, n_rows)
        )
    yield {"owner": np.full(len(pairs), flush_id), "pair": pairs, "n": counts}


def _build_shard_hash(rows: pa.Table) -> pa.Table:
    pairs = rows["pair"].to_numpy()
    perfect_hash = PerfectHash.of(pairs)
    vectors = perfect_hash._asdict() | {
        "keys": pairs[np.argsort(perfect_hash.slots(pairs))]
    }
    return pa.table(
        {"shard": rows["shard"][:1]}
        | {name: arrays.to_list_array([vec]) for name, vec in vectors.items()}
    )


def _dense_counts(tallies: pa.Table, shard: pa.Table) -> dict:
    counts = np.zeros(len(_get_shard_array(shard, "keys")), np.int64)
    np.add.at(
        counts,
        _lookup_slots(shard, tallies["pair"].to_numpy()),
        tallies["n"].to_numpy(),
    )
    return {
        "name": shard["shard"],
        "part": shard["slice"],
        "vector": arrays.to_list_array([counts]),
    }


def _alignment_columns(batch: pa.RecordBatch, aligned: AlignedTexts) -> dict:
    totals = {
        name: aligned.totals(aligned.chunks[name])
        for name in ("n_a", "n_b", "n_groups")
    }
    return {
        "doc_id": batch["doc_id"],
        **totals,
        "n_links": aligned.link_totals(),
        "groups": aligned.groups(),
    }


def _score_with_broadcast(
    batches: Iterator[pa.RecordBatch],
    tokenizers: TokenizerPair,
    shipped: Broadcast,
    n_shards: int,
) -> Iterator[dict]:
    aligner = Aligner(tokenizers)
    table = shipped.value
    shards = [
        (table[row:], _scores_by_slot(table[row:], tokenizers.n_b))
        for row in range(len(table))
    ]
    for batch in batches:
        aligned = aligner.align(batch["text"])
        encoded = aligned.chunks["pairs"].flatten().dictionary_encode()
        pairs = encoded.dictionary.to_numpy()
        shard_ids, scores = pairs // tokenizers.n_b % n_shards, np.zeros(
            (2, len(pairs)), np.int64
        )
        for shard, slot_scores in shards:
            pair_indices = np.flatnonzero(shard_ids == shard["shard"][0].as_py())
            scores[:, pair_indices] = slot_scores[
                :, _lookup_slots(shard, pairs[pair_indices])
            ]
        if not scores[1].all():
            raise KeyError("a pair belongs to no shard")
        n_best, count_sum = (
            aligned.link_totals(row[encoded.indices]) for row in scores
        )
        yield _alignment_columns(batch, aligned) | {
            "n_best": n_best,
            "count_sum": count_sum,
        }


def _extract_links(
    batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[dict]:
    aligner = Aligner(tokenizers)
    for batch in batches:
        aligned = aligner.align(batch["text"])
        keys, n_links = _sum_by_key(
            _pack_row_pair_keys(aligned), aligned.entries("links")[0]
        )
        links = arrays.to_struct_array(pair=keys & _PAIR_MASK, n=n_links)
        yield _alignment_columns(batch, aligned) | {
            "links": arrays.group_values_by_row(links, keys >> _PAIR_BITS, len(batch))
        }


def _score_shard_lookups(lookups: pa.Table, shard: pa.Table, n_b: int) -> dict:
    row_ids, pairs, n_links = (
        lookups[name].to_numpy() for name in ("owner", "pair", "n")
    )
    best_links, counts = (
        _scores_by_slot(shard, n_b)[:, _lookup_slots(shard, pairs)] * n_links
    )
    unique_row_ids, n_best = _sum_by_key(row_ids, best_links)
    return {
        "owner": unique_row_ids,
        "n_best": n_best,
        "count_sum": _sum_by_key(row_ids, counts)[1],
    }
