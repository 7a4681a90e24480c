"""Benchmark contamination detection with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

A *passage* is a benchmark item, or a window of one, represented as a set of word shingles. A document contains
a passage if a window of the same length has enough of its shingles. A single corpus scan extracts the *excerpts*
that could contain a passage. Excerpts are deduplicated before the join, so each is joined only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    dense_rank,
    desc_nulls_last,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
)

from starsift.llm import arrays
from starsift.llm.batches import select_columns, map_batches
from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    keyed_rows,
    keyed_texts,
    bind_once,
    normalized_words,
    text_or_empty,
)
from starsift.llm.tables import store
from starsift.operators.skew import HotKeys, skew_join

# Maximum size in bits (16 MB) of the broadcast bitmap used to prefilter shingles. A benchmark that saturates
# the bitmap sends more false positives to the join, but the results are unaffected.
MAX_BITMAP_BITS = 1 << 27

_BITS_PER_SHINGLE = 256
# Byte translation table that lowercases ASCII and maps separators to spaces, matching ``normalized_words``.
_NORMALIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class OverlapConfig:
    """Matching criteria for benchmark contamination.

    Passages are the sliding windows of ``window_words`` words of an item. If the item is shorter, or
    ``window_words`` is None, the whole item is one passage. A document matches if a passage-length window contains
    at least ``min_containment`` of the passage's distinct shingles. At 1.0 the word order must also match.
    """

    window_words: int | None = 10
    min_containment: float = 1.0
    shingle_words: int = 5

    def __post_init__(self) -> None:
        is_valid_window = self.window_words is None or self.window_words > 0
        if (
            not 0 < self.min_containment <= 1
            or self.shingle_words < 1
            or not is_valid_window
        ):
            raise ValueError(
                "min_containment must be in (0, 1], and windows and shingles need a word"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each row for overlap with ``benchmark``, an ``(item_id, text)`` table of any size.

    Returns ``doc_id``, ``n_words``, ``spans`` (zero-based word ranges, sorted, possibly overlapping), ``n_hit``
    (words covered by any span), ``item_ids``, the maximum ``containment`` and ``contaminated``. Text is tokenized
    as in ``normalized_words``. Matches are verified against the actual words, and there are no false negatives.

    A null or empty text in either table has no words. An item with a null id can match but is omitted from
    ``item_ids``; items with identical words are all listed. Null document ids and duplicate rows are processed
    normally. Other columns are ignored, an empty benchmark matches nothing, empty input returns no rows, and
    texts are never truncated.
    """
    word_counts, doc_matches = _find_benchmark_matches(docs, benchmark, overlap)
    covered_words_sql = """aggregate(spans, struct(0 AS reach, 0L AS n),
        (seen, span) -> struct(
            greatest(seen.reach, span.end) AS reach,
            seen.n + greatest(span.end - greatest(seen.reach, span.start), 0) AS n)).n"""
    return word_counts.join(doc_matches, DOC_KEY_COLUMNS, "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        f"coalesce({covered_words_sql}, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(containment, 0) AS containment",
        "containment IS NOT NULL AS contaminated",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    _, doc_matches = _find_benchmark_matches(docs, benchmark, overlap)
    return (
        keyed_rows(docs)
        .join(store(doc_matches.select(DOC_KEY_COLUMNS)), DOC_KEY_COLUMNS, "left_anti")
        .select("document.*")
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the word count of each row and the aggregated matches of each contaminated document."""
    passages = store(_build_passages(benchmark, overlap))
    extract_fn = partial(_extract_excerpts, sieve=_broadcast_shingle_filter(passages))
    excerpts = "excerpts array<struct<origin: int, width: int, words: string>>"
    scanned = store(
        map_batches(
            keyed_texts(docs),
            extract_fn,
            f"doc_id long, {DOC_KEY_SCHEMA}, n_words long, {excerpts}",
        )
    )
    occurrences = scanned.select(*DOC_KEY_COLUMNS, inline("excerpts"))
    occurrences = occurrences.withColumn(
        "excerpt", unhex(sha2(concat_ws(" ", "width", "words"), 256))
    )
    excerpts = store(
        occurrences.select("excerpt", "width", "words")
        .distinct()
        .select("excerpt", _shingles())
    )

    matches = _verify_candidates(
        store(_find_candidates(excerpts, passages)), excerpts, passages, overlap
    )
    excerpt_matches = matches.select(
        "*", explode_outer("item_ids").alias("item_id")
    ).groupBy("excerpt")
    excerpt_matches = excerpt_matches.agg(
        collect_set(struct("start", "end")).alias("spans"),
        collect_set("item_id").alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    doc_spans_sql = "transform(spans, span -> struct(origin + span.start AS start, origin + span.end AS end))"
    matches_by_doc = skew_join(
        occurrences.select(*DOC_KEY_COLUMNS, "origin", "excerpt"),
        store(excerpt_matches),
        "excerpt",
    ).groupBy(DOC_KEY_COLUMNS)
    return scanned.drop("excerpts"), matches_by_doc.agg(
        expr(f"sort_array(flatten(collect_set({doc_spans_sql}))) AS spans"),
        expr("sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
        F.max("containment").alias("containment"),
    )


def _shingles() -> Column:
    """Return the ordered shingles of the ``words`` column, each ``width`` words long."""

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - col("width") + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, col("width")), " ")
        )

    return bind_once(split("words", " "), build_shingles).alias("shingles")


def _build_passages(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the distinct passages with their item ids and ``needed``, the distinct shingles required for a match."""
    items = benchmark.select(
        "item_id", normalized_words(text_or_empty()).alias("item")
    ).where("size(item) > 0")
    window_size = least(size("item"), lit(overlap.window_words))
    windows = transform(
        sequence(lit(1), size("item") - window_size + 1),
        lambda start: F.slice("item", start, window_size),
    )
    windows = items.select("item_id", explode(windows).alias("window"))
    width = least(size("window"), lit(overlap.shingle_words))
    passages = windows.groupBy(
        array_join("window", " ").alias("words"), width.alias("width")
    )
    passages = passages.agg(collect_set("item_id").alias("item_ids")).select(
        "*", _shingles()
    )
    min_overlap_sql = f"int(ceil({overlap.min_containment}BD * size(array_distinct(shingles)))) AS needed"
    return passages.selectExpr(
        "*", "unhex(sha2(words, 256)) AS passage", min_overlap_sql
    )


def _find_candidates(excerpts: DataFrame, passages: DataFrame) -> DataFrame:
    """Return candidate excerpt-passage pairs, with bounds on where in the excerpt a match can start.

    With shingles ordered from rare to common, the first shared shingle of a match is followed by at least
    ``needed - 1`` more in both sets. A passage therefore only has to be joined on its prefix of rarest shingles.
    """
    excerpt_shingles = excerpts.select(explode("shingles").alias("shingle"))
    frequencies = store(
        excerpt_shingles.groupBy("shingle").agg(count("*").alias("frequency"))
    )

    def rank_shingles_by_frequency(
        df: DataFrame, id_column: str, *extra_columns: str
    ) -> DataFrame:
        exploded = df.selectExpr(
            id_column,
            *extra_columns,
            "size(shingles) AS size",
            "posexplode(shingles) AS (at, shingle)",
        )
        frequency_window = Window.partitionBy(id_column).orderBy(
            desc_nulls_last("frequency"), "shingle"
        )
        with_frequency = skew_join(exploded, frequencies, "shingle", "left")
        return with_frequency.withColumn("left", dense_rank().over(frequency_window))

    prefixes = rank_shingles_by_frequency(passages, "passage", "needed").where(
        "left >= needed"
    )
    prefixes = prefixes.selectExpr("shingle", "passage", "needed", "size AS reach")
    probes = store(rank_shingles_by_frequency(excerpts, "excerpt"))
    pairs = skew_join(probes, prefixes, "shingle").where(
        "size >= needed AND left >= needed"
    )
    return pairs.groupBy("excerpt", "passage").agg(
        expr("min(greatest(at - reach + 1, 0)) AS earliest"),
        expr("max(least(at, size - needed)) AS latest"),
    )


def _verify_candidates(
    candidates: DataFrame,
    excerpts: DataFrame,
    passages: DataFrame,
    overlap: OverlapConfig,
) -> DataFrame:
    """Keep passage-length windows with enough shared shingles. A match spans from the first shared one to the last."""
    passages = passages.selectExpr(
        "passage", "shingles AS wanted", "needed", "width", "item_ids"
    )
    windows = HotKeys(candidates, "passage").join(
        candidates.join(excerpts, "excerpt"), passages, "passage"
    )
    windows = windows.selectExpr("*", "explode(sequence(earliest, latest)) AS start")
    windows = windows.selectExpr(
        "*", "slice(shingles, start + 1, size(wanted)) AS window"
    )
    windows = windows.selectExpr(
        "*", "size(array_intersect(wanted, window)) AS n_shared"
    )
    matches = windows.where("array_contains(wanted, window[0]) AND n_shared >= needed")
    if overlap.min_containment == 1:
        matches = matches.where("window = wanted")
    last_shared_sql = "array_max(transform(window, (shingle, at) -> if(array_contains(wanted, shingle), at, 0)))"
    containment_sql = "n_shared / size(array_distinct(wanted)) AS containment"
    return matches.selectExpr(
        "excerpt",
        "item_ids",
        "start",
        f"start + {last_shared_sql} + width AS end",
        containment_sql,
    )


def _broadcast_shingle_filter(passages: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the benchmark's shingles, along with the passage match bounds for each shingle width."""
    bounds = passages.groupBy("width").agg(
        expr("min(needed) AS least_hits"),
        expr("max(size(shingles) - needed) AS most_misses"),
        expr("max(size(shingles)) AS longest"),
        expr("sum(size(shingles)) AS n_shingles"),
    )
    bounds = [row.asDict() for row in bounds.collect()]
    n_shingles = sum(row.pop("n_shingles") for row in bounds)
    n_bits = min(_BITS_PER_SHINGLE << n_shingles.bit_length(), MAX_BITMAP_BITS)

    def compute_bit_positions(batch: pa.RecordBatch) -> Iterator[dict]:
        for width in batch["width"].unique().to_pylist():
            _, rows, hashes = _tokenize_and_hash(
                batch["words"].filter(pc.equal(batch["width"], width))
            )
            is_within_row = rows[width - 1 :] == rows[: len(rows) - width + 1]
            yield {
                "slot": np.unique(
                    _shingle_bit_positions(hashes, width, n_bits)[is_within_row]
                )
            }

    bitmap_words = map_batches(
        passages.select("words", "width"), compute_bit_positions, "slot long"
    ).groupBy(expr("slot DIV 64 AS cell"))
    bitmap_words = bitmap_words.agg(
        expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return passages.sparkSession.sparkContext.broadcast((bitmap, bounds))


def _tokenize_and_hash(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the flattened words of a batch, with the row index and hash of each word."""
    word_lists, word_counts = arrays.split_words(
        arrays.translate_ascii(texts, _NORMALIZE_TABLE)
    )
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    return (
        words,
        np.repeat(np.arange(len(texts)), word_counts),
        arrays.hash_texts(encoded.dictionary)[encoded.indices],
    )


def _shingle_bit_positions(
    word_hashes: np.ndarray, width: int, n_bits: int
) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes *= arrays.MULTIPLIER
        hashes += word_hashes[shift : shift + len(hashes)]
    return (hashes >> np.uint64(65 - n_bits.bit_length())).view(np.int64)


def _extract_excerpts(batch: pa.RecordBatch, sieve: Broadcast) -> Iterator[dict]:
    bitmap, bounds = sieve.value
    words, rows, hashes = _tokenize_and_hash(batch["text"])
    n_words = np.bincount(rows, minlength=len(batch))
    runs = [
        np.empty((3, 0), np.int64),
        *(
            _find_dense_runs(rows, hashes, bitmap, **width_bounds)
            for width_bounds in bounds
        ),
    ]
    runs = np.concatenate(runs, axis=1)
    starts, sizes, widths = runs[:, np.argsort(runs[0])]

    excerpt_words = words.take(arrays.concat_ranges(starts, sizes)).cast(pa.string())
    word_lists = pa.ListArray.from_arrays(arrays.sizes_to_offsets(sizes), excerpt_words)
    doc_offsets = starts - arrays.sizes_to_offsets(n_words)[rows[starts]]
    excerpts = arrays.to_struct_array(
        origin=doc_offsets, width=widths, words=pc.binary_join(word_lists, " ")
    )
    yield select_columns(batch, ["doc_id", *DOC_KEY_COLUMNS]) | {
        "n_words": n_words,
        "excerpts": arrays.group_values_by_row(excerpts, rows[starts], len(batch)),
    }


def _find_dense_runs(
    rows, hashes, bitmap, width: int, least_hits: int, most_misses: int, longest: int
) -> np.ndarray:
    """Return the start, word count and ``width`` of each run with enough bitmap hits and only small gaps between them.

    To bound excerpt size, long runs are split into chunks that overlap enough to fit the longest passage.
    """
    bit_positions = _shingle_bit_positions(hashes, width, 64 * len(bitmap))
    hits = np.flatnonzero(bitmap[bit_positions >> 6] >> (bit_positions & 63) & 1)
    hits = hits[rows[hits] == rows[hits + width - 1]]
    is_boundary = np.ones(len(hits) + 1, bool)
    is_boundary[1:-1] = (np.diff(hits) > most_misses + 1) | (np.diff(rows[hits]) > 0)
    has_enough_hits = np.diff(np.flatnonzero(is_boundary)) >= least_hits
    first_hits = hits[is_boundary[:-1]][has_enough_hits]
    last_hits = hits[is_boundary[1:]][has_enough_hits]

    stride = 8 * longest
    n_chunks = (last_hits - first_hits + 1 - least_hits) // stride + 1
    starts = np.repeat(first_hits, n_chunks) + stride * arrays.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    n_shingles = np.minimum(
        np.repeat(last_hits, n_chunks) - starts + 1, stride + longest - 1
    )
    return np.stack([starts, n_shingles + width - 1, np.full(len(starts), width)])
