"""Bag-of-words features based on how often the documents containing each word are trusted.

Words are hashed into a fixed number of buckets, so the counts have the same size for any corpus. Documents are
split into two folds by a hash of their words, and each document's features use the counts of the other fold. This
out-of-fold encoding keeps a trusted document's label from leaking into its own features or those of its duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm import arrays
from starsift.llm.batches import map_batches
from starsift.llm.vector_sums import sum_over_batches

N_WORD_FEATURES = 2

_N_BUCKETS = 1 << 16
# Additive smoothing: each bucket gets this many extra trusted documents, at the base rate.
_SHRINKAGE = 5
# Lowercases A to Z and replaces every non-alphanumeric ASCII character with a space.
_NORMALIZE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_FOLD_SQL = "pmod(xxhash64(words), 2) AS half"


def hash_word_buckets(texts: pa.Array) -> pa.Array:
    """Return the distinct hash buckets of each text's words, packed as 16-bit integers."""
    word_lists, n_words = arrays.split_words(
        arrays.translate_ascii(texts, _NORMALIZE_TABLE)
    )
    words = word_lists.flatten().dictionary_encode()
    buckets = arrays.hash_texts(words.dictionary).astype(np.uint16)[
        words.indices.to_numpy()
    ]
    row_bucket_keys = pd.unique(
        np.arange(len(texts)).repeat(n_words) * _N_BUCKETS + buckets
    )
    offsets = np.searchsorted(row_bucket_keys // _N_BUCKETS, np.arange(len(texts) + 1))
    return arrays.array_from_buffer(row_bucket_keys.astype("<u2"), 2 * offsets)


@dataclass(frozen=True)
class WordOdds:
    """Observed-to-expected ratios of trusted documents per fold and bucket, stored as a flat array."""

    ratios: np.ndarray

    @classmethod
    def count(cls, examples: DataFrame) -> WordOdds:
        """Compute the ratios from all ``(words, is_trusted)`` rows in a single pass."""
        counts = sum_over_batches(
            examples.selectExpr("words", "is_trusted", _FOLD_SQL),
            _count_buckets,
            (2, 2, _N_BUCKETS),
        )
        n_rows, n_trusted = counts
        base_rate = n_trusted.sum(axis=1, keepdims=True) / n_rows.sum(
            axis=1, keepdims=True
        ).clip(1)
        return cls(
            ((n_trusted + _SHRINKAGE) / (base_rate * n_rows + _SHRINKAGE))
            .astype(np.float32)
            .ravel()
        )

    def added_to(self, features_df: DataFrame) -> DataFrame:
        """Map ``(doc_id, features, words)`` to ``(doc_id, features)``, appending ``N_WORD_FEATURES`` features.

        The new features are the mean log ratio of a text's words and how far the lowest ratio is below 1. Both are
        0 for a text with no words.
        """
        ratios = self.ratios

        def append_word_features(batch: pa.RecordBatch) -> Iterator[dict]:
            buckets, row_indices = _explode_buckets(batch)
            word_ratios = ratios[
                (1 - batch["half"].to_numpy())[row_indices] * _N_BUCKETS + buckets
            ]
            min_ratios = np.ones(len(batch), "f4")
            np.minimum.at(min_ratios, row_indices, word_ratios)
            mean_log_ratios = np.bincount(
                row_indices, np.log(word_ratios), len(batch)
            ) / np.bincount(row_indices, minlength=len(batch)).clip(1)
            base_features = (
                batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            )
            features = np.column_stack(
                [base_features, mean_log_ratios, 1 - min_ratios]
            ).astype(np.float32)
            yield {
                "doc_id": batch["doc_id"],
                "features": arrays.to_list_array(features),
            }

        input_df = features_df.selectExpr("doc_id", "features", "words", _FOLD_SQL)
        return map_batches(
            input_df, append_word_features, "doc_id long, features array<float>"
        )


def _explode_buckets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened buckets of all rows and the row index of each bucket."""
    data, offsets = arrays.concat_to_buffer(batch["words"])
    return np.frombuffer(data, "<u2"), np.arange(len(batch)).repeat(
        np.diff(offsets) // 2
    )


def _count_buckets(batch: pa.RecordBatch) -> np.ndarray:
    buckets, row_indices = _explode_buckets(batch)
    bins = batch["half"].to_numpy()[row_indices] * _N_BUCKETS + buckets
    trusted_bins = bins[batch["is_trusted"].to_numpy(zero_copy_only=False)[row_indices]]
    return np.array(
        [
            np.bincount(indices, minlength=2 * _N_BUCKETS).reshape(2, -1)
            for indices in (bins, trusted_bins)
        ]
    )
