"""Text style features based on character classes, word lengths, and repetition.

Each feature is computed from the full text, independently of other rows, and ranges from 0 to about 1.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from starsift.llm import arrays

# Character classes by byte. Non-ASCII bytes count as lowercase, and unlisted bytes fall into a symbol class.
_CHAR_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t\n\v\f\r",
    b".,;:",
    b"!?",
    b"'\"()-",
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_TABLE = bytes(
    next(
        (n for n, chars in enumerate(_CHAR_CLASSES) if byte in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
# Lower bounds of the word length histogram bins, in bytes.
_WORD_LENGTH_BINS = (1, 2, 4, 6, 9, 13, 20)
# Decay scales of the text length features, in words: each feature is exp(-n_words / scale).
_TEXT_LENGTH_BINS = (10, 50, 250)
_N_REPETITION_FEATURES = 5

N_FEATURES = (
    _N_CHAR_CLASSES**2
    + len(_WORD_LENGTH_BINS)
    + len(_TEXT_LENGTH_BINS)
    + _N_REPETITION_FEATURES
)


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with ``N_FEATURES`` features per text. ``texts`` must not contain nulls."""
    word_lists, n_words = arrays.split_words(texts)
    words = word_lists.flatten()
    rows = np.arange(len(texts)).repeat(n_words)
    bin_by_length = (
        np.searchsorted(
            _WORD_LENGTH_BINS, np.arange(_WORD_LENGTH_BINS[-1] + 1), side="right"
        )
        - 1
    )
    length_bins = bin_by_length.take(pc.binary_length(words).to_numpy(), mode="clip")
    features = [
        _sqrt_class_frequencies(
            *_char_class_bigrams(texts), len(texts), _N_CHAR_CLASSES**2
        ),
        _sqrt_class_frequencies(rows, length_bins, len(texts), len(_WORD_LENGTH_BINS)),
        np.exp(-n_words[:, None] / _TEXT_LENGTH_BINS),
        *_word_repetition_ratios(words, rows, n_words),
        _repeated_line_ratio(texts),
        _compression_ratio(texts),
    ]
    return np.column_stack(features).astype(np.float32)


def _sqrt_class_frequencies(
    rows: np.ndarray, classes: np.ndarray, n_rows: int, n_classes: int
) -> np.ndarray:
    """Return per-row relative class frequencies, square-rooted so rare and common classes have similar variance."""
    counts = np.bincount(
        rows * n_classes + classes, minlength=n_rows * n_classes
    ).reshape(n_rows, n_classes)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _char_class_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and character class bigram ID of each byte. Each text has an implicit leading space."""
    data, offsets = arrays.concat_to_buffer(texts)
    classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
    prev_classes = np.insert(classes, 0, 0)
    prev_classes[offsets] = _CHAR_CLASS_TABLE[ord(" ")]
    return (
        np.arange(len(texts)).repeat(np.diff(offsets)),
        prev_classes[:-1] * _N_CHAR_CLASSES + classes,
    )


def _word_repetition_ratios(
    words: pa.Array, rows: np.ndarray, n_words: np.ndarray
) -> list[np.ndarray]:
    """Return per-row ratios of the most frequent word, duplicate words, and duplicate bigrams to the word count."""
    codes, uniques = pd.factorize(
        rows << 32 | words.dictionary_encode().indices.to_numpy()
    )
    top_word_counts = np.zeros(len(n_words), np.int64)
    np.maximum.at(
        top_word_counts, uniques >> 32, np.bincount(codes, minlength=len(uniques))
    )
    n_duplicate_words = n_words - np.bincount(uniques >> 32, minlength=len(n_words))
    n_duplicate_bigrams = np.bincount(
        rows[1:][pd.Index(codes[:-1] << 32 | codes[1:]).duplicated()],
        minlength=len(n_words),
    )
    return [
        count / n_words.clip(1)
        for count in (top_word_counts, n_duplicate_words, n_duplicate_bigrams)
    ]


def _repeated_line_ratio(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    rows = line_lists.value_parent_indices().to_numpy()
    lengths = pc.binary_length(lines).to_numpy()
    is_duplicate = pd.Index(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return np.bincount(rows, lengths * is_duplicate, len(texts)) / np.bincount(
        rows, lengths, len(texts)
    ).clip(1)


def _compression_ratio(texts: pa.Array) -> np.ndarray:
    compress = zstandard.ZstdCompressor(1).compress
    return np.array(
        [
            len(compress(text)) / (len(text) + 16)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )
