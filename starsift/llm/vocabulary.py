"""A byte-level BPE tokenizer, loaded from a ``tokenizers`` JSON file and broadcast to the executors."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.llm import arrays

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level tokenizers use to split text into words before applying BPE merges.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None = None, markers: Sequence[str] = ()
) -> Broadcast:
    """Broadcast the data needed by ``Vocabulary``, so executors do not need access to the tokenizer file.

    The broadcast is a few times the size of the file. ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in
    ``$TOKENIZER_DIR``. ``markers`` are added as special tokens with the next available ids. Raises ``ValueError``
    for unsupported tokenizer types.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(markers))
    config = json.loads(tokenizer.to_str())
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    if not _is_plain_byte_level(config):
        raise ValueError(
            "only byte-level BPE without a normalizer or a prefix space is supported"
        )

    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    merged_ids = [vocab[left + right] for left, right in config["model"]["merges"]]
    # Token ids can serve as tiktoken merge ranks if they follow the merge order and the merges reach every token.
    ids_are_ranks = merged_ids == sorted(merged_ids) and all(
        len(tokenizer.model.tokenize(token)) == 1 for token in vocab
    )
    char_map = _byte_level_char_map()
    ranks = {
        token.translate(char_map).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    return spark.sparkContext.broadcast(
        (ranks, special_tokens, ids_are_ranks, tokenizer.to_str())
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and config["normalizer"] is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _byte_level_char_map() -> dict[int, int]:
    """Map code points from U+0100 onward to the space and non-printable bytes they encode. Other bytes are literal."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=256))


class Vocabulary:
    """Executor-side encoder and decoder whose output matches the ``tokenizers`` library."""

    def __init__(self, broadcast: Broadcast) -> None:
        self._ranks, self._special, self._ranked, self._definition = broadcast.value
        id_to_bytes = {token_id: piece for piece, token_id in self._ranks.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._pieces = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )
        self.byte_lengths = np.diff(arrays.concat_to_buffer(self._pieces)[1])
        self.id_type = np.min_scalar_type(max(id_to_bytes))

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids, recognizing special tokens."""
        return np.array(self._ids(text, recognised="all"), self.id_type)

    def encode_plain(self, text: str) -> list[int]:
        """Encode text to token ids, treating special token strings as plain text."""
        return self._ids(text, recognised=set())

    def _ids(self, text: str, recognised: str | set) -> list[int]:
        # tiktoken is 8x faster, but its regex engine fails on runs of a million spaces, so a fallback is needed.
        if self._ranked:
            try:
                return self._fast.encode(
                    text, allowed_special=recognised, disallowed_special=()
                )
            except ValueError:
                pass
        self._general.encode_special_tokens = not recognised
        return self._general.encode(text, add_special_tokens=False).ids

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list, keeping special tokens. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
        data, offsets = arrays.concat_to_buffer(self._pieces.take(ids.flatten()))
        bounds = offsets[
            arrays.sizes_to_offsets(ids.value_lengths().fill_null(0))
        ].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]
