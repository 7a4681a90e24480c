"""Zstandard text compression for shuffles. It shrinks prose by over half, versus a third for Spark's shuffle codec."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from starsift.llm.batches import select_columns, map_batches, split_batch


def packed(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with a compressed ``packed`` column."""
    passthrough_schema = df.drop("text").schema

    def compress(batch: pa.RecordBatch) -> Iterator[dict]:
        frames = map(
            zstandard.ZstdCompressor(1).compress,
            batch["text"].cast(pa.large_binary()).to_pylist(),
        )
        yield select_columns(batch, passthrough_schema.names) | {"packed": list(frames)}

    return map_batches(df, compress, f"{passthrough_schema.toDDL()}, packed binary")


def unpack_rows(df: DataFrame) -> DataFrame:
    """Replace the ``packed`` column with the decompressed ``text`` column."""
    passthrough_schema = df.drop("packed").schema

    def decompress(batch: pa.RecordBatch) -> Iterator[dict]:
        return (
            select_columns(chunk, [*passthrough_schema.names, "text"])
            for chunk in unpacked(batch)
        )

    return map_batches(
        df, decompress, f"{passthrough_schema.toNullable().toDDL()}, text string"
    )


def unpacked(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield chunks of the batch with a binary ``text`` column added, split by decompressed size to bound memory."""
    for chunk in split_batch(
        batch,
        [zstandard.frame_content_size(frame) for frame in batch["packed"].to_pylist()],
    ):
        texts = map(
            zstandard.ZstdDecompressor().decompress, chunk["packed"].to_pylist()
        )
        yield chunk.append_column("text", pa.array(texts, pa.large_binary()))
