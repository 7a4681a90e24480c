"""Depth-first Eclat mining of a low-support prefix's baskets within a single task (Zaki, 2000)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

_BATCH_ROWS = 10_000


def _mine_frequent_supersets(
    prefix: list, item_bitsets: list[tuple], min_support: int, max_size: float
) -> Iterator[tuple[list, int]]:
    """Yield the frequent extensions of ``prefix``. ``item_bitsets`` pairs each item with a bitset of its baskets."""
    frequent = [
        (item, bits) for item, bits in item_bitsets if bits.bit_count() >= min_support
    ]
    while frequent and len(prefix) < max_size:
        item, bits = frequent.pop()
        itemset = sorted([*prefix, item])
        yield itemset, bits.bit_count()
        yield from _mine_frequent_supersets(
            itemset,
            [(other_item, bits & other_bits) for other_item, other_bits in frequent],
            min_support,
            max_size,
        )


def mine_tails(
    batches: Iterable[pa.RecordBatch], min_support: int, max_size: float
) -> Iterator[pa.RecordBatch]:
    """Map ``(itemset, tails)`` rows to ``(itemset, support)`` rows for all their frequent extensions."""

    def iter_extensions(batch: pa.RecordBatch) -> Iterator[tuple[list, int]]:
        for prefix, tails in zip(batch["itemset"], batch["tails"], strict=True):
            item_bitsets = defaultdict(int)
            for basket_index, tail in enumerate(tails.as_py()):
                for item in tail:
                    item_bitsets[item] |= 1 << basket_index
            yield from _mine_frequent_supersets(
                prefix.as_py(), list(item_bitsets.items()), min_support, max_size
            )

    for batch in batches:
        extensions = iter_extensions(batch)
        while rows := list(islice(extensions, _BATCH_ROWS)):
            itemsets, supports = zip(*rows, strict=True)
            yield pa.record_batch(
                {
                    "itemset": pa.array(itemsets, batch["itemset"].type),
                    "support": supports,
                }
            )
