"""Threshold overrides that make small inputs exercise the code paths for very large or skewed data."""

from contextlib import contextmanager

import pytest

TINY_LIMITS = {
    "skew.HOT_KEY_ROWS": 5,
    "bloom.MAX_WORDS": 8,
    "repeated_join.BUCKETED_ROWS": 1,
    "reviews.BROADCAST_ID_BYTES": 0,
    "sets.tiles.BLOCK_ROWS": 8,
    "sets.overlap.RARE_MEMBER_SETS": 2,
    "sets.overlap.MAX_HELD_MEMBERS": 5,
    "sets.overlap.LISTED_MEMBERS": 6,
    "sets.minhash.SHARD_MEMBERS": 4,
    "baskets.itemsets.TASK_BASKETS": 11,
    "graph.components.CONTRACT_EDGES": 5,
    "graph.paths.TASK_WORK": 40,
    "graph.paths.SLICE_ROOTS": 1,
    "graph.suggestions.HUB_DEGREE": 3,
    "recommend.content.MERGE_PROFILES": 3,
    "recommend.profile_tiles.BLOCK_PROFILES": 16,
    "recommend.profile_tiles.BLOCK_VISITORS": 4,
    "learning.text_stars.BROADCAST_STOPWORDS": 2,
}


@contextmanager
def tiny(enabled=True):
    with pytest.MonkeyPatch.context() as patch:
        for name, value in TINY_LIMITS.items() if enabled else ():
            patch.setattr(f"starsift.operators.{name}", value)
        yield
