"""Joins for iterative algorithms where one side stays the same across iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsift.operators.skew import HotKeys, shuffle_partitions
from starsift.workspace import materialize_bucketed

# Below this row count, reshuffling is faster than writing a bucketed table.
BUCKETED_ROWS = 500_000


class RepeatedJoin:
    """Repeatedly join a fixed DataFrame of ``n_rows`` rows to other DataFrames on the same join key.

    The fixed side has its ``hot`` keys salted and, if large enough, is materialized once as a sorted, bucketed
    table. Each join then shuffles only the other side.
    """

    def __init__(self, rows: DataFrame, on: str, hot: HotKeys, n_rows: int) -> None:
        self._on, self._hot = on, hot
        self._keys = [on, "_salt"] if hot else [on]
        rows = hot.deal(rows, on, "_salt") if hot else rows
        is_large = n_rows >= BUCKETED_ROWS
        self._rows = (
            materialize_bucketed(rows, self._keys, shuffle_partitions(rows))
            if is_large
            else rows
        )

    def to(self, other: DataFrame) -> DataFrame:
        """Return the inner join of the fixed side with ``other``."""
        other = self._hot.repeat(other, self._on, "_salt") if self._hot else other
        return self._rows.join(other, self._keys).drop("_salt")
