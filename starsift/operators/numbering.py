"""Dictionary-encode ids as integers for jobs that shuffle them repeatedly.

Ids are long and random, so they compress poorly and dominate the size of a narrow row. The encoding is
order-preserving, so comparisons and tie-breaking are unchanged.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.operators.ranking import with_row_numbers
from starsift.operators.skew import HotKeys
from starsift.workspace import get_cached_row_count


class IdEncoding:
    """A mapping from ids to integer codes.

    ``counts`` has one row per ``id`` with its row count ``n``, and ``at_most`` is an optional upper bound on ``n``.
    ``table`` is ``counts`` with the code added as the column ``number``.
    """

    def __init__(self, counts: DataFrame, at_most: int | None = None) -> None:
        self.table = with_row_numbers(counts, ["id"], "number")
        self._at_most = at_most

    @classmethod
    def of(cls, column: str, *tables: DataFrame) -> IdEncoding:
        """Build an encoding from the non-null values of ``column`` in all ``tables`` that contain it."""
        ids = reduce(
            DataFrame.union,
            (table.select(column) for table in tables if column in table.columns),
        )
        row_counts = [get_cached_row_count(table) for table in tables]
        return cls(
            ids.dropna().groupBy(column).count().toDF("id", "n"),
            None if None in row_counts else sum(row_counts),
        )

    @cached_property
    def hot_ids(self) -> HotKeys:
        """The skewed ids, which have too many rows for a single task."""
        return HotKeys.from_counts(self.table, "id", "n", self._at_most)

    @cached_property
    def hot_numbers(self) -> HotKeys:
        """The integer codes of the ``hot_ids``."""
        return HotKeys.from_counts(self.table, "number", "n", self._at_most)

    def encode(
        self, df: DataFrame, *columns: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Replace the ids in ``columns`` with their integer codes. Null and unknown ids become null.

        Pass ``hot`` to supply the hot keys of a table whose rows are not included in the counts.
        """
        return self._replace(
            df, columns, "id", "number", self.hot_ids if hot is None else hot
        )

    def decode(
        self, df: DataFrame, *columns: str, hot: HotKeys | None = None
    ) -> DataFrame:
        """Replace the integer codes in ``columns`` with their ids. See ``encode`` for ``hot``."""
        return self._replace(
            df, columns, "number", "id", self.hot_numbers if hot is None else hot
        )

    def _replace(
        self,
        df: DataFrame,
        columns: tuple[str, ...],
        from_col: str,
        to_col: str,
        hot: HotKeys,
    ) -> DataFrame:
        for column in columns:
            joined = hot.join(
                df,
                self.table.select(from_col, to_col).toDF(column, "_new"),
                column,
                "left",
            )
            df = joined.withColumn(column, col("_new")).select(df.columns)
        return df


class PairEncoding:
    """Separate integer encodings for the ``user_id`` and ``business_id`` columns of the given tables."""

    def __init__(self, *tables: DataFrame) -> None:
        self.users = IdEncoding.of("user_id", *tables)
        self.businesses = IdEncoding.of("business_id", *tables)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace ``user_id`` and ``business_id`` with their integer codes."""
        return self.businesses.encode(self.users.encode(df, "user_id"), "business_id")

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the original ``user_id`` and ``business_id`` from their integer codes."""
        return self.businesses.decode(self.users.decode(df, "user_id"), "business_id")
