"""Per-user baskets of businesses in Spark's keyed state, so a micro-batch reads only the baskets of its own users."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Maximum number of businesses stored in state per user. Does not affect results.
STATE_BUSINESSES = 10_000


def update_baskets(visits: DataFrame) -> DataFrame:
    """Turn a stream of distinct visits into ``(user_id, business_id, is_new, overflows)``.

    Each batch gives its own visits, which are new, and those that the state holds of the same users. From the
    batch on that would take a user past ``STATE_BUSINESSES``, all their new visits overflow: they are given
    once, and the caller must keep them. That does not depend on the order of rows, so a retry decides alike.
    """
    max_basket_size = STATE_BUSINESSES

    def update_basket(
        key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def build_output(
            business_ids: list[str], n_existing: int, overflows: bool
        ) -> pd.DataFrame:
            flags = {
                "is_new": np.arange(len(business_ids)) >= n_existing,
                "overflows": overflows,
            }
            return pd.DataFrame(
                {
                    "user_id": key[0],
                    "business_id": np.array(business_ids, object),
                    **flags,
                }
            )

        existing_ids, is_full = state.get if state.exists else ([], False)
        new_ids = []
        for chunk in chunks:
            new_ids += chunk["business_id"].tolist()
            is_full = is_full or len(existing_ids) + len(new_ids) > max_basket_size
            if is_full:
                yield build_output(new_ids, 0, True)
                new_ids = []
        state.update((existing_ids + new_ids, is_full))
        yield build_output(existing_ids + new_ids, len(existing_ids), False)

    return visits.groupBy("user_id").applyInPandasWithState(
        update_basket,
        "user_id string, business_id string, is_new boolean, overflows boolean",
        "businesses array<string>, full boolean",
        "update",
        GroupStateTimeout.NoTimeout,
    )
