"""Parse a business's comma-separated category list into tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, split, transform

from starsift.functions.text import trimmed


def listed_tags(categories: Column | str) -> Column:
    """Split into trimmed tags, preserving order, empty tags and duplicates. Null input returns null."""
    return transform(split(categories, ","), trimmed)


def distinct_tags(categories: Column | str) -> Column:
    """Return the distinct non-empty tags. Null input returns null."""
    return array_distinct(array_remove(listed_tags(categories), ""))
