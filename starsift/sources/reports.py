"""Report writers.

Reports that scale with the input are never collected to a single node. Spark sorts the records and writes
them in parallel, and concatenating the part files in name order (``cat part-*``) yields the full report.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from starsift.sources.filesystem import create_text_file
from starsift.workspace import is_empty

# Section headings of the itemset report.
CANDIDATES_HEADING = "Candidates:\n"
FREQUENT_HEADING = "\n\nFrequent Itemsets:\n"
# A file name that sorts after Spark's numbered part files.
_LAST_PART_FILENAME = "part-end.txt"


def _mixed_type_array(*values: Column) -> Column:
    """Build a variant array that serializes to a JSON list of mixed types."""
    return array(*(value.cast("variant") for value in values))


def _format_quoted_ids(ids: Column | str) -> Column:
    """Format an array as ``'a', 'b'``."""
    return concat(lit("'"), array_join(ids, "', '"), lit("'"))


def _format_without_exponent(value: Column) -> Column:
    """Format a double >= 1 without the scientific notation that Spark uses for values >= 1e7."""
    decimal_str = regexp_replace(
        value.cast("decimal(38,9)").cast("string"), r"(\.\d+?)0*$", "$1"
    )
    return when(value < 1e7, value.cast("string")).otherwise(decimal_str)


def write_summary_report(summary: DataFrame, path: str) -> None:
    """Write the single-row review summary as a JSON object with keys A to E."""
    summary.select(
        col("n_reviews").alias("A"),
        col("n_in_year").alias("B"),
        col("n_users").alias("C"),
        transform(
            "top_users",
            lambda user: _mixed_type_array(user["user_id"], user["n_reviews"]),
        ).alias("D"),
        col("top_words").alias("E"),
    ).write.json(path)


def write_category_report(top_categories: DataFrame, path: str) -> None:
    """Write ranked ``(rank, category, avg_stars)`` rows as ``{"result": [[category, average], ...]}``."""
    sorted_rows = sort_array(collect_list(struct("rank", "category", "avg_stars")))
    result = transform(
        sorted_rows, lambda row: _mixed_type_array(row["category"], row["avg_stars"])
    )
    top_categories.agg(result.alias("result")).write.json(path)


def write_layout_report(
    review_counts: DataFrame, partition_sizes: Sequence[int], path: str
) -> None:
    """Write ``{"n_partitions": n, "n_items": [...], "result": [[business, count], ...]}``, one business per line."""
    header = f'{{"n_partitions": {len(partition_sizes)}, "n_items": {json.dumps(partition_sizes)}, "result": ['
    is_last = col("business_id") == review_counts.agg(F.max("business_id")).scalar()
    entry = to_json(_mixed_type_array(col("business_id"), col("n_reviews")))
    entries = review_counts.select(
        lit(1).alias("part"),
        "business_id",
        concat(entry, when(is_last, "").otherwise(",")).alias("line"),
    )
    header_and_footer = review_counts.sparkSession.sql(
        "VALUES (0, '', :opening), (2, '', ']}')", {"opening": header}
    )
    entries.union(header_and_footer).orderBy("part", "business_id").select(
        "line"
    ).write.text(path)


def write_itemset_report(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write the candidate and frequent itemsets, one line per itemset size, e.g. ``('1', '2'),('1', '3')``.

    Line length is unbounded, so each itemset is written as a separate record. A record is prefixed with the
    separator from the previous itemset, and its closing parenthesis serves as the record terminator.
    """
    itemsets = candidates.selectExpr("0 AS section", "size", "itemset").union(
        frequent.selectExpr("1", "size", "itemset")
    )
    line_starts = itemsets.groupBy("section", "size").agg(
        F.min("itemset").alias("itemset"), lit(True).alias("starts")
    )
    separator = (
        when(isnull("starts"), ",")
        .when(col("size") > 1, "\n\n")
        .when(col("section") == 0, CANDIDATES_HEADING)
        .otherwise(FREQUENT_HEADING)
    )
    # Safe to broadcast: an itemset of size n implies 2^n subsets, so there are at most a few dozen lines.
    records = itemsets.join(broadcast(line_starts), itemsets.columns, "left").orderBy(
        *itemsets.columns
    )
    records.select(
        concat(separator, lit("("), _format_quoted_ids("itemset"))
    ).write.text(path, lineSep=")")
    if is_empty(frequent):
        headings = (
            CANDIDATES_HEADING if is_empty(candidates) else ""
        ) + FREQUENT_HEADING
        create_text_file(
            frequent.sparkSession, f"{path}/{_LAST_PART_FILENAME}", headings
        )


def write_community_report(members: DataFrame, path: str) -> None:
    """Write ``(position, id, is_first)`` rows as one line per position, e.g. ``'a', 'b', 'c'``.

    Line length is unbounded, so each member is written as a separate record terminated by its closing quote.
    """
    prefix = (
        when(~col("is_first"), ", '").when(col("position") > 1, "\n'").otherwise("'")
    )
    members.orderBy("position", "id").select(concat(prefix, "id")).write.text(
        path, lineSep="'"
    )
    if not is_empty(members):
        create_text_file(members.sparkSession, f"{path}/{_LAST_PART_FILENAME}", "\n")


def write_betweenness_report(scores: DataFrame, path: str) -> None:
    """Write one line per edge, e.g. ``('a', 'b'), 4.0``, in descending order of betweenness."""
    line = concat(
        lit("("),
        _format_quoted_ids(array("src", "dst")),
        lit("), "),
        _format_without_exponent(col("betweenness")),
    )
    scores.orderBy(desc("betweenness"), "src", "dst").select(line).write.text(path)
