"""License notice detection by diagonal voting, using only built-in DataFrame functions.

Every word k-gram that a document shares with a template votes for a *diagonal*: its position in the document
minus its position in the template. An unedited notice puts all votes on one diagonal, and each inserted or
deleted word shifts the remaining votes to an adjacent one. Diagonals are merged into bands, up to the width that
the minimum score allows for the template, and the document's words in each band are compared with the template.

One edit changes at most k of a notice's k-grams, which gives a lower bound on the votes in the band of any notice
that reaches the minimum score (Ukkonen, 1992). Each template uses the largest k for which that bound is positive.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    transform,
)

from starsift.llm.documents import (
    DOC_KEY_COLUMNS,
    keyed_texts,
    bind_once,
    normalized_words,
)
from starsift.llm.license_templates import TEMPLATES, LicenseTemplate
from starsift.llm.tables import store
from starsift.operators.bloom import apply_bloom_filter
from starsift.operators.ranking import top_k_per_group

NGRAM_SIZE = 3
# Broadcast the templates if their total word count is at most this; otherwise use a shuffle join.
BROADCAST_WORDS = 1_000_000
# Floating-point tolerance, so that rounding does not reject a score exactly at the threshold.
_EPSILON = 1e-9


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Detect licenses and return ``(doc_id, n_words, matches)`` for each row.

    A match has ``start`` and ``end`` (zero-based indices into ``normalized_words``, end exclusive), ``label``,
    ``is_phrase`` and ``score``. The score is one minus the word-level edit distance between span and template,
    normalized by the length of the longer. Every occurrence of a phrase is a match. A notice matches its
    highest-scoring span (the shortest on a tie) and must reach ``min_score``. Where notices and names overlap, only
    the one that accounts for the most words is kept, with ties going to the earlier template.

    A null or empty text has no words. Rows with null ids are scanned normally, and duplicate rows get identical
    results. Other columns are ignored, empty input returns no rows, and texts are never truncated.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    texts = keyed_texts(docs)
    template_table = store(
        _build_template_table(docs.sparkSession, templates, min_score)
    )
    scanned = store(_scan_for_votes(texts, template_table))
    votes = (
        scanned.where("template IS NOT NULL")
        .drop("doc_id", "n_words")
        .distinct()
        .repartition(*DOC_KEY_COLUMNS)
    )
    bands = _attach_band_words(_merge_diagonals(votes), texts)
    matches = _resolve_overlapping_matches(_verify_bands(bands, template_table))
    doc_matches = matches.groupBy(DOC_KEY_COLUMNS).agg(
        expr("sort_array(collect_list((start, end, label, is_phrase, score))) matches")
    )
    results = scanned.where("template IS NULL").join(
        store(doc_matches), DOC_KEY_COLUMNS, "left"
    )
    return results.selectExpr(
        "doc_id", "n_words", "coalesce(matches, array()) AS matches"
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_score: float
) -> DataFrame:
    templates_json = json.dumps(
        [
            {"template": template_id, **template._asdict()}
            for template_id, template in enumerate(templates)
        ]
    )
    schema = "array<struct<template: int, label: string, text: string, is_phrase: boolean, is_name: boolean>>"
    table = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )
    table = (
        table.withColumn("wording", normalized_words(col("text")))
        .where("size(wording) > 0")
        .drop("text")
    )
    table = table.selectExpr(
        "*",
        "size(wording) AS extent",
        f"if(is_phrase OR is_name, 1D, {min_score}D) AS min_score",
    )
    # Insertions lengthen the span, so a notice tolerates more insertions than any other type of edit.
    table = table.selectExpr(
        "*", f"int(extent / min_score + {_EPSILON}) - extent AS drift"
    )

    def min_votes_sql(width: str) -> str:
        intact_ngrams = (
            f"n - {width} + 1 - {width} * int(n * (1 - min_score) + {_EPSILON})"
        )
        return f"array_min(transform(sequence(extent, extent + drift), n -> {intact_ngrams}))"

    width_sql = f"coalesce(array_max(filter(sequence(1, {NGRAM_SIZE}), k -> {min_votes_sql('k')} > 0)), 1) AS width"
    return table.selectExpr("*", width_sql).selectExpr(
        "*", f"{min_votes_sql('width')} AS least_votes"
    )


def _scan_for_votes(texts: DataFrame, template_table: DataFrame) -> DataFrame:
    """Return the n-gram votes, plus one marker row with a null ``template`` for each input row."""
    widths, n_template_words = template_table.agg(
        collect_set("width"), expr("coalesce(sum(extent), 0)")
    ).first()

    def ngram_hash_sql(words: str, position: str, width: int | str) -> str:
        parts = (
            f"if({shift} < {width}, get({words}, {position} + {shift}), NULL)"
            for shift in range(NGRAM_SIZE)
        )
        return f"xxhash64({width}, {', '.join(parts)})"

    template_ngrams = template_table.selectExpr(
        "*", "explode(sequence(0, extent - width)) AS offset"
    ).selectExpr(
        f"{ngram_hash_sql('wording', 'offset', 'width')} AS gram",
        "template",
        "offset",
        "extent",
        "drift",
        "least_votes",
    )
    if n_template_words <= BROADCAST_WORDS:
        template_ngrams = broadcast(template_ngrams)

    hash_exprs = [
        ngram_hash_sql("words", "place", width)
        for width in sorted(widths) or [NGRAM_SIZE]
    ]
    with_row_marker = f"if(place > 0, array({', '.join(hash_exprs)}), array(NULL, {', '.join(hash_exprs)}))"
    texts = texts.select(
        "doc_id", *DOC_KEY_COLUMNS, normalized_words(col("text")).alias("words")
    )
    doc_ngrams = texts.selectExpr(
        "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS place"
    ).selectExpr(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "bigint(size(words)) AS n_words",
        "place",
        f"explode({with_row_marker}) AS gram",
    )
    return (
        doc_ngrams.join(template_ngrams, "gram", "left")
        .where("gram IS NULL OR template IS NOT NULL")
        .drop("gram")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Return the maximal bands with enough votes, each from a ``low`` to a ``high`` diagonal at most ``drift`` apart.

    A band's first and last votes give initial estimates of ``start`` and ``end``. Any notice in the band lies within
    the ``reach`` words starting at ``origin``.
    """
    group_columns = (*DOC_KEY_COLUMNS, "template", "extent", "drift", "least_votes")
    diagonals = votes.groupBy(*group_columns, expr("place - offset AS diagonal"))
    diagonals = diagonals.agg(
        count("*").alias("n"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
    )
    # A band fits in the cell of its lowest diagonal plus the next cell, which bounds the list collected per row.
    cell_sql = "floor(diagonal / (drift + 1))"
    cells = diagonals.withColumn(
        "cell", expr(f"explode(array({cell_sql} - 1, {cell_sql}))")
    )
    cells = cells.groupBy(*group_columns, "cell").agg(
        expr("collect_list((diagonal, n, first, last)) AS near")
    )
    bands = cells.selectExpr(
        "*", f"explode(filter(near.diagonal, diagonal -> {cell_sql} = cell)) AS low"
    )
    bands = bands.withColumn(
        "near",
        expr(
            "filter(near, one -> one.diagonal >= low AND one.diagonal <= low + drift)"
        ),
    )
    bands = bands.where("reduce(near.n, 0L, (total, n) -> total + n) >= least_votes")
    bands = bands.withColumn("high", array_max("near.diagonal"))
    return top_k_per_group(
        bands, [*DOC_KEY_COLUMNS, "template", "high"], ["low"], 1
    ).selectExpr(
        *(*DOC_KEY_COLUMNS, "template", "low", "high"),
        "array_min(transform(near, one -> (one.first AS offset, one.diagonal AS at))).at AS start",
        "array_max(transform(near, one -> (one.last AS offset, one.diagonal AS at))).at + extent AS end",
        "greatest(low - drift, 0) AS origin",
        "high + drift + extent - greatest(low - drift, 0) AS reach",
    )


def _attach_band_words(bands: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the document ``words`` in each band's range. A Bloom filter avoids shuffling texts that have no band."""
    doc_bands = store(
        bands.groupBy(DOC_KEY_COLUMNS).agg(
            collect_list(struct(bands.drop(*DOC_KEY_COLUMNS).columns)).alias("bands")
        )
    )
    candidate_docs = (
        apply_bloom_filter(
            texts.select(*DOC_KEY_COLUMNS, "text"), doc_bands, "doc_hash"
        )
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(doc_bands, DOC_KEY_COLUMNS)
    )

    def slice_band_words(words: Column) -> Column:
        return transform(
            "bands",
            lambda band: band.withField(
                "words", F.slice(words, band.origin + 1, band.reach)
            ),
        )

    return candidate_docs.select(
        *DOC_KEY_COLUMNS,
        inline(bind_once(normalized_words(col("text")), slice_band_words)),
    )


def _verify_bands(bands: DataFrame, template_table: DataFrame) -> DataFrame:
    """Return each band's highest-scoring span if it reaches ``min_score``.

    Each word is encoded as one character, so that ``levenshtein`` computes the word-level edit distance.

    Every candidate start is evaluated with the estimated end, and every candidate end with the estimated start.
    This gives a lower bound on the distance of any other span: moving an endpoint by one word changes the distance
    by at most one, and the alignments of nested spans cross, so their suffixes can be swapped. The exact distance
    is computed only for spans that could still be the best.
    """

    def encode_words_sql(words: str) -> str:
        code_points = f"transform({words}, word -> lpad(hex(65536 + array_position(wording, word)), 8, '0'))"
        return f"decode(unhex(array_join({code_points}, '')), 'UTF-32')"

    def distance_sql(start: str, end: str) -> str:
        return f"levenshtein(substring(seen, {start} - origin + 1, {end} - {start}), wanted)"

    def score_sql(start: str, end: str, n_edits: str) -> str:
        return f"1D - {n_edits} / greatest({end} - {start}, extent)"

    def span_sql(start: str, end: str, n_edits: str) -> str:
        return f"({score_sql(start, end, n_edits)} AS score, {start} - {end} AS shortness, {start} AS start, {end} AS end)"

    def candidate_endpoints_sql(estimate: str, offset: str, n_edits: str) -> str:
        first = f"least({estimate}, greatest(low + {offset} - slack, origin))"
        last = f"greatest({estimate}, least(high + {offset} + slack, limit))"
        return f"transform(if(suggested = 0, array(), sequence({first}, {last})), at -> (at AS at, {n_edits} AS n))"

    spans = bands.join(template_table, "template").selectExpr(
        "*",
        f"{encode_words_sql('words')} seen",
        f"{encode_words_sql('wording')} wanted",
    )
    spans = spans.withColumn("limit", expr("origin + size(words)"))
    spans = spans.withColumn("start", expr("least(greatest(start, origin), limit - 1)"))
    spans = spans.withColumn("end", expr("greatest(least(end, limit), start + 1)"))
    spans = spans.withColumn("suggested", expr(distance_sql("start", "end")))
    # A better span has at most ``slack`` edits, so its endpoints are within ``slack`` of a vote's diagonal.
    slack = "least(int(ceil(suggested / min_score)), drift) AS slack"
    spans = spans.selectExpr(
        "*",
        slack,
        f"greatest({score_sql('start', 'end', 'suggested')}, min_score) AS to_beat",
    )
    # Use generators so that these expressions are not re-evaluated at every reference.
    starts = candidate_endpoints_sql("start", "0", distance_sql("at", "end"))
    ends = candidate_endpoints_sql("end", "extent", distance_sql("start", "at"))
    spans = spans.selectExpr(
        "*", f"inline(array(({starts} AS starts, {ends} AS ends)))"
    )

    crossing_bound = "if((a.at - start) * (b.at - end) <= 0, a.n + b.n - suggested, 0)"
    lower_bound = f"greatest(a.n - abs(b.at - end), b.n - abs(a.at - start), abs(b.at - a.at - extent), {crossing_bound})"
    viable_ends = f"filter(ends, b -> b.at > a.at AND {score_sql('a.at', 'b.at', lower_bound)} + {_EPSILON} >= to_beat)"
    scored_spans = f"transform({viable_ends}, b -> {span_sql('a.at', 'b.at', distance_sql('a.at', 'b.at'))})"
    best_span = f"greatest(array_max(transform(starts, a -> array_max({scored_spans}))), {span_sql('start', 'end', 'suggested')})"
    spans = spans.selectExpr(
        *DOC_KEY_COLUMNS,
        "template",
        "label",
        "is_phrase",
        "min_score",
        "extent",
        f"inline(array({best_span}))",
    )
    return spans.where(f"score + {_EPSILON} >= min_score")


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    position_window = Window.partitionBy(*DOC_KEY_COLUMNS, "is_phrase").orderBy(
        "start", "template", "end"
    )
    max_previous_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn("is_apart", col("start") >= max_previous_end)
    matches = matches.withColumn("cluster", count_if("is_apart").over(position_window))
    rank_order = (
        expr("extent * (2 * score - 1)").desc(),
        "template",
        desc("shortness"),
        "start",
    )
    rank_window = Window.partitionBy(*DOC_KEY_COLUMNS, "is_phrase", "cluster").orderBy(
        *rank_order
    )
    return matches.withColumn("rank", row_number().over(rank_window)).where(
        "is_phrase OR rank = 1"
    )
