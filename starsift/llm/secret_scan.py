"""Detect credentials in text using regex patterns and randomness scores, in a single pass with no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starsift.llm.character_models import CharacterModels
from starsift.llm.documents import bind_once, text_or_empty

# Regex for each kind of secret, in tie-break order. The last only generates candidates for the models to score.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}",
}
# Minimum length of the value in an ``assign`` match.
MIN_ASSIGNED_CHARS = 12
# Minimum distinct characters in a ``random`` match. Excludes separator lines and padding, which also look
# unlike identifiers to the models.
MIN_DISTINCT_CHARS = 8


def find_secrets(
    docs: DataFrame, models: CharacterModels, min_score: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, findings)`` for each row.

    A finding has ``kind``, ``start`` and ``end`` (code point offsets of the full match, end exclusive) and the
    model ``score`` of its secret value. Findings are sorted by start and then kind. Fixed-pattern findings
    are reported regardless of score and may overlap. A ``random`` finding is reported if it scores above
    ``min_score`` and is not contained in the previous finding.

    Null or empty text has no findings. Rows are scanned independently, so null IDs and duplicates have no
    effect. Other columns are ignored, empty input returns no rows, and texts are never truncated.
    """

    def score_match(match: Column) -> Column:
        return struct(
            match["kind"],
            match["start"],
            match["end"],
            models.score(match["secret"]).alias("score"),
        )

    def drop_contained(findings: Column) -> Column:
        def is_contained(finding: Column, i: Column) -> Column:
            return (
                (finding["kind"] == "random")
                & (i > 0)
                & (get(findings, i - 1)["end"] >= finding["end"])
            )

        return F.filter(findings, lambda finding, i: ~is_contained(finding, i))

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    matches = sort_array(
        concat(*(_find_matches(col("text"), kind) for kind in SECRET_PATTERNS))
    )
    scored = transform(matches, score_match).cast(
        "array<struct<kind: string, start: int, end: int, score: double>>"
    )
    findings = F.filter(
        scored,
        lambda finding: (finding["kind"] != "random") | (finding["score"] > min_score),
    )
    return texts.select("doc_id", bind_once(findings, drop_contained).alias("findings"))


def _find_matches(text: Column, kind: str) -> Column:
    """Return the leftmost non-overlapping matches of one kind, with offsets derived from match and gap lengths."""
    pattern = lit(SECRET_PATTERNS[kind])
    rank = list(SECRET_PATTERNS).index(kind)

    def build_match_struct(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, SECRET_PATTERNS[kind], 2)
            if kind == "assign"
            else match
        )
        fields = dict(
            start=end - length(match),
            rank=lit(rank),
            end=end,
            kind=lit(kind),
            secret=secret,
        )
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_offsets(matches: Column) -> Column:
        gaps = when(
            F.size(matches) > 0, F.slice(split(text, pattern), 1, F.size(matches))
        ).otherwise(matches)
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches, _prefix_sums(strides, F.size(matches)), build_match_struct
        )

    candidates = bind_once(regexp_extract_all(text, pattern, 0), add_offsets)
    if kind == "assign":
        return F.filter(
            candidates, lambda match: length(match["secret"]) >= MIN_ASSIGNED_CHARS
        )
    if kind == "random":
        return F.filter(
            candidates,
            lambda m: F.size(array_distinct(split(m["secret"], "")))
            >= MIN_DISTINCT_CHARS,
        )
    return candidates


def _prefix_sums(values: Column, size: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending to an array would be quadratic in the match count."""

    def add_shifted(sums: Column, step: Column) -> Column:
        shift = F.pow(2, step).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - shift), lit(0))
        )

    return aggregate(sequence(lit(0), floor(log2(size + 1))), values, add_shifted)
