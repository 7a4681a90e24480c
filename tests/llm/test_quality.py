"""Tests for rule-based quality filtering."""

from starsift.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    apply_quality_rules,
    evaluate_quality,
)
from tests.llm import brute_force
from tests.llm.corpus import FOOTER, make_docs_df, generate_text
from tests.support.results import assert_same_rows


def test_metrics_and_flags_for_edge_case_documents(session, odd_rows):
    expected = []
    for doc_id, text, _ in odd_rows:
        metrics = brute_force.quality_metrics(text)
        failed = metrics[0] < 50 or 2 * metrics[4] > metrics[0]
        boilerplate = [
            n
            for n, line in enumerate((text or "").split("\n"))
            if line in (FOOTER, generate_text("tail", 200))
        ]
        expected.append((doc_id, *metrics, boilerplate, failed, not failed))
    evaluated_df = evaluate_quality(make_docs_df(session, odd_rows))
    assert_same_rows(
        evaluated_df.select(
            "doc_id", *METRIC_COLUMNS, "boilerplate_lines", "base_failed", "kept"
        ),
        expected,
    )


def test_normalized_lines_are_counted_per_host_over_distinct_texts(spark):
    rules = QualityRules(min_words=1, max_line_documents=2, max_line_share=0.5)
    menus = ["Menu 1 of 20", "  MENU 7\tof 31", "menu 0 of 00\r"]
    above_limits = [
        (n, f"{menu}\n{generate_text(n, 9)}", None) for n, menu in enumerate(menus)
    ]
    at_count_limit = [
        (10 + n, f"{menus[0]}\n{generate_text(n, 9)}\n{menus[0]} ", "two")
        for n in range(2)
    ]
    at_share_limit = [
        (20 + n, f"{menus[0] * (n % 2)}\n{generate_text(n, 9)}", "half")
        for n in range(6)
    ]
    duplicates = [
        (30 + n, f"{menus[0]}\n{generate_text(0, 9)}", "copies") for n in range(5)
    ]
    evaluated_df = evaluate_quality(
        make_docs_df(
            spark, above_limits + at_count_limit + at_share_limit + duplicates
        ),
        rules,
    )
    assert_same_rows(
        evaluated_df.where("n_boilerplate_words > 0").select("doc_id"),
        [(0,), (1,), (2,)],
    )


def test_removes_boilerplate_and_drops_documents_with_too_little_text_left(spark):
    banner = generate_text("banner", 60)
    rows = [
        (n, f"{generate_text(n, 40)}\n{banner}\n{generate_text(-n, n)}")
        for n in range(17, 24)
    ]
    rows += [(n, f"{generate_text(n, n)}\n{FOOTER}") for n in range(45, 51)]
    docs_df = make_docs_df(
        spark, [*rows, (1, generate_text(1, 49)), (2, generate_text(2, 50)), (3, None)]
    )
    filtered_df = apply_quality_rules(docs_df)
    expected = {2: generate_text(2, 50), 50: generate_text(50, 50)} | {
        n: f"{generate_text(n, 40)}\n{generate_text(-n, n)}" for n in range(20, 24)
    }
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id", "text", "n_chars"),
        [(n, text, len(text)) for n, text in expected.items()],
    )


def test_frequent_line_is_boilerplate_despite_low_share_of_large_host(spark):
    above_limit = [
        (n, f"{generate_text('banner', 40)}\n{generate_text(n, 20)}", "large")
        for n in range(101)
    ]
    at_limit = [
        (n, f"{generate_text('quote', 40)}\n{generate_text(n, 20)}", "large")
        for n in range(200, 300)
    ]
    filler_rows = [(n, f"note {n}", "large") for n in range(1_000, 12_000)]
    evaluated_df = evaluate_quality(
        make_docs_df(spark, above_limit + at_limit + filler_rows)
    ).where("doc_id < 1000")
    expected = [(row[0], [0], False) for row in above_limit] + [
        (row[0], [], True) for row in at_limit
    ]
    assert_same_rows(
        evaluated_df.select("doc_id", "boilerplate_lines", "kept"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_docs_df(spark, [])).collect() == []
