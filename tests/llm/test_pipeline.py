"""End-to-end tests for the corpus pipeline, from documents to tokens."""

import hashlib
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from starsift.llm.tables import store
from starsift.workspace import get_shared_dir
from tests.llm.corpus import CONFLICTING_COLUMNS, FOOTER, make_docs_df, generate_text
from tests.support.results import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 12)


def write_tables(spark, data_dir, rows):
    make_docs_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_docs_df(spark, [(1, BENCHMARK_ITEM)]).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_cleans_up_intermediate_data(spark, tmp_path):
    lines = [generate_text(f"line{n}", 60) for n in range(5)]
    clean_texts = {n: generate_text(n, 60) for n in range(1, 9)} | {
        20: generate_text("near", 3000),
        40: "\n".join(lines),
    }
    rows = [(n, f"{text}\n{FOOTER}") for n, text in clean_texts.items()]
    rows += [
        (10, "too short"),
        (11, f"{clean_texts[1]}!\n{generate_text(11, 90)}"),
        (21, clean_texts[20] + " with more"),
    ]
    rows += [
        (12, f"{clean_texts[2]}\n{generate_text(12, 30)}"),
        (13, f"{generate_text(13, 45)}\n{FOOTER}"),
        (30, f"{generate_text(30, 50)} {BENCHMARK_ITEM}"),
    ]
    rows += [(41, clean_texts[40].replace(lines[2], f"{lines[2]} reworded"))]
    data_dir = write_tables(spark, tmp_path, rows)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.glob("*/*"))
    tokens_df = corpus_pipeline.run(spark, data_dir)
    expected = [
        (n, hashlib.sha256(text.encode()).hexdigest())
        for n, text in (clean_texts | {11: generate_text(11, 90)}).items()
    ]
    assert_same_rows(tokens_df.select("doc_id", "decoded_sha256"), expected)
    assert len(set(shared_dir.glob("*/*")) - paths_before) == 1


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 4),
        ("line_dedup", 7),
        ("near_dedup", 4),
        ("decontamination", 6),
        ("tokenization", 7),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, n_rows):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, None, None),
        (None, f"{BENCHMARK_ITEM} {generate_text(0, 50)}", None),
    ]
    rows += [(3, generate_text(3, 60), "host")] * 2 + [
        (4, generate_text(4, 200_000), "host")
    ]
    data_dir = write_tables(spark, tmp_path, [])
    docs_df = make_docs_df(spark, rows)
    result_df = store(dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir))
    assert result_df.count() == n_rows
    if name != "tokenization":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.select(CONFLICTING_COLUMNS).distinct().collect() == [
            tuple(CONFLICTING_COLUMNS)
        ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
