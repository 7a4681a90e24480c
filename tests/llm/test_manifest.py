"""Tests for Merkle manifests against an in-memory reference. All changes to the dataset copies are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit

from starsift.llm.manifest import (
    Manifest,
    build_manifest,
    build_inclusion_proofs,
    verify_documents,
)
from tests.llm.brute_force import leaf_digest, merkle_proofs, sha256
from tests.llm.corpus import make_docs_df
from tests.support.results import assert_same_rows

FIELDS = ("doc_id", "source", "text")


def make_manifest_docs_df(spark, rows):
    return make_docs_df(spark, rows).withColumns(
        {name: lit(name) for name in ("tree", "leaf", "rank", "run", "id")}
    )


def reference_proofs(rows, fan_out):
    return merkle_proofs(
        [
            (source, doc_id, leaf_digest(doc_id, source, text))
            for doc_id, text, source in rows
        ],
        fan_out,
    )


def test_edge_case_proofs_match_reference_and_verify(session, odd_rows):
    rows = odd_rows + [
        (200 + n, "lone", source)
        for n, source in enumerate(["é", "Z", "\uffff", "😀", "+", "-"])
    ]
    docs_df = make_manifest_docs_df(session, rows)
    manifest = build_manifest(docs_df, FIELDS, fan_out=3)
    root, proofs = reference_proofs(rows, 3)
    assert manifest.root == root
    assert_same_rows(
        verify_documents(docs_df, manifest),
        [(*proof, root, root, True) for proof in proofs],
    )


@pytest.mark.parametrize("sizes", [[1], [17], [1] * 17, [16, 257, 1, 2]], ids=str)
def test_proofs_match_reference_at_fan_out_boundaries(spark, sizes):
    rows = [
        (1000 * n + i, "text", f"source{n}")
        for n, size in enumerate(sizes)
        for i in range(size)
    ]
    manifest = build_manifest(make_manifest_docs_df(spark, rows), FIELDS)
    root, proofs = reference_proofs(rows, 16)
    assert manifest.root == root
    assert_same_rows(build_inclusion_proofs(manifest), proofs)


def test_node_spanning_huge_rank_range_is_not_replicated_per_leaf_group(spark):
    rows = [(n, "text", f"source{n // 20}") for n in range(40)]
    manifest = build_manifest(make_manifest_docs_df(spark, rows), FIELDS)
    widened_nodes_df = manifest.nodes.withColumn(
        "high", expr(f"IF(high = 40, {10**12}, high)")
    )
    assert_same_rows(
        build_inclusion_proofs(replace(manifest, nodes=widened_nodes_df)),
        reference_proofs(rows, 16)[1],
    )


def test_root_matches_hand_computed_value(spark):
    manifest = build_manifest(
        make_manifest_docs_df(spark, [(10, "é", "s"), (9, "", "s"), (-1, None, None)]),
        FIELDS,
    )
    assert manifest.root == sha256(
        sha256("2:-1--") + sha256(sha256("1:91:s0:") + sha256("2:101:s2:é"))
    )


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(n, f"Text {n}", f"source{n % 2}") for n in range(6)]
    build_manifest(make_manifest_docs_df(spark, rows), FIELDS, fan_out=2).save(
        str(tmp_path)
    )
    modified_rows = [
        rows[0],
        (1, "text 1", "source1"),
        (2, "Text 2", "source1"),
        rows[4],
        rows[5],
        rows[5],
        (9, "New", None),
    ]
    result_df = verify_documents(
        make_manifest_docs_df(spark, modified_rows), Manifest.load(spark, str(tmp_path))
    )
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "leaf IS NOT NULL", "folded_root IS NOT NULL", "verified"
        ),
        [(n, True, True, n not in (1, 2)) for n in (0, 1, 2, 4, 5)]
        + [(3, True, False, False), (5, False, False, False), (9, False, False, False)],
    )


def test_empty_input_returns_empty_manifest(spark):
    manifest = build_manifest(make_manifest_docs_df(spark, []), FIELDS)
    assert (
        manifest.root is None
        and verify_documents(make_manifest_docs_df(spark, []), manifest).collect() == []
    )
