import random

import numpy as np
import pytest

from citeloom.llm import queries
from citeloom.llm.quality import assess_quality, fit_quality_model
from citeloom.llm.trees import BoostingParams, fit_forest
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_ids,
    generate_text,
    sample_rows,
)
from tests.support.sessions import assert_same_rows

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def undecided(spark):
    return fit_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def wavy():
    """Generate features and labels that trend up with feature 0 and down with feature 1, but not monotonically."""
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    positive_prob = (
        0.5
        + 0.3 * (features[:, 0] - features[:, 1])
        + 0.2 * np.sin(14 * features).prod(axis=1)
    )
    return features, rng.random(4000) < positive_prob


def test_query_matches_reference_statistics(spark, data_root):
    result = (
        queries.document_quality(spark, str(data_root / "sf0.01"))
        .select("doc_id", *BASE_STAT_COLUMNS, "kept")
        .collect()
    )
    rows = sample_rows(data_root, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:-1] for row in result],
        [(doc_id, *by_hand.compute_base_statistics(text)) for doc_id, text in rows],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_computes_statistics_for_edge_cases_and_preserves_columns(spark, undecided):
    long_text = generate_text(random.Random(1), 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x\nx\n \n \nx\r\n<#> y",
        "a b c",
        "d e a b c",
        "d e",
        "1 2 3 4 5 . 1 2 3 4 5",
        long_text,
    ]
    rows = [*with_ids(texts), (None, long_text[:500]), (3, "one"), (3, "another")]
    docs = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "'stale' AS KEPT"
    )
    result = assess_quality(docs, undecided).collect()
    expected = [
        (doc_id, text, *by_hand.compute_base_statistics(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (row.doc_id, row.text, *(row[name] for name in BASE_STAT_COLUMNS))
            for row in result
        ],
        expected,
    )
    assert all(row.KEPT is not row.base_failed and row.score == 0.5 for row in result)
    assert_columns_preserved(result)


def test_empty_input_returns_empty_result(spark, undecided):
    assert assess_quality(create_documents_df(spark, []), undecided).isEmpty()


def test_model_outperforms_rule_baseline_on_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    invalid_labels = spark.createDataFrame(
        [(None, 1), (-5, 0), (0, None)], LABEL_SCHEMA
    )
    model = fit_quality_model(
        docs,
        labels.where("doc_id % 2 = 0").drop("toxic").union(invalid_labels),
        max_examples=1500,
    )
    held_out = (
        assess_quality(docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model)
        .drop("text")
        .toPandas()
    )
    is_good = held_out["quality"] == 1
    assert (held_out["kept"] == is_good).mean() > max(
        0.93, (~held_out["base_failed"] == is_good).mean() + 0.03
    )
    assert held_out["kept"][is_good & ~held_out["base_failed"]].mean() > 0.98


def test_score_is_monotonic_in_constrained_features(wavy):
    def score_deltas(constraints: list[int], feature: int) -> np.ndarray:
        points = np.repeat(wavy[0][:200, None], 50, axis=1)
        points[:, :, feature] = np.linspace(0, 1, 50)
        return np.diff(
            fit_forest(*wavy, np.array(constraints))
            .probability(points.reshape(-1, 3))
            .reshape(200, 50)
        )

    assert score_deltas([1, -1, 0], 0).min() >= 0 < score_deltas([1, -1, 0], 0).max()
    assert score_deltas([1, -1, 0], 1).max() <= 0 > score_deltas([1, -1, 0], 1).min()
    assert score_deltas([0, 0, 0], 0).min() < 0


def test_vectorized_scoring_matches_per_tree_traversal(wavy):
    forest = fit_forest(*wavy, np.array([1, -1, 0]), BoostingParams(n_trees=10))

    def leaf_value(node: int, row: np.ndarray) -> float:
        while forest.left[node] != node:
            node = (
                forest.right
                if row[forest.feature[node]] > forest.threshold[node]
                else forest.left
            )[node]
        return forest.value[node]

    margins = np.array(
        [
            forest.prior + sum(leaf_value(root, row) for root in forest.roots)
            for row in wavy[0][:300]
        ]
    )
    assert forest.probability(wavy[0][:300]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
