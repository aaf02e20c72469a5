import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from citeloom.llm import minhash, queries
from citeloom.llm.chosen_paths import RecallTarget
from citeloom.llm.minhash import (
    SimilarityJoinConfig,
    drop_near_copies,
    near_copy_groups,
)
from citeloom.llm.shingles import count_intersections
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_ids,
    sample_rows,
    split_words,
)
from tests.support.by_hand import find_connected_components
from tests.support.sessions import assert_same_rows, create_no_broadcast_session


def expected_groups(rows: list[tuple]) -> list[tuple]:
    tokenized = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b))
        and 100 * len(a & b) >= 85 * len(a | b)
    ]
    groups = find_connected_components(range(len(rows)), edges)
    min_ids = {
        i: min({rows[member][0] for member in group} - {None}, default=None)
        for i, group in groups.items()
    }
    return [
        (doc_id, len(shingle_sets[i]), min_ids[i], doc_id == min_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [f"w{rng.getrandbits(40)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_edits), generate_words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def test_query_matches_all_pairs_comparison(spark, data_root):
    expected = expected_groups(sample_rows(data_root, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.similar_documents(spark, str(data_root / "sf0.01")), expected
    )


def test_handles_edge_cases_and_pairs_near_threshold(spark):
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "a a a a a",
        "a a a a",
        "É b c d e",
        "é b c d e",
    ]
    for n_dropped in [15, 16] * 100:
        words = generate_words(rng, 104)
        texts += [" ".join(words), "\n".join(words[n_dropped:]).upper()]
    long_doc = generate_words(rng, 150_000)
    rows = with_ids(
        [*texts, " ".join(long_doc), " ".join(apply_random_edits(rng, long_doc, 2_000))]
    )
    rows += [
        rows[30],
        (None, texts[32]),
        (None, "no id"),
        (None, None),
        (34, texts[38]),
    ]
    docs = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "1 AS set", "2 AS digest", "3 AS kept"
    )
    assert_same_rows(
        near_copy_groups(docs, SimilarityJoinConfig(threshold=0.85)),
        expected_groups(rows),
    )


def test_deduplication_returns_kept_rows_with_all_columns(spark):
    rng = random.Random(15)
    words = generate_words(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(" ".join(apply_random_edits(rng, words, 1)) for _ in range(4)),
    ]
    rows = [
        *with_ids(texts),
        (16, texts[16]),
        (17, "another text under a dropped id"),
        (None, texts[18]),
    ]
    docs = create_documents_df(spark, rows, clashing=True).selectExpr("*", "3 AS kept")
    deduped_df = drop_near_copies(docs, SimilarityJoinConfig(threshold=0.85))
    actual = deduped_df.collect()
    expected = [
        row for row, (*_, is_kept) in zip(rows, expected_groups(rows)) if is_kept
    ]
    assert deduped_df.columns == docs.columns
    assert_same_rows([(row.doc_id, row.text) for row in actual], expected)
    assert_columns_preserved(actual)


@pytest.mark.parametrize("task_sets", [64, 1000])
def test_skewed_nodes_preserve_groups_and_dense_cluster_avoids_all_pairs_verification(
    spark, monkeypatch, task_sets
):
    rng = random.Random(14)
    row_counts = []
    original_confirmed = minhash._confirmed

    def confirmed_spy(cells, *args):
        row_counts.append(cells.count())
        return original_confirmed(cells, *args)

    base_doc = generate_words(rng, 200)
    passage = generate_words(rng, 40)
    chain = [generate_words(rng, 150)]
    dense_cluster = [apply_random_edits(rng, base_doc, 1) for _ in range(500)]
    # Each outlier meets the similarity threshold with at most one member of the dense cluster.
    outliers = [
        apply_random_edits(rng, member, 3 + i % 2)
        for i, member in enumerate(dense_cluster[:6])
    ]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    shared_prefix_docs = [passage + generate_words(rng, 60) for _ in range(150)]
    shared_prefix_docs += [
        apply_random_edits(rng, words, 1) for words in shared_prefix_docs[:30]
    ]
    texts = [
        " ".join(words)
        for words in (*dense_cluster, *outliers, *chain, *shared_prefix_docs)
    ]
    rows = with_ids(rng.sample(texts, len(texts)))

    monkeypatch.setattr(minhash, "_confirmed", confirmed_spy)
    docs = create_documents_df(create_no_broadcast_session(spark, adaptive=True), rows)
    config = SimilarityJoinConfig(
        threshold=0.85, leaf_sets=8, task_sets=task_sets, tile_sets=32
    )
    assert_same_rows(near_copy_groups(docs, config), expected_groups(rows))
    assert sum(row_counts) < 20 * len(rows)


def test_intersections_count_rare_common_and_universal_shingles():
    rng = np.random.default_rng(2)
    membership = rng.random((70, 900)) < rng.choice([0.02, 0.3, 0.9, 1], 900)
    packed = pa.array(
        [np.flatnonzero(row).astype(np.uint64).tobytes() for row in membership]
    )
    assert (
        np.triu(count_intersections(packed), 1)
        == np.triu(membership.astype(int) @ membership.T, 1)
    ).all()


def test_estimated_recall_matches_tree_simulation():
    rng = np.random.default_rng(1)
    recall = RecallTarget(0.85, 0.999)

    def reaches_leaf(match_rate: float, depth: int) -> bool:
        n_children = 1 + (rng.random() < 1 / 0.85 - 1)
        return not depth or any(
            rng.random() < match_rate and reaches_leaf(match_rate, depth - 1)
            for _ in range(n_children)
        )

    hits = [
        reaches_leaf(match_rate, 2) or reaches_leaf(match_rate, 6)
        for match_rate in rng.binomial(128, 0.85, 20_000) / 128
    ]
    assert np.mean(hits) == pytest.approx(recall.of_trees([2, 6]), abs=0.01)
    assert (
        0
        == recall.trees_lacking([1] * 9, 1)
        < recall.trees_lacking([], 1)
        < recall.trees_lacking([], 8)
    )


def test_empty_input_returns_empty_result(spark):
    assert near_copy_groups(create_documents_df(spark, [])).isEmpty()
