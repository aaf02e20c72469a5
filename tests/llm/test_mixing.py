import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from citeloom.llm import queries
from citeloom.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    mixing_plan,
    pivotal_sample,
)
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    sample_rows,
    split_words,
)
from tests.support.sessions import assert_same_rows


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    sources = rng.choices(
        ["hot", "Z", "é", "￮", "𝔘", "", None], [12, 3, 1, 2, 3, 1, 2], k=500
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 60), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (1000 + i, text, "hot") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    return [
        *rows,
        *edge_cases,
        rows[0],
        (None, "no id", "Z"),
        (2000, None, "wordless"),
        (2001, "w " * 9000, "single"),
    ]


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    source_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    sampled_words = Counter()
    for doc_id, text, source in rows:
        source_sizes[source] += len(split_words(text))
        doc_sizes[source][doc_id] += len(split_words(text))
    targets = by_hand.compute_source_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in plan], expected
    )
    for row in plan:
        sampled_words[row.source] += row.taken
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert all(
        abs(sampled_words[name] - targets[name])
        <= max(doc_sizes[name].values()) / 2 + 1e-6
        for name in source_sizes
    )


def test_query_meets_each_target_within_half_a_document(spark, data_root):
    plan = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    assert_meets_targets(
        plan, sample_rows(data_root, "documents", "doc_id", "text", "source")
    )


def test_deep_tree_meets_targets_and_mix_matches_plan_regardless_of_row_order(
    spark, rows
):
    docs = create_documents_df(spark, rows)
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = mixing_plan(docs, weights, fan_in=8).collect()
    assert_meets_targets(plan, rows)
    mixed = mix_sources(
        create_documents_df(spark, rows[::-1], clashing=True).repartition(5),
        weights,
        fan_in=8,
    ).collect()
    expected = [(row.doc_id, copy) for row in plan for copy in range(row.copies)]
    assert_same_rows([(row.doc_id, row["copy"]) for row in mixed], expected)
    assert_columns_preserved(mixed)


def test_sampling_rate_is_independent_of_length_and_zero_for_unweighted_sources(spark):
    rows = [(doc_id, "w " * (1, 7, 40)[doc_id % 3], "a") for doc_id in range(3000)] + [
        (-1, "w", "b")
    ]
    weights = spark.createDataFrame(
        [("a", 1.0), ("unknown", 9.0)], "source string, weight double"
    )
    plan = mixing_plan(
        create_documents_df(spark, rows), weights, budget=0.3, fan_in=60
    ).toPandas()
    sampling_rates = plan.groupby(["source", "size"])["copies"].mean()
    assert list(sampling_rates) == pytest.approx([0.3, 0.3, 0.3, 0], abs=0.04)


def test_large_document_is_sampled_without_bias_and_targets_are_still_met(spark):
    sources = [f"s{i}" for i in range(60)]
    rows = [
        (doc_id, "w " * (10 if doc_id else 700), source)
        for source in sources
        for doc_id in range(131)
    ]
    docs = create_documents_df(spark, rows)
    plan = mixing_plan(docs, assign_cyclic_weights(docs, [1]), budget=1.45).toPandas()
    assert list(plan.groupby("source")["taken"].sum()) == pytest.approx(
        [1.45 * 2000] * len(sources), abs=5
    )
    assert list(plan.groupby("size")["copies"].mean()) == pytest.approx(
        [1.45, 1.45], abs=0.15
    )
    assert len(plan) == len(rows) and set(plan["copies"]) == {1, 2}


def test_final_residual_is_rounded_randomly_unless_it_would_exceed_target_tolerance(
    spark,
):
    rows = [(doc_id, "w", f"many{i}") for i in range(60) for doc_id in range(101)]
    docs = create_documents_df(
        spark, rows + [(0, "w " * 101, f"one{i}") for i in range(20)]
    )
    sampled_words = (
        mixing_plan(docs, assign_cyclic_weights(docs, [1]), budget=1.3)
        .toPandas()
        .groupby("source")["taken"]
        .sum()
    )
    assert set(sampled_words.filter(like="one")) == {101} and set(
        sampled_words.filter(like="many")
    ) == {131, 132}
    assert sampled_words.filter(like="many").mean() == pytest.approx(131.3, abs=0.15)


@pytest.mark.parametrize(
    "chances", [[0.45] * 12, [0.1, 0.1, 0.9, 0, 0.3, 0.3, 0.3, 1, 0.5, 0.7, 0.7, 0.02]]
)
def test_pivotal_sample_preserves_total_mass_and_inclusion_probabilities(chances):
    masses = [5000, 900, 800, 200, 90, 90, 40, 9, 7, 3, 1, 1]
    results = np.array(
        [pivotal_sample(masses, chances, random.Random(seed)) for seed in range(8000)]
    )
    assert ((0 < results) & (results < 1)).sum(axis=1).max() == 1
    assert results @ masses == pytest.approx(np.dot(chances, masses))
    assert results.mean(axis=0) == pytest.approx(chances, abs=0.02)


def test_equal_masses_match_standard_pivotal_method():
    def reference_pivotal_sample(probs: list[float], rng: random.Random) -> list[float]:
        while (
            len(
                fractional := [
                    index for index, prob in enumerate(probs) if 0 < prob < 1
                ]
            )
            > 1
        ):
            i, j = fractional[:2]
            total = probs[i] + probs[j]
            high, low = min(total, 1), max(total - 1, 0)
            first_wins = rng.random() < (probs[i] - low) / (high - low)
            probs[i], probs[j] = (high, low) if first_wins else (low, high)
        return probs

    for seed in range(50):
        probs = np.random.default_rng(seed).random(30).tolist()
        assert pivotal_sample([7] * 30, probs, random.Random(seed)) == pytest.approx(
            reference_pivotal_sample(probs, random.Random(seed))
        )


def test_empty_input_returns_empty_result(spark):
    docs = create_documents_df(spark, [])
    assert mixing_plan(docs, assign_cyclic_weights(docs, (5, 2, 1))).isEmpty()
