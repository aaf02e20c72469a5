"""Check pruned similarity searches against brute-force all-pairs comparison on synthetic sets."""

import random
from collections import Counter
from itertools import permutations

import pytest

from citeloom.operators import related, titles
from tests.support import builders as b
from tests.support.by_hand import group_by_key
from tests.support.sessions import assert_same_rows


def test_cocitation_counts_are_exact_for_long_reference_lists(spark):
    rng = random.Random(2)
    ref_ids = [f"{n:03d}" for n in range(150)]
    sizes = [150, 120, 90, 90, 40, 13, 12, *(rng.randint(1, 9) for _ in range(120))]
    reference_lists = {
        f"p{i}": rng.sample(ref_ids[: max(size, 60)], size)
        for i, size in enumerate(sizes)
    }
    cocitation_counts = Counter(
        pair
        for cited_ids in reference_lists.values()
        for pair in permutations(cited_ids, 2)
    )
    cocited_by_paper = group_by_key(
        (paper_id, (-n, other_id))
        for (paper_id, other_id), n in cocitation_counts.items()
        if n >= 2
    )
    expected = [
        (paper_id, other_id, -n, rank)
        for paper_id, cocited in cocited_by_paper.items()
        for rank, (n, other_id) in enumerate(sorted(cocited)[:10], 1)
    ]
    citations = b.create_df(
        spark,
        "inspire_references",
        [
            (paper_id, ref_id)
            for paper_id, cited_ids in reference_lists.items()
            for ref_id in cited_ids
        ],
    )
    assert_same_rows(related.cocited_papers(citations, long_list=12), expected)


@pytest.mark.parametrize(("threshold", "min_words"), [(0.8, 4), (0.6, 2)])
def test_title_matching_agrees_with_brute_force_for_all_lengths(
    spark, threshold, min_words
):
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(400)]
    candidate_titles = {
        f"e{i:03d}": rng.sample(vocabulary[: 8 + 3 * size], size)
        for i, size in enumerate([*range(1, 70)] * 3)
    }
    query_titles = {
        f"i{candidate_id}{variant}": list(
            {
                *rng.sample(words, len(words) - rng.randint(0, len(words) // 4)),
                *rng.sample(vocabulary, rng.randint(0, len(words) // 4) * variant),
            }
        )
        for candidate_id, words in candidate_titles.items()
        for variant in (0, 1)
    }
    expected = []
    for query_id, words in query_titles.items():
        scores = (
            (
                -len({*words} & {*candidate_words}) / len({*words, *candidate_words}),
                match_id,
            )
            for match_id, candidate_words in candidate_titles.items()
            if len(candidate_words) >= min_words
        )
        negated_score, match_id = min(scores)
        if -negated_score >= threshold and len(words) >= min_words:
            expected.append((query_id, match_id, -negated_score))
    dfs = [
        spark.createDataFrame(
            list(words_by_id.items()), "id string, words array<string>"
        )
        for words_by_id in (query_titles, candidate_titles)
    ]
    assert_same_rows(titles.best_matches(*dfs, threshold, min_words), expected)


def test_numbered_title_series_avoids_all_pairs_comparison(spark, monkeypatch):
    common_words = [f"w{n}" for n in range(12)]
    pair_counts = []
    original_best_of = titles._best_of

    def spy_best_of(candidates, *args):
        pair_counts.append(
            candidates.filter("startswith(id, 'series')")
            .select("id", "match_id")
            .distinct()
            .count()
        )
        return original_best_of(candidates, *args)

    monkeypatch.setattr(titles, "_best_of", spy_best_of)
    rows_per_side = (
        [(f"{side} {n}", [*common_words, str(n), side]) for n in range(300)]
        for side in ("series", "eprint")
    )
    matches = titles.best_matches(
        *(spark.createDataFrame(rows, ["id", "words"]) for rows in rows_per_side),
        0.8,
        4,
    )
    assert_same_rows(
        matches, [(f"series {n}", f"eprint {n}", 13 / 15) for n in range(300)]
    )
    assert sum(pair_counts) == 300


def test_non_matching_candidate_pairs_are_not_materialized(spark, monkeypatch):
    common_words = "a study of the decay modes in heavy quark models".split()
    row_counts = []
    original_materialize = titles.materialize

    def spy_materialize(df):
        row_counts.append((df := original_materialize(df)).count())
        return df

    # Both series use every number, but no title shares both of its numbers with a title in the other series.
    query_titles = [(f"w{n}", [*common_words, f"a{n}", f"b{n}"]) for n in range(300)]
    candidate_titles = [
        (f"o{n}", [*common_words, f"a{n}", f"b{(n + 1) % 300}", "x"])
        for n in range(300)
    ]
    monkeypatch.setattr(titles, "materialize", spy_materialize)
    dfs = (
        spark.createDataFrame(rows, "id string, words array<string>")
        for rows in (query_titles, candidate_titles)
    )
    assert titles.best_matches(*dfs, 0.8, 4).isEmpty() and max(row_counts) < 30 * len(
        query_titles
    )
