import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from citeloom.llm import count_trees, divergence
from citeloom.llm.divergence import DivergenceConfig, audit_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.sessions import assert_same_rows, create_no_broadcast_session

DOCUMENT_SCHEMA = "lang string, source string, text string"


def expected_audit(rows: list[tuple], min_documents: int, n_terms: int) -> list[tuple]:
    term_counts = defaultdict(Counter)
    doc_frequencies = defaultdict(Counter)
    expected = []
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))
    for (lang, source), source_counts in term_counts.items():
        vocabulary = [
            term for term, n in doc_frequencies[lang].items() if n >= min_documents
        ]
        counts_by_source = {
            other: counts
            for (other_lang, other), counts in term_counts.items()
            if other_lang == lang
        }

        def compute_distribution(counts: Counter) -> dict:
            total = sum(counts[term] + 5 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary
            }

        source_dist, lang_dist = compute_distribution(
            source_counts
        ), compute_distribution(sum(counts_by_source.values(), Counter()))
        other_dists = {
            other: compute_distribution(counts)
            for other, counts in counts_by_source.items()
            if other != source
        }
        l1_distances = {
            other: sum(abs(source_dist[term] - dist[term]) for term in vocabulary)
            for other, dist in other_dists.items()
        }
        terms = {
            term: source_dist[term] - lang_dist[term]
            for term in vocabulary
            if source_counts[term] and source_dist[term] > lang_dist[term]
        }
        for part, values, limit in (
            ("pair", l1_distances, None),
            ("term", terms, n_terms),
        ):
            ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            expected += [
                (lang, source, part, item, values[item], rank)
                for rank, item in enumerate(ranked, 1)
            ]
    return expected


def test_audit_matches_reference_on_edge_cases_across_segments_and_tiles(
    spark, monkeypatch
):
    rng = random.Random(11)
    sources = rng.choices(
        ["hot", "a", "B", "é", "～", "𝔘", "", None], [8, 1, 1, 1, 1, 1, 1, 1], k=300
    )
    rows = [
        (rng.choice(["en", "en", None, ""]), source, generate_text(rng, 30).title())
        for source in sources
    ]
    rows += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("en", "wordless", "1 2_3"),
        ("en", "null", None),
    ]
    rows += [
        ("en", source, rows[0][2])
        for source in ("twin", "twin", "other twin", "other twin")
    ]
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", None),
        *[("alone", "a", "x y")] * 3,
        ("en", "a", generate_text(rng, 400_000)),
    ]
    docs = create_no_broadcast_session(spark, adaptive=True).createDataFrame(
        rows, DOCUMENT_SCHEMA
    )
    monkeypatch.setattr(divergence, "COUNTS_PER_FLUSH", 500)
    conflicting_df = docs.selectExpr(
        "*", "1 AS term", "2 AS count", "3 AS value", "4 AS rank", "NULL AS doc_id"
    )
    result = audit_sources(
        conflicting_df,
        n_terms=7,
        audit=DivergenceConfig(min_documents=3, segment_terms=64, tile_sources=4),
    )
    assert result.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(result, expected_audit(rows, min_documents=3, n_terms=7))


def test_deduplicates_subtrees_and_evaluates_each_node_pair_once(monkeypatch):
    counts = np.full((3, 1024), 5)
    counts[0, :2], counts[1, 1::2] = (90, 7), 6
    forest = count_trees.build_hash_consed_forest(counts)
    call_sizes = []
    original_shares = count_trees.shares
    assert len(forest.leaves) == 4 and max(map(len, forest.children)) == 3

    monkeypatch.setattr(
        count_trees,
        "shares",
        lambda leaf_counts, totals: call_sizes.append(len(leaf_counts))
        or original_shares(leaf_counts, totals),
    )
    totals = counts.sum(axis=1)
    left = np.array([0, 0, 1])
    right = np.array([1, 2, 2])
    expected_shares = counts * 10**9 // totals[:, None]
    assert list(count_trees.compute_l1_distances(forest, totals, left, right)) == list(
        abs(expected_shares[left] - expected_shares[right]).sum(axis=1)
    )
    assert call_sizes == [9, 9]


def test_shares_are_exact_for_very_large_counts():
    counts = [1, 10**10 + 7, 3 * 10**15 - 1, 3 * 10**15]
    total = 3 * 10**15
    assert list(count_trees.shares(np.array(counts), np.array(total))) == [
        10**9 * n // total for n in counts
    ]


def test_empty_input_returns_empty_output(spark):
    assert audit_sources(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()


def test_rejects_segment_size_that_does_not_form_a_complete_tree():
    with pytest.raises(ValueError):
        DivergenceConfig(segment_terms=100)
