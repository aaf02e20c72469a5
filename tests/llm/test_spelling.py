import random
import re
from collections import Counter

import numpy as np
import pytest

from citeloom.llm import spelling
from citeloom.llm.position_index import PositionIndex
from citeloom.llm.spelling import group_variants, spelling_variants
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_ids
from tests.support.sessions import assert_same_rows


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_groups(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if parent is not None and counts[parent] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


@pytest.mark.parametrize("words_per_bucket", [4096, 6])
def test_counts_each_neighbor_pair_once_even_when_skewed_buckets_are_split(
    spark, words_per_bucket
):
    rng = random.Random(13)
    words = {"".join(rng.choices("aab𝔘～", k=rng.randrange(7))) for _ in range(900)}
    words |= {
        "commonstem" + "".join(rng.choices("xyé", k=rng.randrange(7)))
        for _ in range(700)
    }
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 50, 200]) for word in sorted(words)}
    counts |= {"z" * length: 2**length for length in range(10, 30)}
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert_same_rows(
        group_variants(counts_df, words_per_bucket=words_per_bucket),
        expected_groups(counts),
    )


def test_handles_edge_case_rows_and_very_long_texts_and_words(spark):
    long_word = "abcde" * 600
    texts = [
        "Colour COLOUR colour,colour colour-colour color1color_color",
        "ÉCOLE École école ×cole ā ācole",
    ] * 3
    texts += [
        *EDGE_CASE_TEXTS,
        f"{long_word} {long_word}x {long_word[1:]} " * 3,
        "filler fillers filler " * 200_000,
    ]
    rows = [*with_ids(texts), (None, texts[0]), (0, texts[0])]
    word_counts = Counter(
        word
        for _, text in rows
        for word in re.findall("[a-zÀ-ÿ]+", (text or "").encode().lower().decode())
    )
    docs_df = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", "1 AS word", "2 AS n"
    )
    expected = expected_groups(
        {word: n for word, n in word_counts.items() if len(word) >= 5 and n >= 3}
    )
    assert ("color", "colour", "colour", 15, 1, 30) in expected
    assert_same_rows(spelling_variants(docs_df), expected)


def test_search_stops_early_when_no_candidates_remain(monkeypatch):
    lengths = np.array([100_000, 100_000, 3, 3])
    slice_reads = []
    original_slices = PositionIndex._slices
    index = PositionIndex(
        np.array([0] * 100_000 + [1] * 100_000 + [0, 1, 2, 0, 1, 3]), lengths
    )
    monkeypatch.setattr(
        PositionIndex,
        "_slices",
        lambda self: (slice_reads.append(1) or bits for bits in original_slices(self)),
    )
    query_ids, neighbor_ids, _ = index.one_edit_apart(np.zeros(4, int), np.full(4, 4))
    assert (
        sorted(zip(query_ids, neighbor_ids)) == [(2, 3), (3, 2)]
        and len(slice_reads) < 10
    )


def test_matches_long_variants_within_bounded_window(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LONGEST_WINDOW", 100)
    long_word = "".join(random.Random(3).choices("abc", k=700))
    counts = {
        long_word: 9,
        long_word[:350] + long_word[351:]: 4,
        long_word + "x": 1,
        "x" + long_word[1:]: 20,
        long_word[::-1]: 1,
    }
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    bucketed_rows = spelling._assign_buckets(
        counts_df, spelling.WORDS_PER_BUCKET
    ).collect()
    bucket_sizes = Counter(row.bucket for row in bucketed_rows)
    assert (
        max(len(row.window) for row in bucketed_rows if bucket_sizes[row.bucket] > 1)
        <= 101
    )
    assert_same_rows(group_variants(counts_df), expected_groups(counts))


def test_empty_input_returns_empty_result(spark):
    assert spelling_variants(create_documents_df(spark, [])).isEmpty()
