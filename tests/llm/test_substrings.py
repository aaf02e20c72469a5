import hashlib
import random

import pytest

from citeloom.llm import queries
from citeloom.llm.substrings import remove_repeated_passages
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_ids,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support.sessions import assert_same_rows


def test_query_matches_brute_force_reference(spark, data_root):
    deduplicated = by_hand.deduplicate_word_spans(
        sample_rows(data_root, "documents", "doc_id", "text"), 50
    )
    expected = [
        (i, n, n - len(words), hashlib.sha256(" ".join(words).encode()).hexdigest())
        for i, n, words in deduplicated
    ]
    assert_same_rows(
        queries.repeated_passages(spark, str(data_root / "sf0.01")), expected
    )


@pytest.mark.parametrize(
    ("window", "windows_per_slice"), [(50, 40), (9, 1000), (3, 25)]
)
def test_deduplicates_skewed_passages_exactly_across_slices(
    spark, window, windows_per_slice
):
    rng = random.Random(window)
    passage = split_words(generate_text(rng, 130))
    excerpts = [
        " ".join(passage[rng.randrange(45) : rng.randrange(85, 131)]) for _ in range(60)
    ]
    texts = [
        f"{generate_text(rng, rng.randrange(3))} {excerpt}\n{generate_text(rng, rng.randrange(70))}"
        for excerpt in excerpts
    ]
    repetitive_texts = [
        " ".join(rng.choices("ab", [20, 1], k=rng.randrange(200))) for _ in range(30)
    ]
    boundary_texts = [
        " ".join(f"w{n}" for n in range(length))
        for length in (window - 1, window - 1, window, window + 1)
    ]
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *texts,
        *repetitive_texts,
        *boundary_texts,
        long_text,
        long_text[1000:-1000].replace("\n", " \r\n"),
    ]
    rng.shuffle(texts)
    rows = [(doc_id - 20, text) for doc_id, text in with_ids(texts)]
    rows += [
        *rows[:9],
        *[(500, excerpts[2])] * 50,
        (None, excerpts[0]),
        (-20, excerpts[1]),
    ]

    docs_df = create_documents_df(spark, rows, clashing=True)
    result = remove_repeated_passages(docs_df, window, windows_per_slice).collect()
    actual = [(row.doc_id, row.n_words, split_words(row.text)) for row in result]
    assert_same_rows(actual, by_hand.deduplicate_word_spans(rows, window))
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in result
    )
    assert_columns_preserved(result)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c"), (2, " x\ty\na  b\nc z\n\na b c"), (3, None)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window=3
    ).select("text", "removed")
    assert_same_rows(
        result_df, [("a b c", []), (" x\ty\nz\n\n", [(2, 5), (6, 9)]), (None, [])]
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
