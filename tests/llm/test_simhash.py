import random

import pytest

from citeloom.llm import queries
from citeloom.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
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

ALL_BITS = 2**64 - 1


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    text = generate_text(rng, 900)
    long_text = generate_text(rng, 120_000)
    near_duplicates = [f"{text} {generate_text(rng, n_added)}" for n_added in range(40)]
    return with_ids(
        [
            *EDGE_CASE_TEXTS,
            "two words",
            *near_duplicates,
            text.upper(),
            long_text,
            f"{long_text} end",
        ]
    )


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: by_hand.simhash(text) for doc_id, text in rows}
    groups = by_hand.group_near_duplicates(fingerprints)
    return [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id, _ in rows]


def test_query_matches_all_pairs_comparison(spark, data_root):
    expected = expected_groups(sample_rows(data_root, "documents", "doc_id", "text"))
    result = queries.near_copies(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        result, [(doc_id, f"{value:016x}", group) for doc_id, value, group in expected]
    )


def test_groups_edge_case_and_duplicate_rows(spark, rows):
    result = find_near_duplicate_groups(
        create_documents_df(spark, rows + rows[:12], clashing=True)
    ).collect()
    unsigned = [(doc_id, value & ALL_BITS, group) for doc_id, value, group in result]
    assert_same_rows(unsigned, expected_groups(rows + rows[:12]))


def test_keeps_exactly_one_row_per_group(spark, rows):
    null_id_rows = [
        (None, rows[9][1]),
        (None, "like no other text"),
        (None, "like no other text"),
    ]
    result = drop_near_duplicates(
        create_documents_df(spark, rows + rows[:12] + null_id_rows, clashing=True)
    ).collect()
    representative_ids = {group for *_, group in expected_groups(rows)}
    assert_same_rows(
        [row[:2] for row in result],
        [row for row in rows if row[0] in representative_ids] + null_id_rows[1:2],
    )
    assert_columns_preserved(result)


@pytest.mark.parametrize(
    ("radius", "variants_per_cell"), [(3, 120_000), (2, 10**6), (4, 10**7)]
)
def test_connected_components_match_all_pairs_comparison_with_skewed_cells(
    spark, radius, variants_per_cell
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [
        0,
        ALL_BITS,
        7 << 61,
        *(flip_random_bits(ALL_BITS, rng.randint(1, 4)) for _ in range(120)),
    ]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(5):
            values.append(flip_random_bits(values[-1], rng.randint(1, 5)))
    fingerprints_df = spark.createDataFrame(
        [(value - (value >> 63 << 64),) for value in set(values)], "fingerprint bigint"
    )
    edges = [
        (a & ALL_BITS, b & ALL_BITS)
        for a, b in link_fingerprints(
            fingerprints_df, radius, variants_per_cell
        ).collect()
    ]
    assert all(0 < (a ^ b).bit_count() <= radius for a, b in edges) and len(
        set(edges)
    ) == len(edges)
    assert by_hand.find_connected_components(
        values, edges
    ) == by_hand.group_near_duplicates(dict(zip(values, values)), radius)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
