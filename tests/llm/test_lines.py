import random

from citeloom.llm import queries
from citeloom.llm.lines import remove_repeated_lines
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    with_ids,
    sample_rows,
)
from tests.support.sessions import assert_same_rows


def expected_rows(rows: list[tuple]) -> list[tuple]:
    deduped_lines = by_hand.deduplicate_lines(rows)
    n_lines = {
        doc_id: 0 if text is None else text.count("\n") + 1 for doc_id, text in rows
    }
    return [
        (
            doc_id,
            n_lines[doc_id],
            n_lines[doc_id] - len(deduped_lines[doc_id]),
            text and "\n".join(deduped_lines[doc_id]),
        )
        for doc_id, text in rows
    ]


def test_query_matches_sequential_reference_and_uses_no_python_udfs(spark, data_root):
    result = queries.repeated_lines(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        result, expected_rows(sample_rows(data_root, "documents", "doc_id", "text"))
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_handles_overlapping_windows_hot_keys_and_edge_cases(spread_spark):
    rng = random.Random(2)
    texts = [
        "\n".join(
            rng.choices(["a", "b", "c", "d", "e\r", "", " "], k=rng.randint(1, 14))
        )
        for _ in range(80)
    ]
    long_text = "\n".join(f"line {i % 9000 if i % 7 else i}" for i in range(20_000))
    rows = with_ids(
        [*EDGE_CASE_TEXTS, "x\nx\nx\nx", *texts, *["p\nq\nr"] * 40, long_text]
    )
    rows += rows[8:20]
    result = remove_repeated_lines(
        create_documents_df(spread_spark, rows, clashing=True)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_lines, row.n_removed, row.text) for row in result],
        expected_rows(rows),
    )
    assert_columns_preserved(result)


def test_null_ids_sort_last_and_duplicate_ids_keep_one_occurrence(spark):
    rows = [
        (None, "a\nb\nc\nd\nend"),
        (9, "a\nb\nc\nd"),
        (4, "p\nq\nr\none"),
        (4, "p\nq\nr\ntwo"),
    ]
    result = remove_repeated_lines(create_documents_df(spark, rows)).select(
        "doc_id", "removed"
    )
    assert_same_rows(result, [(None, [(0, 4)]), (9, []), (4, []), (4, [(0, 3)])])


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).isEmpty()
