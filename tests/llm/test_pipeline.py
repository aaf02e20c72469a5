import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from citeloom.llm.queries import read_table
from citeloom.runtime.scratch import Tables, materialize
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    sample_rows,
    split_words,
)
from tests.support.sessions import assert_same_rows


@pytest.fixture(scope="module")
def stages(spark, data_root) -> dict[str, list]:
    """Collect the input and each stage's output, using sample documents, edge cases and conflicting column names."""
    rows = sample_rows(data_root, "documents", "doc_id", "text", "source")
    rows += [
        *rows[:5],
        *((-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    extra_columns = [
        "bigint(length(text)) AS n_chars",
        "'own' AS kept",
        "'own' AS n_removed",
        "'own' AS copy",
    ]
    docs = create_documents_df(spark, rows, clashing=True).selectExpr(
        "*", *extra_columns
    )
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_root / "sf0.01")))
        results[name] = docs.collect()
    return results


def test_all_stages_except_last_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0].asDict()) == list(stages["input"][0].asDict())
        assert all(
            (row.kept, row.n_removed, row["copy"]) == ("own",) * 3
            for row in stages[name]
        )
        assert all(row.n_chars == len(row.text) for row in stages[name])
        assert_columns_preserved(stages[name])


def test_quality_stage_drops_rejected_documents_and_keeps_good_ones(stages, data_root):
    passing_ids = {
        row.doc_id
        for row in stages["input"]
        if not by_hand.compute_base_statistics(row.text)[-1]
    }
    good_ids = passing_ids & {
        doc_id
        for doc_id, quality in sample_rows(data_root, "labels", "doc_id", "quality")
        if quality
    }
    kept_ids = {row.doc_id for row in stages["quality_rules"]}
    assert kept_ids < passing_ids and len(kept_ids & good_ids) > 0.97 * len(good_ids)


def test_line_dedup_considers_only_quality_filtered_documents(stages):
    input_rows = [(row.doc_id, row.text) for row in stages["quality_rules"]]
    deduped_texts = {
        doc_id: "\n".join(lines)
        for doc_id, lines in by_hand.deduplicate_lines(input_rows).items()
    }
    expected = [
        (doc_id, deduped_texts[doc_id])
        for doc_id, _ in input_rows
        if split_words(deduped_texts[doc_id])
    ]
    assert_same_rows([(row.doc_id, row.text) for row in stages["line_dedup"]], expected)


def test_keeps_one_document_per_near_duplicate_group(stages):
    groups = by_hand.group_near_duplicates(
        {row.doc_id: by_hand.simhash(row.text) for row in stages["line_dedup"]}
    )
    assert sorted(row.doc_id for row in stages["simhash_near_dedup"]) == sorted(
        set(groups.values())
    )


def test_mixing_upsamples_words_by_50_percent_and_all_output_is_packed(stages):
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stages[name])
        for name in list(stages)[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    copies = Counter(row.doc_id for row in stages["source_mixing"])
    first_pieces = [piece for piece in stages["packing"] if piece.start == 0]
    assert (
        max(copies.values()) == 2
        and Counter(piece.doc_id for piece in first_pieces) == copies
    )
    assert sum(piece.length for piece in stages["packing"]) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_input_returns_no_pieces_and_intermediate_tables_are_cleaned_up(
    spark, data_root, tmp_path
):
    for name in ("documents", "labels"):
        read_table(spark, str(data_root / "sf0.01"), name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with Tables() as scratch_tables:
        assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert (
        len(scratch_tables.written) == 1 and (tmp_path / "documents.parquet").exists()
    )


def test_each_stage_handles_edge_cases_without_upstream_filtering(spark, data_root):
    text = generate_text(random.Random(2), 200)
    rows = [
        (1, None, None),
        (2, "", "a"),
        (3, text, None),
        (3, text, None),
        (None, text, None),
    ]
    docs = create_documents_df(spark, rows, clashing=True).withColumn("whole", F.lit(1))
    data_dir = str(data_root / "sf0.001")
    results = {
        name: stage(spark, docs, data_dir).collect()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    id_counts = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in results.items()
    }
    assert id_counts["line_dedup"] == {1: 1, 2: 1, 3: 2}
    assert id_counts["simhash_near_dedup"] == {1: 1, 3: 1}
    assert id_counts["source_mixing"] in ({3: 4, None: 1}, {3: 2, None: 2})
    assert len({piece.row_id for piece in results["packing"]}) == len(rows)
    assert [
        piece.doc_tokens for piece in results["packing"] if piece.doc_id in (1, 2)
    ] == [1, 1]


def test_quality_stage_filters_rows_with_null_and_duplicate_ids_by_text(
    spark, data_root, stages
):
    good_text = max((row.text for row in stages["quality_rules"]), key=len)
    rows = sample_rows(data_root, "documents", "doc_id", "text") + [
        (None, good_text),
        (None, None),
        (-1, good_text),
        (-1, good_text),
    ]
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, create_documents_df(spark, rows), str(data_root / "sf0.01")
    )
    edge_case_df = filtered_df.filter("doc_id IS NULL OR doc_id < 0").select(
        "doc_id", "text"
    )
    assert_same_rows(
        edge_case_df, [(None, good_text), (-1, good_text), (-1, good_text)]
    )
