"""Deduplicate runs of lines across a corpus using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import WORD_PATTERN, WrappedDocuments, document_key
from citeloom.llm.spans import (
    merge_spans,
    total_span_length,
    spans_or_empty,
    filter_outside_spans,
)
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import spread_join


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate runs of lines from `text`, and add `n_lines`, `n_removed` and the `removed` spans.

    Lines are split on line feeds and compared exactly. Every `window` consecutive lines form a sliding window,
    unless all are blank. The first occurrence of a window, ordered by `doc_id` (nulls last) and then by
    line, is kept. A line is removed if any later occurrence covers it, including within the same document.
    Windows are computed on the original input and compared by 128-bit hash.

    A text with fewer than `window` lines is unchanged; a null text stays null and has no lines.
    Rows with the same id and text count as one document. Other rows that share an id are ordered by
    text hash. Texts are never truncated, and empty input gives empty output.
    Other columns are passed through, unless an output column has the same name.
    """
    wrapped_docs = WrappedDocuments(docs)
    removed_spans = spans_or_empty("spans")
    deduplicated_text = F.array_join(
        filter_outside_spans(_split_lines(), removed_spans), "\n"
    )
    return wrapped_docs.restore(
        wrapped_docs.with_findings(find_repeated_line_spans(docs, window)),
        text=F.when(F.isnull("spans"), F.col("text")).otherwise(deduplicated_text),
        n_lines=F.coalesce(F.array_size(_split_lines()), F.lit(0)).cast("bigint"),
        n_removed=total_span_length(removed_spans),
        removed=removed_spans,
    )


def find_repeated_line_spans(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the merged `spans` of lines covered by duplicate windows, for each `document` that has any."""
    occurrences = materialize(_hash_line_windows(docs, window)).withColumn(
        "order", F.expr("struct(document.doc_id IS NULL AS last, document, start)")
    )
    repeated_windows = (
        occurrences.groupBy("hash", "check")
        .agg(F.expr("min(order) AS first"), F.expr("count(*) AS n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = spread_join(occurrences, repeated_windows, ["hash", "check"]).filter(
        "order > first"
    )
    return merge_spans(
        duplicates.selectExpr("document", "start", f"start + {window} AS end")
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its `document`, its `start` and two independent hashes of its lines."""
    starts = F.sequence(F.lit(1), F.size("lines") - window + 1)
    window_texts = F.transform(
        starts, lambda start: F.array_join(F.slice("lines", start, window), "\n")
    )
    return (
        docs.select(document_key(), _split_lines().alias("lines"))
        .select(
            "document",
            F.posexplode(F.when(F.size("lines") >= window, window_texts)).alias(
                "start", "lines"
            ),
        )
        .filter(F.col("lines").rlike(WORD_PATTERN))
        .selectExpr(
            "document",
            "start",
            "xxhash64(lines) AS hash",
            "xxhash64(1, lines) AS check",
        )
    )
