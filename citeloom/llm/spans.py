"""Helpers for spans of lines or words in a document. Spans are zero-based and `end` is exclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRECEDING_SPANS_WINDOW = (
    "PARTITION BY document ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING"
)


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (`document`, `start`, `end`) rows into a sorted `spans` array per document."""
    return (
        spans_df.distinct()
        .selectExpr(
            "*", f"max(end) OVER ({_PRECEDING_SPANS_WINDOW} AND 1 PRECEDING) AS reach"
        )
        .selectExpr(
            "*",
            f"count_if(start > reach) OVER ({_PRECEDING_SPANS_WINDOW} AND CURRENT ROW) AS n_gaps",
        )
        .groupBy("document", "n_gaps")
        .agg(F.expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy("document")
        .agg(F.expr("sort_array(collect_list(span)) AS spans"))
    )


def spans_or_empty(spans: Column | str) -> Column:
    """Replace null with an empty array of spans."""
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def filter_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array elements not covered by any span. The spans must already be merged."""

    def concat_gaps(items: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(items))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
            )
        )

    # Bind the array to a lambda argument so that it is evaluated once rather than once per span.
    return F.transform(F.array(items), concat_gaps)[0]
