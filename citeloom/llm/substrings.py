"""Exact substring deduplication: remove passages found in an earlier document, using super-k-mer partitioning.

A window's minimiser is the smallest hash of its word n-grams, so identical windows have identical
minimisers. Consecutive windows with the same minimiser form a run. Each run is shuffled as one packed
string to its minimiser's bucket, where sorting finds the duplicate windows. Hashes are only used for partitioning.

Bucket sizes are first computed from run positions alone. A bucket with only one document cannot yield
duplicates, so its text is never shuffled. Skewed buckets are split into slices and processed in two passes:
first partitioned by document, which reduces the copies of each window, then by window hash for the unresolved rest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    map_text_slices,
    find_run_starts,
    split_words,
    to_struct_array,
)
from citeloom.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    WrappedDocuments,
    document_key,
    words,
)
from citeloom.llm.spans import (
    merge_spans,
    total_span_length,
    spans_or_empty,
    filter_outside_spans,
)
from citeloom.runtime.scratch import materialize_with_metrics
from citeloom.runtime.session import get_task_count
from citeloom.runtime.skew import spread_join, ensure_parallelism

MINIMISER_WORDS = 8

# Maximum windows per run. Repetitive text keeps the same minimiser and would otherwise form one unbounded run.
MAX_RUN_LENGTH = 256

# A slice holds at most 1 / SLICES_PER_TASK of the average number of packed words per task.
SLICES_PER_TASK = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, windows_per_slice: int = 50_000
) -> DataFrame:
    """Remove duplicate passages from each row's `text`, and add `n_words`, `n_removed` and the `removed` spans.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are
    removed if it is part of `window` consecutive words that also occur in a document with a smaller
    `doc_id`. Windows are matched against the original input, and repeats within one document are kept.

    Texts shorter than a window are unchanged, and null texts stay null. Rows with the same id are not
    deduplicated against each other. Rows with a null id are unchanged and do not affect other rows.
    Texts are never truncated, and empty input gives empty output. Other columns are passed through unless
    an output column has the same name; if there are none, the texts are shuffled once instead of twice.
    """
    wrapped_docs = WrappedDocuments(docs)
    runs = _pack_runs(
        wrapped_docs.with_findings(_find_shared_runs(docs, window, windows_per_slice)),
        window,
    )
    # A bucket's slices go to consecutive partitions. Resolved runs only pass through, so any partition will do.
    n_tasks = get_task_count(docs.sparkSession)
    partition_id = F.expr(
        f"int(pmod(bigint(hash(minimiser)) + IF(packed IS NULL, hash(document, start), slice), {n_tasks}))"
    )
    for hand_on in (True, False):
        sorted_runs = runs.repartitionById(n_tasks, partition_id).sortWithinPartitions(
            "minimiser", "slice", "document", "start"
        )
        runs = sorted_runs.mapInArrow(
            partial(_find_duplicate_windows, window=window, hand_on=hand_on),
            runs.schema,
        )
    spans = merge_spans(
        runs.selectExpr("document", "start", f"start + n_windows + {window - 1} AS end")
    )

    removed_spans = spans_or_empty("spans")
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(f"[{WHITE_SPACE}]*+{WORD_PATTERN}[{WHITE_SPACE}]*"), 0
    )
    return wrapped_docs.restore(
        wrapped_docs.with_findings(spans),
        text=F.when(F.isnull("spans"), F.col("text")).otherwise(
            F.array_join(filter_outside_spans(words_with_whitespace, removed_spans), "")
        ),
        n_words=F.size(words("text")).cast("bigint"),
        n_removed=total_span_length(removed_spans),
        removed=removed_spans,
    )


def _find_shared_runs(
    docs: DataFrame, window: int, windows_per_slice: int
) -> DataFrame:
    """Return, for each `document`, the `runs` whose minimiser also occurs in another document.

    Buckets are sliced by packed word count as well as window count, since a single-window run still carries a full window of words.
    """
    runs_col = map_text_slices(
        partial(_extract_runs, window=window),
        "array<struct<minimiser: bigint, start: int, n_windows: int>>",
    )
    texts = ensure_parallelism(
        docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    ).select(document_key(), "text")
    n_words_expr = f"coalesce(sum(n_windows + {window - 1}), 0)"
    runs, metrics = materialize_with_metrics(
        texts.select("document", F.inline(runs_col)), n_words=n_words_expr
    )
    words_per_slice = max(
        metrics["n_words"] // (SLICES_PER_TASK * get_task_count(docs.sparkSession)),
        MAX_RUN_LENGTH + window,
    )
    n_slices_expr = f"ceil(greatest(sum(n_windows) / {windows_per_slice}, {n_words_expr} / {words_per_slice}))"
    buckets = (
        runs.groupBy("minimiser")
        .agg(
            F.expr("min(document.doc_id) < max(document.doc_id) AS shared"),
            F.expr(f"int({n_slices_expr}) AS n_slices"),
        )
        .filter("shared")
    )
    shared_runs = spread_join(runs, buckets, "minimiser")
    return shared_runs.groupBy("document").agg(
        F.expr("collect_set(struct(minimiser, n_slices, start, n_windows)) AS runs")
    )


def _extract_runs(texts: pa.StringArray, window: int) -> pa.ListArray:
    tokens = split_words(texts)
    width = min(MINIMISER_WORDS, window)
    minimisers = _sequence_hashes(tokens, width)
    while width < window:
        step = min(width - MINIMISER_WORDS + 1, window - width)
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        width += step
    starts = tokens.window_starts(window)
    boundaries = find_run_starts(
        tokens.owner[starts], minimisers[starts], tokens.place[starts] // MAX_RUN_LENGTH
    )
    run_starts = starts[boundaries]
    runs = to_struct_array(
        minimiser=minimisers[run_starts].view(np.int64),
        start=tokens.place[run_starts].astype(np.int32),
        n_windows=np.diff(boundaries, append=len(starts)).astype(np.int32),
    )
    return to_list_array(tokens.owner[run_starts], len(texts), runs)


def _sequence_hashes(tokens: TokenizedTexts, width: int) -> np.ndarray:
    """Hash the `width` words starting at each position. Hashes are deterministic across tasks."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens.vocabulary.to_numpy(False)), np.uint64
    )[tokens.ids]
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + len(hashes)
        ]
    return hashes


def _pack_runs(texts_with_runs: DataFrame, window: int) -> DataFrame:
    """Explode to one row per run, with its words joined into a `packed` string and its first-pass `slice`."""
    explode_runs_expr = f"""
        inline(transform(runs, run -> struct(
            run.minimiser AS minimiser,
            CAST(pmod(xxhash64(document, run.start), run.n_slices) AS int) AS slice,
            run.n_slices AS n_slices,
            run.start AS start,
            run.n_windows AS n_windows,
            array_join(slice(words, run.start + 1, run.n_windows + {window - 1}), ' ') AS packed)))"""
    words_col = F.when(F.isnotnull("runs"), words("text")).alias("words")
    return texts_with_runs.select("document", "runs", words_col).selectExpr(
        "document", explode_runs_expr
    )


def _find_duplicate_windows(
    batches: Iterator[pa.RecordBatch], window: int, hand_on: bool
) -> Iterator[pa.RecordBatch]:
    """Find windows that an earlier document has in the same slice, and emit them as resolved runs with null `packed`.

    If `hand_on` is set, also emit the unresolved windows of multi-slice buckets, reassigned to slices by window hash.
    """
    for runs in _rebatch_by_slice(batches):
        yield runs.filter(runs["packed"].is_null())
        tokens = split_words(runs["packed"].cast(pa.string()).fill_null(""))
        starts = tokens.window_starts(window)
        window_ids = tokens.window_ranks(window)[starts]
        doc_ids = runs["document"].field("doc_id").to_numpy()[tokens.owner[starts]]
        min_doc_ids = np.full(len(tokens.ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[window_ids]
        yield _build_duplicate_runs(runs, tokens, starts[is_duplicate])
        unresolved_starts = starts[
            ~is_duplicate & (runs["n_slices"].to_numpy()[tokens.owner[starts]] > 1)
        ]
        if hand_on and len(unresolved_starts):
            yield _partition_by_window_hash(runs, tokens, unresolved_starts, window)


def _rebatch_by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted runs so that no slice spans two batches, deduplicating runs that come from duplicate rows."""
    pending = []
    for batch in batches:
        (runs,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        key_columns = [
            *runs["document"].flatten(),
            *runs.drop_columns(["document", "packed"]).columns,
        ]
        runs = runs.take(
            find_run_starts(*(column.to_numpy() for column in key_columns))
        )
        last_slice_start = find_run_starts(
            runs["minimiser"].to_numpy(), runs["slice"].to_numpy()
        )[-1]
        pending = [runs[last_slice_start:]]
        if last_slice_start:
            yield runs[:last_slice_start]
    yield from pending


def _build_duplicate_runs(
    runs: pa.RecordBatch, tokens: TokenizedTexts, starts: np.ndarray
) -> pa.RecordBatch:
    boundaries = find_run_starts(tokens.owner[starts], starts - np.arange(len(starts)))
    n_windows = np.diff(boundaries, append=len(starts))
    return _parts(
        runs,
        tokens,
        starts[boundaries],
        n_windows=n_windows,
        packed=pa.nulls(len(boundaries)),
    )


def _partition_by_window_hash(
    runs: pa.RecordBatch, tokens: TokenizedTexts, starts: np.ndarray, window: int
) -> pa.RecordBatch:
    """Return one subrun per run and target slice, spanning the first to the last window that hashes to that slice."""
    run_idx = tokens.owner[starts]
    target_slices = (
        _sequence_hashes(tokens, window)[starts].view(np.int64)
        % runs["n_slices"].to_numpy()[run_idx]
    )
    order = np.lexsort((starts, target_slices, run_idx))
    boundaries = find_run_starts(run_idx[order], target_slices[order])
    first = starts[order][boundaries]
    last = np.maximum.reduceat(starts[order], boundaries)
    packed = tokens.joined(first, last - first + window)
    return _parts(
        runs,
        tokens,
        first,
        n_windows=last - first + 1,
        slice=target_slices[order][boundaries],
        packed=packed,
    )


def _parts(
    runs: pa.RecordBatch,
    tokens: TokenizedTexts,
    starts: np.ndarray,
    **overrides: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    """Build subruns beginning at the token positions `starts`, inheriting parent columns except for `overrides`."""
    parent_runs = runs.drop_columns("packed").take(tokens.owner[starts])
    overrides["start"] = parent_runs["start"].to_numpy() + tokens.place[starts]
    columns = dict(zip(parent_runs.column_names, parent_runs.columns)) | overrides
    return pa.record_batch(
        [pa.array(columns[field.name]).cast(field.type) for field in runs.schema],
        runs.schema,
    )
