"""Group the spelling variants in a corpus under their more frequent canonical forms.

Neighbours (words at edit distance 1) are found with a bit-sliced position index. A single index over the
whole vocabulary would compare every word with all others, so the vocabulary is sharded without losing
any pair. Two neighbours first differ at some position of the shorter word, and match outside any window
containing that position. Each word is therefore keyed, for its own length and for that length minus one,
by the characters outside each half of that length. Words with the same blocking key form a bucket, and
oversized buckets are split by halving their window again. Each task indexes the windows of many buckets,
and each word searches only the row range of its own bucket.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    from_raw_bytes,
    to_raw_bytes,
    find_run_starts,
    iter_slices,
    split_words,
    iter_group_batches,
)
from citeloom.llm.position_index import PositionIndex
from citeloom.runtime.scratch import materialize, materialize_counting, tidy
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    ensure_parallelism,
)

WORDS_PER_BUCKET = 4096

# A search takes one step per character, so longer windows are halved again unless the bucket has only one word.
LONGEST_WINDOW = 1 << 14

# Byte translation table applied before splitting on spaces, and the UTF-8 lead byte of U+00C0 to U+00FF.
_CASE_FOLD_TABLE = re.sub(rb"[^a-z]", b" ", bytes(range(256)).lower())
_ACCENTED_LEAD_BYTE = 0xC3


@tidy
def spelling_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Apply `group_variants` to words with at least `min_length` code points and at least `min_count` occurrences.

    A word is a run of A to Z (lowercased) and U+00C0 to U+00FF. Null texts contain no words.
    Duplicate rows are each counted, regardless of id. Texts and words are never truncated, empty
    input gives empty output, and other columns are ignored.
    """
    counts = word_counts(docs).filter(
        f"length(word) >= {min_length} AND n >= {min_count}"
    )
    return group_variants(materialize(counts), ratio)


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct `word` in the documents with its occurrence count `n`."""
    partial_counts = ensure_parallelism(docs.select("text")).mapInArrow(
        _count_words, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.expr("sum(n) AS n"))


@tidy
def group_variants(
    counts: DataFrame, ratio: int = 2, words_per_bucket: int = WORDS_PER_BUCKET
) -> DataFrame:
    """Add `form`, `root`, `n_near` and `form_n` to a materialized table of distinct non-null `word` and positive `n`.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. `form` is a word's
    most frequent neighbour (ties go to the lexicographically smallest) if that is at least `ratio` times as
    frequent, and null otherwise. `root` is the end of the chain of forms, or the word itself if it has no form.
    """
    if ratio < 2:
        raise ValueError(
            "A form must be at least twice as frequent, or forms could lead in a circle."
        )
    bucketed = repartition_across_tasks(
        _assign_buckets(counts, words_per_bucket), "bucket"
    )
    shards = bucketed.sortWithinPartitions("bucket", F.desc("n"), "word")
    matches = shards.mapInArrow(
        _search_shards, "word string, n_near bigint, near string, near_n bigint"
    )
    best_neighbour = F.expr("min(struct(-near_n AS less, near)) AS best")
    neighbour_stats = matches.groupBy("word").agg(
        F.expr("sum(n_near) AS n_near"), best_neighbour
    )
    with_forms = counts.join(neighbour_stats, "word", "left").selectExpr(
        "word",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF(-best.less >= {ratio} * n, best.near, NULL) AS form",
        "IF(form IS NULL, NULL, -best.less) AS form_n",
    )
    with_forms = materialize(with_forms)
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _assign_buckets(counts: DataFrame, words_per_bucket: int) -> DataFrame:
    """Return one row per word and `bucket` it belongs to, with the word's `window` in that bucket.

    A bucket contains the words of length `shorter` or `shorter + 1` that match outside positions `low`
    to `high` of the shorter words. It is responsible for the pairs that first differ in that range.
    A single-position window is not split further, but the alphabet size then bounds the bucket size.
    """
    rows = counts.selectExpr("word", "n", "explode(array(0, 1)) AS extra").filter(
        "length(word) >= extra"
    )
    rows = rows.selectExpr(
        "*", "length(word) - extra AS shorter", "0 AS low", "shorter AS high"
    )
    assigned = []
    while True:
        rows = _split_buckets(rows)
        capacity = F.expr(
            f"IF(high - low > {LONGEST_WINDOW}, 1, {words_per_bucket}) AS room"
        )
        bucket_sizes = rows.filter("high - low > 1").groupBy("bucket", capacity).count()
        oversized, n_oversized = materialize_counting(
            bucket_sizes.filter("count > room").select("bucket")
        )
        if not n_oversized:
            window_expr = "substr(word, low + 1, high - low + extra) AS window"
            rows = reduce(DataFrame.unionByName, [*assigned, rows])
            return rows.selectExpr(
                "bucket",
                "word",
                "n",
                window_expr,
                "extra = 0 AS is_short",
                "high = shorter AS is_last",
            )
        assigned.append(spread_join(rows, oversized, "bucket", "left_anti"))
        rows = materialize(spread_join(rows, oversized, "bucket", "left_semi"))


def _split_buckets(rows: DataFrame) -> DataFrame:
    midpoint = "int((low + high) DIV 2)"
    halves = f"IF(high - low > 1, array(array(low, {midpoint}), array({midpoint}, high)), array(array(low, high)))"
    rows = rows.selectExpr(
        "word", "n", "extra", "shorter", f"explode({halves}) AS half"
    )
    return rows.selectExpr(
        *("* EXCEPT (half)", "half[0] AS low", "half[1] AS high"),
        "concat(low, ' ', high, ' ', left(word, low), right(word, shorter - high)) AS bucket",
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form by pointer jumping, doubling the distance on each pass."""
    roots = with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = spread_join(roots, roots.toDF("root", "further"), "root", "left")
        joined, n_updated = materialize_counting(joined, "further IS NOT NULL")
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if not n_updated:
            return roots


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbour count and best neighbour (first in sort order) for each word and bucket with a match."""
    for shard, bucket_starts in iter_group_batches(batches, "bucket"):
        sizes = np.diff(bucket_starts, append=len(shard))
        code_points = np.frombuffer(
            to_raw_bytes(shard["window"])[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        _, char_ids = np.unique(code_points, return_inverse=True)
        index = PositionIndex(char_ids, pc.utf8_length(shard["window"]).to_numpy())
        word_idx, neighbour_idx, at_end = index.one_edit_apart(
            bucket_starts.repeat(sizes), (bucket_starts + sizes).repeat(sizes)
        )

        # Skip pairs that belong to another bucket: two longer words, or words that first differ after the window.
        is_short, is_last = (
            shard[name].to_numpy(False) for name in ("is_short", "is_last")
        )
        pair_keys = (word_idx * len(shard) + neighbour_idx)[
            (is_short[word_idx] | is_short[neighbour_idx])
            & (is_last[word_idx] | ~at_end)
        ]
        word_idx, neighbour_idx = np.divmod(np.sort(pair_keys), len(shard))
        group_starts = find_run_starts(word_idx)
        yield pa.record_batch(
            {
                "word": shard["word"].take(word_idx[group_starts]),
                "n_near": np.diff(group_starts, append=len(word_idx)),
                "near": shard["word"].take(neighbour_idx[group_starts]),
                "near_n": shard["n"].take(neighbour_idx[group_starts]).cast(pa.int64()),
            }
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_counts = pa.concat_tables(
            map(_count_words_in_slice, iter_slices(batch["text"]))
        )
        batch_counts = slice_counts.group_by("word", use_threads=False).aggregate(
            [("n", "sum")]
        )
        yield from batch_counts.rename_columns(["word", "n"]).to_batches()


def _count_words_in_slice(texts: pa.StringArray) -> pa.Table:
    data, offsets = to_raw_bytes(texts)
    folded = np.frombuffer(_CASE_FOLD_TABLE, np.uint8)[data]
    lead_positions = np.flatnonzero(data == _ACCENTED_LEAD_BYTE)
    folded[lead_positions], folded[lead_positions + 1] = (
        data[lead_positions],
        data[lead_positions + 1],
    )
    words = split_words(from_raw_bytes(folded, offsets, pa.string()))
    return pa.table(
        {
            "word": words.vocabulary,
            "n": np.bincount(words.ids, minlength=len(words.vocabulary)),
        }
    )
