"""Audit the divergence in term distributions between the sources of each language.

Each source gets a smoothed distribution over its language's vocabulary, stored as exact integers scaled by 10^9.
The L1 distance between two distributions is computed on hash-consed segment trees over the term ids. Spark handles
the top of those trees: it partitions term ids into segments and sources into tiles, assigns each task the
subtrees of one segment for a pair of tiles, and sums the partial distances. This bounds the work per task,
even with a large vocabulary, a dominant source or many sources.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    find_run_starts,
    iter_slices,
    split_words,
    translate_bytes,
)
from citeloom.llm.count_trees import (
    SCALE,
    compute_l1_distances,
    build_hash_consed_forest,
)
from citeloom.runtime.ordering import top_n_per_group, with_row_number
from citeloom.runtime.scratch import materialize, tidy
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    ensure_parallelism,
)

# A task flushes its buffered counts once it holds this many.
COUNTS_PER_FLUSH = 2_000_000
_ROWS_PER_BATCH = 20_000

# Byte translation table applied before splitting terms on spaces.
_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x40\x5B-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)

_GROUP_KEYS = ["lang", "source"]
_PACKED_SCHEMA = "lang string, term string, n_documents bigint, sources array<string>, counts array<bigint>"


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for the divergence audit.

    A language's vocabulary contains the terms that occur in at least `min_documents` of its documents.
    `smoothing` is added to every count.

    The other two settings only affect partitioning: a task processes two tiles of about `tile_sources` trees,
    each covering `segment_terms` terms. `segment_terms` must be a power of two.
    """

    min_documents: int = 30
    smoothing: int = 5
    segment_terms: int = 2048
    tile_sources: int = 32

    def __post_init__(self):
        if self.smoothing < 1 or self.segment_terms.bit_count() != 1:
            raise ValueError(
                "The smoothing must be positive, and a segment must hold a power of two of terms."
            )


@tidy
def audit_sources(
    docs: DataFrame, n_terms: int = 50, audit: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return pairwise distances and overrepresented terms for each (`lang`, `source`) group.

    The output has the group keys plus `part`, `item`, `value` and `rank`.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A group's scaled probability
    for a term is 1 + floor(10^9 * (count + smoothing) / (total count + smoothing * vocabulary size)).

    Where `part` is `pair`, `item` is another source in the same language and `value` is the L1 distance
    between the two distributions, or 0 if the vocabulary is empty. Where `part` is `term`, the items are the
    `n_terms` terms used by the group whose probability most exceeds that of the whole language. Ranks
    start at 1 and are ordered by `value` descending, then `item` ascending.

    A null text, language or source is treated as ''. A group without terms still gets its `pair` rows.
    Duplicate rows are all counted, regardless of id. Texts are never truncated, empty input gives
    empty output, and other columns are ignored.
    """
    docs = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    counts = materialize(compute_term_counts(docs, audit.min_documents))
    groups = materialize(_groups(docs, counts, audit))
    order_by = "value DESC, item"
    pairs = _compute_source_distances(counts, groups, audit).selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY lang, source ORDER BY {order_by}) AS place",
        "'pair' AS part",
    )
    top_terms = top_n_per_group(
        _compute_excess_scores(counts, groups, audit), "lang, source", order_by, n_terms
    )
    combined = pairs.unionByName(top_terms.withColumn("part", F.lit("term")))
    return combined.selectExpr(*_GROUP_KEYS, "part", "item", "value", "place AS rank")


def compute_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the `count` of each vocabulary `term` per `lang` and `source`, with its language-wide `lang_count`.

    Tasks pre-aggregate by language and term, so even the most frequent term shuffles only one row per task flush.
    """
    partial_counts = ensure_parallelism(docs).mapInArrow(_count_terms, _PACKED_SCHEMA)
    with_doc_freq = partial_counts.withColumn(
        "n_documents", F.expr("sum(n_documents) OVER (PARTITION BY lang, term)")
    )
    return (
        with_doc_freq.filter(f"n_documents >= {min_documents}")
        .selectExpr(
            "lang", "term", "inline(arrays_zip(sources, counts)) AS (source, count)"
        )
        .groupBy("lang", "term", "source")
        .agg(F.expr("sum(count) AS count"))
        .selectExpr("*", "sum(count) OVER (PARTITION BY lang, term) AS lang_count")
    )


def _groups(docs: DataFrame, counts: DataFrame, audit: DivergenceConfig) -> DataFrame:
    """Return each group's smoothed `total` and its language's `lang_total`, vocabulary size `n_kept` and `n_sources`."""
    group_totals = counts.groupBy(_GROUP_KEYS).agg(F.expr("sum(count) AS n"))
    groups = (
        docs.select(_GROUP_KEYS)
        .distinct()
        .join(group_totals, _GROUP_KEYS, "left")
        .fillna({"n": 0})
    )
    vocab_sizes = counts.groupBy("lang").agg(F.expr("count(DISTINCT term) AS n_kept"))
    lang_stats = groups.groupBy("lang").agg(
        F.expr("sum(n) AS lang_n"), F.expr("count(*) AS n_sources")
    )
    smoothing_sql = f"{audit.smoothing} * n_kept"
    return spread_join(
        groups,
        lang_stats.join(vocab_sizes, "lang", "left").fillna({"n_kept": 0}),
        "lang",
    ).selectExpr(
        *_GROUP_KEYS,
        f"n + {smoothing_sql} AS total",
        f"lang_n + {smoothing_sql} AS lang_total",
        "n_kept",
        "n_sources",
    )


def _compute_excess_scores(
    counts: DataFrame, groups: DataFrame, audit: DivergenceConfig
) -> DataFrame:
    def probability_sql(count_col: str, total_col: str) -> str:
        return f"CAST({count_col} + {audit.smoothing} AS decimal(20, 0)) * {SCALE} DIV {total_col}"

    excess_sql = f"{probability_sql('count', 'total')} - {probability_sql('lang_count', 'lang_total')} AS value"
    return (
        spread_join(counts, groups, _GROUP_KEYS)
        .selectExpr(*_GROUP_KEYS, "term AS item", excess_sql)
        .filter("value > 0")
    )


def _compute_source_distances(
    counts: DataFrame, groups: DataFrame, audit: DivergenceConfig
) -> DataFrame:
    """Return the L1 distance (`value`) from each group to every other source (`item`) in its language."""
    segment_size = audit.segment_terms
    task_keys = ["lang", "segment", "low_tile", "high_tile"]
    segment_leaves = (
        spread_join(counts, _assign_term_ids(counts), ["lang", "term"])
        .groupBy(*_GROUP_KEYS, F.expr(f"term_id DIV {segment_size} AS segment"))
        .agg(
            F.expr(
                f"collect_list(struct(int(term_id % {segment_size}) AS leaf, count)) AS leaves"
            )
        )
    )
    segments = groups.selectExpr(
        "*",
        f"explode(sequence(0, greatest(n_kept - 1, 0) DIV {segment_size})) AS segment",
    )
    subtrees = segments.join(
        segment_leaves, [*_GROUP_KEYS, "segment"], "left"
    ).selectExpr(
        *(*_GROUP_KEYS, "segment", "total", "leaves"),
        f"least(n_kept - segment * {segment_size}, {segment_size}) AS n_leaves",
        f"ceil(n_sources / {audit.tile_sources}) AS n_tiles",
        "pmod(xxhash64(source), n_tiles) AS tile",
    )
    tile_pairs = subtrees.selectExpr(
        "*", "explode(sequence(0, n_tiles - 1)) AS other_tile"
    ).selectExpr(
        "*",
        "least(tile, other_tile) AS low_tile",
        "greatest(tile, other_tile) AS high_tile",
    )
    schema = "lang string, one string, other string, value bigint"
    partial_distances = (
        repartition_across_tasks(tile_pairs, *task_keys)
        .groupBy(task_keys)
        .applyInArrow(lambda table: _compute_tile_distances(table, audit), schema)
    )
    distances = partial_distances.groupBy("lang", "one", "other").agg(
        F.expr("sum(value) AS value")
    )
    return distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _assign_term_ids(counts: DataFrame) -> DataFrame:
    """Assign zero-based term ids within each language, in descending order of frequency."""
    vocabulary = counts.select("lang", "term", "lang_count").distinct()
    with_sort_key = vocabulary.selectExpr(
        "lang", "term", "struct(lang, -lang_count AS rarity, term) AS order"
    )
    numbered = with_row_number(with_sort_key, "order", "place")
    lang_offsets = numbered.groupBy("lang").agg(F.expr("min(place) AS first"))
    return spread_join(numbered, lang_offsets, "lang").selectExpr(
        "lang", "term", "place - first AS term_id"
    )


def _compute_tile_distances(subtrees: pa.Table, audit: DivergenceConfig) -> pa.Table:
    """Compute one segment's contribution to the L1 distance of each source pair in a pair of tiles."""
    subtrees = subtrees.sort_by("source").combine_chunks()
    leaves = subtrees["leaves"].chunk(0)
    tile = subtrees["tile"].to_numpy()
    # Padding leaves beyond the vocabulary are 0 in every tree, so they add nothing to the distance.
    counts = np.zeros((len(subtrees), audit.segment_terms), np.int64)
    counts[:, : subtrees["n_leaves"][0].as_py()] = audit.smoothing
    leaf_ids, leaf_counts = (field.to_numpy() for field in leaves.flatten().flatten())
    counts[pc.list_parent_indices(leaves).to_numpy(), leaf_ids] += leaf_counts

    left, right = np.triu_indices(len(subtrees), 1)
    if subtrees["low_tile"][0] != subtrees["high_tile"][0]:
        left, right = (side[tile[left] != tile[right]] for side in (left, right))
    distances = compute_l1_distances(
        build_hash_consed_forest(counts),
        np.maximum(subtrees["total"].to_numpy(), 1),
        left,
        right,
    )
    lang = subtrees["lang"]
    source = subtrees["source"]
    return pa.table(
        {
            "lang": lang.take(left),
            "one": source.take(left),
            "other": source.take(right),
            "value": distances,
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _TermCounter()
    for batch in batches:
        # Sort by group so that a group's texts share a slice and their counts are aggregated immediately.
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        offset = 0
        for texts in iter_slices(batch["text"]):
            counter.add(batch.slice(offset, len(texts)), texts)
            offset += len(texts)
            if len(counter) >= COUNTS_PER_FLUSH:
                yield from counter.packed()
                counter = _TermCounter()
    yield from counter.packed() if len(counter) else ()


class _TermCounter:
    """Buffer of a task's partial term counts. Groups and terms are dictionary-encoded to save memory."""

    def __init__(self) -> None:
        self._groups: dict[tuple[str, str], int] = {}
        self._spellings: list[pa.StringArray] = []
        self._counts: list[np.ndarray] = []

    def __len__(self) -> int:
        return sum(counts.shape[1] for counts in self._counts)

    def add(self, docs: pa.RecordBatch, texts: pa.StringArray) -> None:
        group_keys = zip(*(docs[name].to_pylist() for name in _GROUP_KEYS))
        group_ids = np.array(
            [self._groups.setdefault(key, len(self._groups)) for key in group_keys]
        )
        words = split_words(translate_bytes(texts, _NORMALIZATION_TABLE))
        term, doc_idx = np.divmod(
            np.sort(words.ids.astype(np.int64) * len(docs) + words.owner), len(docs)
        )
        starts = find_run_starts(term, group_ids[doc_idx])
        n_documents = np.diff(
            np.searchsorted(
                find_run_starts(term, doc_idx), np.append(starts, len(term))
            )
        )
        vocab_idx = sum(map(len, self._spellings)) + term[starts]
        count = np.diff(starts, append=len(term))
        self._counts.append(
            np.array(
                [vocab_idx, group_ids[doc_idx[starts]], n_documents, count], np.int32
            )
        )
        self._spellings.append(words.vocabulary)

    def packed(self) -> Iterator[pa.RecordBatch]:
        """Yield record batches with one row per language and term, holding the per-source counts."""
        langs, sources = map(pa.array, zip(*self._groups))
        terms = pa.concat_arrays(self._spellings).dictionary_encode()
        vocab_idx, group, n_documents, count = np.hstack(self._counts)
        term, lang = (
            terms.indices.to_numpy()[vocab_idx],
            langs.dictionary_encode().indices.to_numpy()[group],
        )
        order = np.lexsort((group, lang, term))
        starts = find_run_starts(term[order], group[order])
        n_documents, count = (
            np.add.reduceat(values[order], starts, dtype=np.int64)
            for values in (n_documents, count)
        )
        term, lang, group = (values[order[starts]] for values in (term, lang, group))
        bounds = np.append(find_run_starts(term, lang), len(term))
        for batch_start in range(0, len(bounds) - 1, _ROWS_PER_BATCH):
            batch_bounds = bounds[batch_start : batch_start + _ROWS_PER_BATCH + 1]
            row_starts = batch_bounds[:-1]
            batch_slice = slice(batch_bounds[0], batch_bounds[-1])
            offsets = (batch_bounds - batch_bounds[0]).astype(np.int32)
            yield pa.record_batch(
                {
                    "lang": langs.take(group[row_starts]),
                    "term": terms.dictionary.take(term[row_starts]),
                    "n_documents": np.add.reduceat(
                        n_documents[batch_slice], offsets[:-1]
                    ),
                    "sources": pa.ListArray.from_arrays(
                        offsets, sources.take(group[batch_slice])
                    ),
                    "counts": pa.ListArray.from_arrays(offsets, count[batch_slice]),
                }
            )
