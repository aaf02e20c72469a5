"""Exact BM25 keyword search over an inverted index, for batches of queries.

Scoring every paper that shares a term with a query would be close to a cross join. Instead, each term
keeps a *champion list* of its highest-weighted papers, which gives a lower bound on the score of a
query's last hit. Non-essential terms, whose combined maximum weight is below that bound, generate no
candidates and are only looked up for papers matched by the essential terms (MaxScore; Turtle and
Flood, 1995).

A query still matches a constant fraction of all papers, so papers are partitioned into shards and queries
into blocks. Each task scores a *tile* of one shard and one block, and emits only its top hits.
"""

from itertools import groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import words
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.ordering import top_n_per_group
from citeloom.runtime.scratch import materialize, materialize_with_metrics, tidy
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    ensure_parallelism,
)
from citeloom.runtime.tasks import ROWS_PER_BATCH

# Standard BM25 parameters for term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

CHAMPIONS_PER_WORD = 100

# Target number of postings and of query terms per tile.
POSTINGS_PER_SHARD = 3_000_000
TERMS_PER_BLOCK = 1_000_000

# Hits are ranked by score rounded to this many decimals. A score within one rounding step of a bound may still tie.
SCORE_DECIMALS = 6
_SCORE_TOLERANCE = 2 * 10.0**-SCORE_DECIMALS
_RANKING_ORDER = f"round(score, {SCORE_DECIMALS}) DESC, id"


class InvertedIndex(NamedTuple):
    """`postings` has one row per `word` and paper `id`, with the `weight` it contributes to a score.

    `words` has one row per `word`, with its maximum weight (`best`) and its top papers' `id` and `weight` (`champions`).
    """

    postings: DataFrame
    words: DataFrame


class _QueryTerm(NamedTuple):
    """A query term and its postings within a tile. `papers` holds sorted indices, assigned in paper id order."""

    papers: np.ndarray
    weights: np.ndarray
    best: float
    is_weak: bool


def build_weighted_postings(texts: DataFrame) -> DataFrame:
    """Build BM25-weighted postings from a unique `id` and a `text`. Empty texts still count in corpus statistics."""
    tokenized, corpus_stats = materialize_with_metrics(
        ensure_parallelism(texts, "id").select(
            "id", words(F.coalesce("text", F.lit(""))).alias("words")
        ),
        n_papers="count(*)",
        mean_length="coalesce(avg(size(words)), 0)",
    )
    occurrences = tokenized.selectExpr(
        "explode(words) AS word", "id", "size(words) AS length"
    )
    term_freqs = materialize(occurrences.groupBy("word", "id", "length").count())
    doc_freqs = materialize(term_freqs.groupBy("word").agg(F.expr("count(*) AS n")))
    idf = f"ln(1 + ({corpus_stats['n_papers']} - n + 0.5D) / (n + 0.5D))"
    length_norm = f"{BM25_K1}D * ({1 - BM25_B}D + {BM25_B}D * length / {corpus_stats['mean_length']}D)"
    weight = f"{idf} * {BM25_K1 + 1}D * count / (count + {length_norm}) AS weight"
    return spread_join(term_freqs, doc_freqs, "word").selectExpr("word", "id", weight)


def champions(postings: DataFrame, per_word: int = CHAMPIONS_PER_WORD) -> DataFrame:
    """Build the index's `words` table of champion lists. Each task shuffles only its local top postings per word."""
    top_postings = top_n_per_group(
        postings, "word", "weight DESC, id", per_word
    ).groupBy("word")
    return top_postings.agg(
        F.expr("max(weight) AS best"),
        F.expr("collect_list(struct(id, weight)) AS champions"),
    )


@tidy
def best_hits(
    index: InvertedIndex,
    searches: DataFrame,
    n_hits: int = 10,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return the top papers for each unique `query_id` and its `text`, as `place` (1-based), `id` and `score`.

    A hit contains at least one query term, and repeated query terms count once. Ties go to the lowest id.
    With `skip_own_id`, the paper whose id equals the `query_id` is excluded. Queries with the same set
    of terms are deduplicated before searching, and a query without terms returns no hits.
    """
    normalized_text = F.array_join(F.sort_array(F.array_distinct(words("text"))), " ")
    queries = materialize(searches.select("query_id", normalized_text.alias("spelled")))
    unique_queries = materialize(
        queries.select("spelled")
        .distinct()
        .withColumn("search", F.monotonically_increasing_id())
    )
    n_needed = n_hits + skip_own_id
    terms = _build_query_terms(
        index,
        unique_queries.selectExpr("search", "explode(split(spelled, ' ')) AS word"),
        n_needed,
    )
    scored = _scored(
        prefilter_by_keys(index.postings, "word", terms.select("word")), terms, n_needed
    )

    hits = top_n_per_group(scored, "search", _RANKING_ORDER, n_needed).groupBy("search")
    hits = unique_queries.join(
        hits.agg(F.expr("sort_array(collect_list(struct(place, id, score))) AS hits")),
        "search",
    )
    hits_expr = (
        f"slice(filter(hits, hit -> NOT hit.id <=> query_id), 1, {n_hits})"
        if skip_own_id
        else "hits"
    )
    ranked = spread_join(queries, hits, "spelled").selectExpr(
        "query_id", f"posexplode({hits_expr}) AS (before, hit)"
    )
    return ranked.selectExpr("query_id", "before + 1 AS place", "hit.id", "hit.score")


def _build_query_terms(
    index: InvertedIndex, query_words: DataFrame, n_hits: int
) -> DataFrame:
    """Return one row per `search` and indexed `word`, with its MaxScore bounds.

    `best` is the term's maximum weight, `floor` is the query's score lower bound, and `is_weak` marks
    non-essential terms.
    """
    indexed_terms = spread_join(
        query_words,
        prefilter_by_keys(index.words, "word", query_words.select("word")),
        "word",
    )
    champion_postings = indexed_terms.selectExpr("search", "inline(champions)")
    partial_scores = champion_postings.groupBy("search", "id").agg(
        F.expr("sum(weight) AS floor")
    )
    lower_bounds = top_n_per_group(
        partial_scores, "search", "floor DESC", n_hits
    ).filter(f"place = {n_hits}")
    terms = indexed_terms.drop("champions").join(lower_bounds, "search", "left")
    terms = terms.selectExpr(
        "search", "word", "best", f"coalesce(floor, 0) - {_SCORE_TOLERANCE}D AS floor"
    )
    cumulative_max_weight = "sum(best) OVER (PARTITION BY search ORDER BY best, word)"
    return materialize(
        terms.selectExpr("*", f"{cumulative_max_weight} < floor AS is_weak")
    )


def _scored(postings: DataFrame, terms: DataFrame, n_hits: int) -> DataFrame:
    """Compute the full `score` of every `search` and `id` pair that may be in the top `n_hits` of its shard."""
    parallelism = postings.sparkSession.sparkContext.defaultParallelism
    n_shards = max(ceil(postings.count() / POSTINGS_PER_SHARD), parallelism)
    n_blocks = max(ceil(terms.count() / TERMS_PER_BLOCK), 1)
    shards = postings.selectExpr(
        "*",
        f"int(pmod(xxhash64(id), {n_shards})) AS shard",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
    )
    blocks = terms.selectExpr(
        "*",
        f"explode(sequence(0, {n_shards - 1})) AS shard",
        f"int(pmod(xxhash64(search), {n_blocks})) AS block",
    )
    shards, blocks = (
        repartition_across_tasks(df, "shard", "block").groupBy("shard", "block")
        for df in (shards, blocks)
    )
    schema = f"search bigint, id {dict(postings.dtypes)['id']}, score double"
    return shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _score_tile(shard, block, n_hits), schema
    )


def _score_tile(postings: pa.Table, terms: pa.Table, n_hits: int) -> pa.Table:
    paper_ids = postings["id"].unique().sort()
    vocabulary = postings["word"].unique()
    paper_indices = pc.index_in(postings["id"], paper_ids).to_numpy()
    word_indices = pc.index_in(postings["word"], vocabulary).to_numpy().astype(np.int64)
    packed_keys, inverse = np.unique(
        word_indices << 32 | paper_indices, return_inverse=True
    )
    papers = packed_keys & 0xFFFFFFFF
    weights = np.bincount(inverse, postings["weight"].to_numpy())
    offsets = np.searchsorted(
        packed_keys, np.arange(len(vocabulary) + 1) << 32
    ).tolist()

    def to_query_term(row: dict) -> _QueryTerm:
        term_slice = slice(offsets[row["number"]], offsets[row["number"] + 1])
        return _QueryTerm(
            papers[term_slice], weights[term_slice], row["best"], row["is_weak"]
        )

    terms = terms.append_column(
        "number", pc.index_in(terms["word"], vocabulary)
    ).drop_null()
    terms = terms.sort_by(
        [(column, "descending") for column in ("search", "best", "word")]
    )
    rows = (
        row for batch in terms.to_batches(ROWS_PER_BATCH) for row in batch.to_pylist()
    )
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for (search_id, min_score), query_rows in groupby(
        rows, itemgetter("search", "floor")
    ):
        query_terms = list(map(to_query_term, query_rows))
        if not query_terms[0].is_weak:
            hit_indices, scores = _top_k_papers(query_terms, min_score, n_hits)
            hits.append((np.full(len(hit_indices), search_id), hit_indices, scores))
    search_ids, hit_indices, scores = map(np.concatenate, zip(*hits))
    return pa.table(
        {"search": search_ids, "id": paper_ids.take(hit_indices), "score": scores}
    )


def _top_k_papers(
    terms: list[_QueryTerm], min_score: float, n_hits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top papers and their scores, keeping near ties. `terms` must be sorted by descending max weight."""
    essential = [term for term in terms if not term.is_weak]
    non_essential = [term for term in terms if term.is_weak]
    partial_scores = np.bincount(
        np.concatenate([term.papers for term in essential]),
        np.concatenate([term.weights for term in essential]),
    )
    max_remaining = sum(term.best for term in non_essential)
    candidates = np.flatnonzero(partial_scores > max(min_score - max_remaining, 0))
    candidates, scores = _prune_candidates(
        candidates, partial_scores[candidates], max_remaining, min_score, n_hits
    )
    for term in non_essential:
        pos = term.papers[:-1].searchsorted(candidates)
        max_remaining -= term.best
        candidates, scores = _prune_candidates(
            candidates,
            scores + term.weights[pos] * (term.papers[pos] == candidates),
            max_remaining,
            min_score,
            n_hits,
        )
    order = np.argsort(-scores, kind="stable")
    candidates = candidates[order]
    scores = scores[order]
    # Among papers with identical scores, such as duplicates, only those with the lowest ids can be hits.
    keep_mask = np.ones(len(candidates), bool)
    keep_mask[n_hits:] = scores[n_hits:] != scores[:-n_hits]
    return candidates[keep_mask], scores[keep_mask]


def _prune_candidates(
    candidates: np.ndarray,
    scores: np.ndarray,
    max_remaining: float,
    min_score: float,
    n_hits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the candidates and scores that could still reach the top `n_hits` by gaining `max_remaining` weight."""
    if len(candidates) > n_hits:
        min_score = max(
            min_score, np.partition(scores, -n_hits)[-n_hits] - _SCORE_TOLERANCE
        )
    keep_mask = scores >= min_score - max_remaining
    return candidates[keep_mask], scores[keep_mask]
