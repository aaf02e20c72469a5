"""Approximate nearest neighbour search by cosine similarity, merging results from one small-world graph per shard.

Rows are assigned to the cell of their nearest centroid, and oversized cells are split into multiple shards.
A query probes only its nearest cells. The number of probes and the beam width are tuned by measuring
recall. Well-clustered vectors need only a few probes, regardless of table size.

The embeddings and queries tables both have the columns `vec_id` and `embedding`. Rows are skipped if the id
is null or the vector is null, zero, or has null or non-finite components. Duplicate ids are resolved by
keeping the minimum vector, and only vectors of the same dimension are compared. Other columns are ignored,
and the result is empty if either table is empty.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeloom.llm.arrays import to_list_array
from citeloom.llm.cells import (
    Cells,
    by_length,
    l2_normalize,
    fit_cells,
    to_matrix,
    l2_norms,
    rescale_vectors,
    to_unit_vectors,
)
from citeloom.llm.small_world import (
    NO_NODE,
    build_layers,
    allocate_layers,
    iter_vector_batches,
    search_layers,
)
from citeloom.runtime.ordering import top_n_per_group
from citeloom.runtime.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
    scope,
    tidy,
)
from citeloom.runtime.session import get_task_count
from citeloom.runtime.skew import spread_join

# Target and minimum rows per cell for fitting centroids. The target applies only if the sample size limit allows.
SAMPLES_PER_CELL = 256
MIN_SAMPLES_PER_CELL = 8

MIN_BEAM_WIDTH = 64

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


@dataclass(frozen=True)
class GraphConfig:
    """Index settings: maximum rows per shard, links per layer for a new node, and beam width during construction.

    Cells average half a shard in size. Their centroids are fitted on the driver, using at most `sample_rows` rows.
    """

    shard_rows: int = 8192
    degree: int = 16
    build_beam: int = 64
    sample_rows: int = 1 << 17


@dataclass(frozen=True)
class SearchParams:
    """Search settings: each query searches its `probes` nearest cells (all if None) with a beam width of `beam`."""

    probes: int | None = None
    beam: int = 128


class VectorIndex(NamedTuple):
    """A sharded graph index. `nodes` has one row per `shard` and distinct `vector`, with `cell`, `vec_ids` and `neighbours`.

    `neighbours` is a flat array of the node's links in the base layer, followed by those in each higher layer it is in.
    `cell_rows` and `cell_shards` hold the row and shard counts per cell.
    """

    nodes: DataFrame
    cells: Cells
    cell_rows: np.ndarray
    cell_shards: np.ndarray
    degree: int

    @property
    def n_shards(self) -> int:
        return int(self.cell_shards.sum())


@tidy
def build_index(
    embeddings: DataFrame, shape: GraphConfig = GraphConfig()
) -> VectorIndex:
    """Eagerly index all valid rows and materialize the result in the shared scratch directory."""
    if not 2 <= shape.degree <= shape.build_beam:
        raise ValueError("The degree must lie between 2 and the beam.")
    rows, n_rows = materialize_counting(_clean_embeddings(embeddings))
    n_cells = max(2 * n_rows // shape.shard_rows, 1)
    sample = _sample(rows, min(n_cells * SAMPLES_PER_CELL, shape.sample_rows))
    cells = fit_cells(sample, max(len(sample) / n_cells, MIN_SAMPLES_PER_CELL))

    def assign_nearest_cell(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(points)), cells.nearest(points, 1)[:, 0]

    assigned = materialize(_with_cells(rows, assign_nearest_cell))
    counts = dict(assigned.groupBy(F.expr("cells[0]")).count().collect())
    cell_rows = np.array(
        [counts.get(cell, 0) for cell in range(max(counts, default=0) + 1)]
    )
    cell_shards = -(-cell_rows // shape.shard_rows)
    shard_sql = "first_shard + int(pmod(xxhash64(vec_id), n_shards)) AS shard"
    sharded = _with_shards(assigned, cell_shards).selectExpr(
        *rows.columns, "cell", shard_sql
    )

    vector_type = rows.schema["vector"].dataType.simpleString()
    schema = f"shard int, cell int, dims int, node int, vec_ids array<bigint>, vector {vector_type}"
    shards = sharded.repartitionById(max(int(cell_shards.sum()), 1), "shard").groupBy(
        "shard", "dims"
    )
    nodes = shards.applyInArrow(
        lambda shard: _build_shard(shard, shape), f"{schema}, neighbours array<int>"
    )
    return VectorIndex(
        materialize(nodes),
        cells.only(np.flatnonzero(cell_rows)),
        cell_rows,
        cell_shards,
        shape.degree,
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    effort: SearchParams | None = None,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return each query's approximate `k` nearest rows, excluding its own id, as `query_id`, `rank`, `vec_id`, `score`.

    `score` is the double-precision cosine similarity of the original vectors, and the smaller id wins ties.
    If `effort` is omitted, `tune_search_params` selects it. A query probes extra cells if its cells have too few
    rows. Each shard is searched one block of queries at a time, and shards with no queries are not read.
    """
    effort = effort or tune_search_params(index, queries, k)
    results = _search(index, _clean_embeddings(queries), k, effort, queries_per_block)
    return results.selectExpr("query_id", "place AS rank", "vec_id", "score")


def tune_search_params(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.96,
    max_queries: int = 256,
) -> SearchParams:
    """Find search parameters that reach the target `recall` at `k` on a sample of at most `max_queries` queries.

    The probe count is derived from the cells containing the true neighbours and uses half of the error budget.
    The beam width is then doubled until the search meets the target or the beam covers the largest cell.
    """
    with scope(queries.sparkSession):
        benchmark = _RecallBenchmark(index, queries, k, max_queries)
        params = SearchParams(benchmark.probes_for(sqrt(recall)), MIN_BEAM_WIDTH)
        while params.beam < index.cell_rows.max() and benchmark.recall(params) < recall:
            params = replace(params, beam=2 * params.beam)
        return params


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    effort: SearchParams,
    k: int = 5,
    max_queries: int = 1000,
) -> float:
    """Measure recall at `k` for the given search parameters.

    Uses at most `max_queries` queries, sampled by a hash of their id. Returns 1 if they have no neighbours.
    """
    with scope(queries.sparkSession):
        return _RecallBenchmark(index, queries, k, max_queries).recall(effort)


class _RecallBenchmark:
    """A bounded query sample and its ground-truth neighbours, computed in one scan without shuffling the index."""

    def __init__(
        self, index: VectorIndex, queries: DataFrame, k: int, max_queries: int
    ):
        sample = _sample(_clean_embeddings(queries), max_queries)

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for nodes in chain.from_iterable(
                by_length(pa.table(batch)) for batch in batches
            ):
                query_batch = sample.filter(pc.equal(sample["dims"], nodes["dims"][0]))
                yield from _top_k_rows(
                    nodes, query_batch, k, _shortlist_candidates
                ).to_batches()

        self._index = index
        self._k = k
        self._sample = sample
        results = index.nodes.drop("neighbours").mapInArrow(
            brute_force_search, from_arrow_schema(_RESULT_SCHEMA)
        )
        self._true = _merged(results, k).toArrow()

    def probes_for(self, target_recall: float) -> int:
        """Return the number of cells each query must probe to cover `target_recall` of the true neighbours."""
        probe_order = {}
        for query_batch in by_length(self._sample):
            probe_order |= zip(
                query_batch["vec_id"].to_pylist(),
                self._index.cells.nearest(to_unit_vectors(query_batch)),
            )
        ground_truth = zip(
            self._true["query_id"].to_pylist(), self._true["cell"].to_pylist()
        )
        required_probes = [
            1 + np.argmax(probe_order[query_id] == cell)
            for query_id, cell in ground_truth
        ]
        return int(np.quantile(required_probes or [1], target_recall, method="higher"))

    def recall(self, effort: SearchParams) -> float:
        if not len(self._true):
            return 1.0
        queries = self._index.nodes.sparkSession.createDataFrame(self._sample)
        results = _search(
            self._index, queries, self._k, effort, len(self._sample)
        ).select("query_id", "vec_id")
        return len(
            self._true.join(
                results.toArrow(), ["query_id", "vec_id"], join_type="left semi"
            )
        ) / len(self._true)


def _search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    effort: SearchParams,
    queries_per_block: int,
) -> DataFrame:
    _, cells, cell_rows, cell_shards, degree = index

    def select_probe_cells(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest = cells.nearest(points, effort.probes and max(effort.probes, k + 1))
        rows_before = cell_rows[nearest].cumsum(axis=1) - cell_rows[nearest]
        probe_mask = (np.arange(nearest.shape[1]) < (effort.probes or np.inf)) | (
            rows_before <= k
        )
        return np.nonzero(probe_mask)[0], nearest[probe_mask]

    def search_shard(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        def search_graph(vectors: np.ndarray, points: np.ndarray, n: int) -> np.ndarray:
            layers = _decode_layers(nodes, degree)
            return search_layers(
                l2_normalize(vectors),
                layers,
                l2_normalize(points),
                min(max(effort.beam, n), len(nodes)),
            )

        nodes = nodes.sort_by("node")
        return _top_k_rows(nodes, asked, k, search_graph)

    shard_queries = _with_shards(
        materialize(_with_cells(queries, select_probe_cells)), cell_shards
    )
    shard_queries = shard_queries.selectExpr(
        *queries.columns,
        "explode(sequence(first_shard, first_shard + n_shards - 1)) AS shard",
    )
    block_counts, metrics = materialize_with_metrics(
        shard_queries.groupBy("shard").agg(
            F.expr(f"int(ceil(count(*) / {queries_per_block})) AS n_blocks")
        ),
        n_searches="coalesce(sum(n_blocks), 1)",
    )
    shard_queries = spread_join(shard_queries, block_counts, "shard").selectExpr(
        "*", "int(pmod(xxhash64(vec_id), n_blocks)) AS block"
    )
    nodes = index.nodes.join(block_counts, "shard").selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    n_tasks = min(
        metrics["n_searches"], max(index.n_shards, get_task_count(queries.sparkSession))
    )
    nodes, shard_queries = (
        df.selectExpr("* EXCEPT (n_blocks)", f"(shard + block) % {n_tasks} AS task")
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "block", "dims")
        for df in (nodes, shard_queries)
    )
    return _merged(
        nodes.cogroup(shard_queries).applyInArrow(
            search_shard, from_arrow_schema(_RESULT_SCHEMA)
        ),
        k,
    )


def _merged(results: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(results, "query_id", "score DESC, vec_id", k)


def _sample(rows: DataFrame, n_rows: int) -> pa.Table:
    return (
        rows.orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id")
        .limit(n_rows)
        .toArrow()
    )


def _with_cells(
    rows: DataFrame, assign_cells: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Add a `cells` column using `assign_cells`, which maps unit vectors of one dimension to (row, cell) pairs."""

    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(by_length, batches)):
            row_idx, cell_ids = assign_cells(to_unit_vectors(batch))
            yield batch.append_column(
                "cells", to_list_array(row_idx, len(batch), cell_ids.astype(np.int32))
            )

    return rows.mapInArrow(append_cells, f"{rows.schema.toDDL()}, cells array<int>")


def _with_shards(rows: DataFrame, cell_shards: np.ndarray) -> DataFrame:
    """Explode `cells` into one row per `cell` and add that cell's `first_shard` and `n_shards`."""
    layout = {
        "cell": np.arange(len(cell_shards)),
        "first_shard": np.cumsum(cell_shards) - cell_shards,
    }
    layout = pa.table(
        {
            name: values.astype(np.int32)
            for name, values in (layout | {"n_shards": cell_shards}).items()
        }
    )
    # Safe to broadcast because the sample size bounds the number of cells.
    non_empty_cells = F.broadcast(
        rows.sparkSession.createDataFrame(layout).where("n_shards > 0")
    )
    return rows.selectExpr("* EXCEPT (cells)", "explode(cells) AS cell").join(
        non_empty_cells, "cell"
    )


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite_sql = (
        "forall(embedding, x -> coalesce(abs(x) < double('infinity'), false))"
    )
    return (
        embeddings.where(
            f"vec_id IS NOT NULL AND {is_finite_sql} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy(F.expr("bigint(vec_id) AS vec_id"))
        .agg(F.expr("min(embedding) AS vector"))
        .withColumn("dims", F.size("vector"))
    )


def _build_shard(rows: pa.Table, shape: GraphConfig) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share one node, since links between them would displace all others."""
    unique_vectors, inverse = np.unique(to_matrix(rows), axis=0, return_inverse=True)
    n_nodes, dims = unique_vectors.shape
    permutation = np.random.default_rng(0).permutation(n_nodes)
    vectors = unique_vectors[permutation]
    row_to_node = np.argsort(permutation)[inverse]
    layers = build_layers(
        l2_normalize(rescale_vectors(vectors)), shape.degree, shape.build_beam
    )

    ids = rows["vec_id"].to_numpy()
    sort_order = np.lexsort((ids, row_to_node))
    source_nodes = _link_source_nodes(layers)
    links = np.concatenate([layer.ravel() for layer in layers])[
        np.argsort(source_nodes, kind="stable")
    ]
    return pa.table(
        {
            **{name: rows[name][:n_nodes] for name in ("shard", "cell", "dims")},
            "node": np.arange(n_nodes, dtype=np.int32),
            "vec_ids": to_list_array(row_to_node[sort_order], n_nodes, ids[sort_order]),
            "vector": to_list_array(
                np.arange(n_nodes).repeat(dims), n_nodes, vectors.ravel()
            ),
            "neighbours": to_list_array(np.sort(source_nodes), n_nodes, links),
        }
    )


def _link_source_nodes(layers: list[np.ndarray]) -> np.ndarray:
    """Return the source node of each link, in layer order."""
    return np.concatenate(
        [np.arange(len(layer)).repeat(layer.shape[1]) for layer in layers]
    )


def _decode_layers(nodes: pa.Table, degree: int) -> list[np.ndarray]:
    neighbours = nodes["neighbours"].combine_chunks()
    links = neighbours.values.to_numpy()
    starts = neighbours.offsets.to_numpy()
    layers = allocate_layers(len(nodes), degree)
    offset = 0
    for layer in layers:
        layer[:] = links[
            starts[: len(layer), None] + offset + np.arange(layer.shape[1])
        ]
        offset += layer.shape[1]
    return layers


def _shortlist_candidates(vectors: np.ndarray, asked: np.ndarray, n: int) -> np.ndarray:
    """Return candidate indices guaranteed to include each query's `n` nearest vectors, allowing for rounding error."""
    scores = l2_normalize(asked, np.float64) @ l2_normalize(vectors, np.float64).T
    n = min(n, len(vectors))
    n_candidates = (
        (scores >= np.partition(scores, -n, axis=1)[:, -n, None] - 1e-9)
        .sum(axis=1)
        .max()
    )
    return np.argpartition(scores, -n_candidates, axis=1)[:, -n_candidates:]


def _top_k_rows(
    nodes: pa.Table,
    queries: pa.Table,
    k: int,
    find_candidates: Callable[..., np.ndarray],
) -> pa.Table:
    """Rerank the nodes from `find_candidates` by exact score and return the top `k` rows per query."""
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    vectors = rescale_vectors(to_matrix(nodes))
    query_vectors = rescale_vectors(to_matrix(queries))
    # Fetch `k` + 1 nodes and `k` + 1 ids per node, since one may be the query itself.
    query_idx, node_idx, scores = _top_k_nodes(
        vectors, query_vectors, find_candidates(vectors, query_vectors, k + 1), k + 1
    )
    vec_ids = pc.list_slice(nodes["vec_ids"].combine_chunks(), 0, k + 1).take(node_idx)
    parent_idx = pc.list_parent_indices(vec_ids).to_numpy()
    query_idx = query_idx[parent_idx]
    node_idx = node_idx[parent_idx]
    scores = scores[parent_idx]
    results = pa.table(
        [
            queries["vec_id"].take(query_idx),
            vec_ids.flatten(),
            scores,
            nodes["cell"].take(node_idx),
        ],
        schema=_RESULT_SCHEMA,
    )
    results = results.filter(pc.not_equal(results["query_id"], results["vec_id"]))
    results = results.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    query_ids = results["query_id"].to_numpy()
    return results.filter(
        np.arange(len(results)) - np.searchsorted(query_ids, query_ids) < k
    )


def _top_k_nodes(
    vectors: np.ndarray, asked: np.ndarray, candidates: np.ndarray, n: int
) -> list[np.ndarray]:
    """Return query indices, node indices and cosine similarities for each query's top `n` candidates, including ties."""
    norms = l2_norms(vectors)
    results = []
    n = min(n, candidates.shape[1])
    for rows, points in iter_vector_batches(vectors, candidates):
        nodes = candidates[rows]
        queries = asked[rows, None]
        scores = np.where(
            nodes == NO_NODE,
            -np.inf,
            (points * queries).sum(axis=-1) / (norms[nodes] * l2_norms(queries)),
        )
        top_mask = (nodes != NO_NODE) & (
            scores >= np.partition(scores, -n, axis=1)[:, -n, None]
        )
        results.append(
            (rows.start + np.nonzero(top_mask)[0], nodes[top_mask], scores[top_mask])
        )
    return [np.concatenate(parts) for parts in zip(*results)]
