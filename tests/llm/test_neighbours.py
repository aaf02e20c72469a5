import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citeloom.llm import queries
from citeloom.llm.neighbours import (
    SearchParams,
    GraphConfig,
    build_index,
    tune_search_params,
    measure_recall,
    find_nearest_neighbours,
)
from citeloom.llm.small_world import NO_NODE, build_layers, search_layers
from tests.llm.corpus import sample_rows
from tests.support.sessions import assert_same_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_ids, k: int = 5) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector) for vec_id, vector in rows
    }
    nearest = []
    for query_id in query_ids:
        ranked = sorted(
            (-float(unit_vectors[query_id] @ unit_vector), i)
            for i, unit_vector in unit_vectors.items()
            if i != query_id
        )
        nearest += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return nearest


def recall(actual: list, expected: list[tuple]) -> float:
    scores = {(row.query_id, row.vec_id): row.score for row in actual}
    hits = [
        scores.get((query_id, vec_id)) == pytest.approx(score, abs=1e-12)
        for query_id, _, vec_id, score in expected
    ]
    assert len(actual) == len(expected)
    return np.mean(hits)


def test_query_has_high_recall_against_brute_force(spark, data_root):
    rows = sample_rows(data_root, "embeddings", "vec_id", "embedding")
    result = queries.nearest_embeddings(spark, str(data_root / "sf0.01"))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result.collect(), brute_force_knn(rows, [i for i, _ in rows if i % 50 == 0])
        )
        >= 0.98
    )


def test_recall_holds_in_full_shards_with_dense_cluster_and_many_duplicates(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(16_000, 64))
    vectors[:3000] = vectors[0] + 0.05 * vectors[:3000]
    vectors[3000:5000] = vectors[3000]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist()))
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    index = build_index(df)
    shard_sizes = [
        n_rows
        for _, n_rows in index.nodes.groupBy("shard")
        .agg(F.sum(F.size("vec_ids")))
        .collect()
    ]
    assert (
        sum(shard_sizes) == len(rows)
        and len(shard_sizes) == index.n_shards > 1
        and max(shard_sizes) < 1.05 * GraphConfig.shard_rows
    )
    result = find_nearest_neighbours(
        index, df.filter("vec_id % 200 = 0"), queries_per_block=30
    ).collect()
    assert recall(result, brute_force_knn(rows, range(0, len(rows), 200))) >= 0.95


@pytest.mark.parametrize("n_nodes", [1, 2, 9, 257, 700])
def test_layers_have_no_self_loops_or_duplicate_edges_and_all_nodes_are_reachable(
    n_nodes,
):
    vectors = (
        np.random.default_rng(n_nodes).normal(size=(n_nodes, 16)).astype(np.float32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    layers = build_layers(vectors, degree=8, beam=32)
    for adjacency in layers:
        for node, row in enumerate(adjacency):
            neighbours = row[row != NO_NODE].tolist()
            assert len(set(neighbours) - {node}) == len(neighbours) >= min(
                8, len(adjacency) - 1
            ) and max(neighbours, default=0) < len(adjacency)
    assert search_layers(vectors, layers, vectors, min(32, n_nodes))[
        :, 0
    ].tolist() == list(range(n_nodes))


def test_measure_recall_matches_recall_against_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(600, 32)).tolist()))
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    index = build_index(df, GraphConfig(300, degree=2, build_beam=2))
    query_df = df.filter("vec_id % 20 = 0")
    params = SearchParams(probes=2, beam=6)
    expected = recall(
        find_nearest_neighbours(index, query_df, effort=params).collect(),
        brute_force_knn(rows, range(0, 600, 20)),
    )
    assert 0 < expected < 0.9 and measure_recall(
        index, query_df, params
    ) == pytest.approx(expected)


def tune_and_evaluate_search(
    spark, vectors: np.ndarray, config: GraphConfig
) -> tuple[int, SearchParams, float]:
    """Return the shard count, the search parameters tuned on a sample, and their recall on held-out queries."""
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )
    index = build_index(df, config)
    params = tune_search_params(index, df.filter("vec_id % 50 = 1"))
    result = find_nearest_neighbours(
        index, df.filter("vec_id % 100 = 0"), effort=params
    ).collect()
    return (
        index.n_shards,
        params,
        recall(
            result,
            brute_force_knn(list(enumerate(vectors)), range(0, len(vectors), 100)),
        ),
    )


def test_clustered_vectors_need_few_shard_probes(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 64))[
        rng.integers(300, size=12_000)
    ] + 0.6 * rng.normal(size=(12_000, 64))
    n_shards, params, held_out_recall = tune_and_evaluate_search(
        spark, vectors, GraphConfig(shard_rows=400)
    )
    assert n_shards >= 50 and params.probes <= 3 and held_out_recall >= 0.93


def test_tuning_increases_probes_and_beam_for_random_high_dimensional_vectors(spark):
    n_shards, params, held_out_recall = tune_and_evaluate_search(
        spark, np.random.default_rng(6).normal(size=(9000, 256)), GraphConfig()
    )
    assert params.probes == n_shards and params.beam > 64 and held_out_recall >= 0.93


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (4, [2.0, 0.0]),
        (5, [-3e300, 4e300]),
        (6, [0.0, 1e-300]),
    ]
    invalid_rows = [
        (10, None),
        (11, [0.0, -0.0]),
        (12, [1.0, None]),
        (13, [math.nan, 1.0]),
        (14, [1.0, -math.inf]),
        (15, []),
    ]
    other_ignored_rows = [
        (None, [1.0, 0.0]),
        (16, [1.0, 0.0, 0.0]),
        valid_rows[1],
        (4, [3.0, 3.0]),
    ]
    df = spark.createDataFrame(
        valid_rows + invalid_rows + other_ignored_rows, EMBEDDING_SCHEMA
    ).selectExpr("*", "1 AS shard", "2 AS vector")
    result = find_nearest_neighbours(build_index(df, GraphConfig(shard_rows=5)), df)
    assert_same_rows(
        result, brute_force_knn(valid_rows, [vec_id for vec_id, _ in valid_rows])
    )


def test_ranks_by_id_when_more_than_k_neighbours_tie(spark):
    rows = [(vec_id, [2.0 ** (7 * vec_id % 40), 0.0]) for vec_id in range(40)]
    df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    result = find_nearest_neighbours(
        build_index(df, GraphConfig(shard_rows=20)), df, queries_per_block=3
    )
    assert_same_rows(result, brute_force_knn(rows, range(40)))


def test_empty_input_returns_no_neighbours(spark):
    df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    index = build_index(df)
    assert (
        find_nearest_neighbours(index, df).isEmpty()
        and measure_recall(index, df, SearchParams()) == 1
    )
