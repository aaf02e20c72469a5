"""Tests for graph algorithms on worst-case topologies."""

import random
from itertools import combinations, pairwise

import pytest

from citeloom.operators import graphs
from citeloom.operators.communities import citation_communities
from tests.support import builders as b
from tests.support.by_hand import compute_shortest_distances, group_by_key
from tests.support.sessions import assert_same_rows, create_no_broadcast_session
from tests.test_increments import counting_work

EDGE_SCHEMA = "src string, dst string"


def test_connected_components_of_long_chain_and_hub_across_partitions(spread_spark):
    chain = [f"c{n:04d}" for n in range(3000)]
    edges = [*pairwise(chain), *(("hub", f"s{n}") for n in range(2000)), ("", "x")]
    nodes = {node for edge in edges for node in edge} | {"alone"}
    components_df = graphs.cluster_nodes(
        b.create_df(spread_spark, "node string", [(node,) for node in nodes]),
        b.create_df(spread_spark, EDGE_SCHEMA, edges),
    )
    assert_same_rows(
        components_df.groupBy("group", "size").count(),
        [("", 2, 2), ("alone", 1, 1), ("c0000", 3000, 3000), ("hub", 2001, 2001)],
    )


def test_strongly_connected_components_with_adversarial_node_order(spark):
    rng = random.Random(5)
    cycles = [
        [f"{cycle_id:02d}{i}" for i in range(rng.randint(1, 4))]
        for cycle_id in range(8)
    ]
    edges = {
        (src, dst)
        for cycle in cycles
        for src, dst in zip(cycle, cycle[1:] + cycle[:1])
        if src != dst
    }
    edges |= {
        (rng.choice(src_cycle), rng.choice(dst_cycle))
        for src_cycle, dst_cycle in pairwise(cycles)
    }
    reachable = {
        node: compute_shortest_distances(group_by_key(edges), node)
        for cycle in cycles
        for node in cycle
    }
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    components_df = graphs.label_groups(
        graphs.strong_components(b.create_df(spark, EDGE_SCHEMA, edges))
    )
    assert_same_rows(
        components_df,
        [
            (node, min(scc), len(scc))
            for node, scc in scc_by_node.items()
            if len(scc) > 1
        ],
    )


def test_pagerank_without_dangling_nodes(spark):
    spokes = [f"s{n}" for n in range(9)]
    edges = [
        *((spoke, "hub") for spoke in spokes),
        *(("hub", spoke) for spoke in spokes),
        *pairwise([*spokes, "s0"]),
    ]
    nodes_df = b.create_df(spark, "node string", [(node,) for node in ["hub", *spokes]])
    scores = dict(
        graphs.pagerank(nodes_df, b.create_df(spark, EDGE_SCHEMA, edges)).collect()
    )
    # The ten scores sum to 10, and the hub receives half of each spoke's outgoing contribution.
    hub_score = (0.15 + 0.85 * 10 / 2) / (1 + 0.85 / 2)
    assert scores == pytest.approx(
        {"hub": hub_score} | dict.fromkeys(spokes, (10 - hub_score) / 9), rel=2e-7
    )


def test_pagerank_does_not_shuffle_contributions_from_converged_nodes(spark):
    session = create_no_broadcast_session(spark, adaptive=True)
    chain = [f"c{n}" for n in range(11)]
    session.conf.unset("spark.citeloom.rowsPerSlice")
    citing = [f"a{n}" for n in range(20)]
    cited = [f"b{n}" for n in range(500)]
    edges_df = b.create_df(
        session,
        EDGE_SCHEMA,
        [*((src, dst) for src in citing for dst in cited), *pairwise(chain)],
    )
    expected = dict.fromkeys(citing, 1) | dict.fromkeys(
        cited, 1 + 0.85 * len(citing) / len(cited)
    )
    expected |= {
        node: (1 - 0.85**position) / 0.15 for position, node in enumerate(chain, 1)
    }
    with counting_work(session) as metrics:
        scores = dict(
            graphs.pagerank(
                b.create_df(session, "node string", [(node,) for node in expected]),
                edges_df,
            ).collect()
        )
    assert scores == pytest.approx(
        {
            node: score * len(expected) / sum(expected.values())
            for node, score in expected.items()
        },
        2e-7,
    )
    # Partitioning the edges takes two shuffles. The chain then needs twelve iterations, and the other nodes only two.
    assert metrics["shuffled"] < 2 * edges_df.count() + 20 * len(expected)


def test_labels_propagate_across_checkpoints(spark):
    chain = [str(n) for n in range(2 * graphs.STEPS_PER_CHECKPOINT + 2)]
    seeds_df = b.create_df(spark, "node string, label int", [("0", 0), ("alone", 0)])
    labels_df = graphs.spread_least(
        b.create_df(spark, EDGE_SCHEMA, [*pairwise(chain), ("before", "0")]),
        seeds_df,
        "label + 1",
    )
    assert_same_rows(labels_df, [*((node, int(node)) for node in chain), ("alone", 0)])


def test_shared_hub_does_not_merge_communities(spark):
    groups = [[f"{group}{n}" for n in range(8)] for group in "abcdefghijkl"]
    citations = [pair for group in groups for pair in combinations([*group, "hub"], 2)]
    papers_df = b.create_df(
        spark,
        "inspire_papers",
        [(paper_id,) for paper_id in [*sum(groups, []), "hub", "alone"]],
    )
    assignments = (
        citation_communities(
            papers_df, b.create_df(spark, "inspire_references", citations)
        )
        .filter("id <> 'hub'")
        .collect()
    )
    communities = group_by_key((row.community, row.id) for row in assignments).values()
    assert sorted(map(sorted, communities)) == sorted([*groups, ["alone"]])
