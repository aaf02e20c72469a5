"""Chosen Path trees over MinHash tokens (Christiani, Pagh and Sivertsen, 2018).

Each node samples 1 / threshold token positions on average, and assigns a set to one child per position based
on its token there. Two sets at the similarity threshold share one node per level in expectation, while less
similar sets diverge quickly. A node stops splitting when it is small, or when it is *dense*: its sets are so
similar on average that splitting would only replicate them.

Spark builds the upper levels of all trees breadth-first, as rows, until a node fits in a single task. That task
builds the subtrees below it, with as many repetitions as their depth requires. Only the sets in a deep node
therefore incur the cost of the extra repetitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil, comb, floor
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import find_run_starts
from citeloom.llm.shingles import N_TOKENS, TOKEN_BYTES
from citeloom.runtime.scratch import materialize, materialize_with_metrics
from citeloom.runtime.skew import spread_join

# A node is dense if its mean similarity, estimated from DENSITY_TOKENS tokens, reaches this fraction of the threshold.
DENSE_FRACTION = 0.9
DENSITY_TOKENS = 32

# Combined, the subtrees a task builds below a node miss no more pairs than this many levels of a single tree.
LEVELS_IN_TASK = 1

_MEMBER_COLUMNS = ("node", "set", "sketch")


@dataclass(frozen=True)
class RecallTarget:
    """Requires a pair exactly at `threshold` to be compared with probability at least `target`.

    Recall is higher for pairs above the threshold.
    """

    threshold: float
    target: float

    @cached_property
    def min_agreeing(self) -> int:
        """The minimum matching tokens for a pair to be verified. Uses up to half of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreeing_chances()), (1 - self.target) / 2, "right"
            )
        )

    def of_trees(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold shares a leaf in any of the trees and is verified."""
        return float(
            (
                self._agreeing_chances()[self.min_agreeing :]
                * (1 - self._missed(depths))
            ).sum()
        )

    def as_good_as(self, depths: list[int], depth: int) -> bool:
        """Check that the trees' combined miss probability never exceeds that of a single tree of `depth`."""
        return bool((self._missed(depths) <= self._missed([depth])).all())

    def trees_lacking(self, depths: list[int], depth: int) -> int:
        """Return the number of additional trees of `depth` needed to reach the target recall."""
        n_trees = 0
        while self.of_trees([*depths, *[depth] * n_trees]) < self.target:
            n_trees += 1
        return n_trees

    def _missed(self, depths: list[int]) -> np.ndarray:
        """Return the probability that all trees miss a pair, for each matching token count from `min_agreeing` up."""
        match_rates = np.arange(self.min_agreeing, N_TOKENS + 1) / N_TOKENS
        branching_factor = 1 / self.threshold
        miss_probs = [np.zeros(len(match_rates))]
        for _ in range(max(depths, default=0)):
            child_miss_prob = 1 - match_rates * (1 - miss_probs[-1])
            miss_probs.append(
                child_miss_prob ** floor(branching_factor)
                * (1 - branching_factor % 1 * (1 - child_miss_prob))
            )
        return np.prod([miss_probs[depth] for depth in depths], axis=0)

    def _agreeing_chances(self) -> np.ndarray:
        """Return the binomial distribution of the matching token count for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                comb(N_TOKENS, n) * p**n * (1 - p) ** (N_TOKENS - n)
                for n in range(N_TOKENS + 1)
            ]
        )


class PathForest(NamedTuple):
    """The (`node`, `set`, `sketch`) rows of nodes that fit in a task (`fitting`) and of larger `dense` nodes, if any."""

    fitting: DataFrame
    dense: DataFrame | None


class LeafBatch(NamedTuple):
    """Sketch row indices (`rows`) sorted by `leaf`. `are_dense` is true for dense leaves and false for small ones."""

    rows: np.ndarray
    leaf: np.ndarray
    are_dense: bool


def build_forest(
    sets: DataFrame, recall: RecallTarget, max_task_sets: int, seed: int
) -> PathForest:
    """Build trees over a materialized DataFrame of `set`, `tokens` and `sketch` until the recall target is met.

    A sketch holds one byte per token. Nodes with at most `max_task_sets` sets are left to `build_subtrees`.
    """
    fitting_dfs, dense_dfs, depths = [], [], []
    while n_trees := recall.trees_lacking(
        depths, max(depths, default=1 + LEVELS_IN_TASK)
    ):
        roots_df = sets.selectExpr(
            "*",
            f"explode(sequence({len(depths)}, {len(depths) + n_trees - 1})) AS tree",
        )
        members_df = _build_first_level(
            roots_df.withColumn("node", F.xxhash64("tree", F.lit(seed))), sets, recall
        )
        depth = 1
        while True:
            large_nodes_df, metrics = materialize_with_metrics(
                _find_large_nodes(members_df, recall.threshold, max_task_sets),
                n="count(*)",
                n_dense="count_if(is_dense)",
            )
            flagged_df = spread_join(members_df, large_nodes_df, "node", "left")
            fitting_dfs.append(
                (
                    flagged_df.filter("is_dense IS NULL")
                    if metrics["n"]
                    else members_df
                ).select(*_MEMBER_COLUMNS)
            )
            dense_dfs += (
                [flagged_df.filter("is_dense").select(*_MEMBER_COLUMNS)]
                if metrics["n_dense"]
                else []
            )
            if metrics["n"] == metrics["n_dense"]:
                break
            members_df = materialize(
                _expand_children(
                    flagged_df.filter("NOT is_dense"), "sketch", 1, recall
                ).select(*_MEMBER_COLUMNS)
            )
            depth += 1
        depths += [depth + LEVELS_IN_TASK] * n_trees
    return PathForest(
        reduce(DataFrame.union, fitting_dfs),
        materialize(reduce(DataFrame.union, dense_dfs)) if dense_dfs else None,
    )


def build_subtrees(
    sketches: np.ndarray, node: int, recall: RecallTarget, max_leaf_sets: int
) -> Iterator[LeafBatch]:
    """Yield the leaves of independent subtrees below a node, within a task. The node ID seeds the random splits."""
    rng = np.random.default_rng(node % 2**64)
    depths = []
    branching_factor = 1 / recall.threshold
    while not recall.as_good_as(depths, LEVELS_IN_TASK):
        stack = [(np.arange(len(sketches)), 0)]
        max_depth = 0
        while stack:
            rows, depth = stack.pop()
            if _is_dense(sketches[rows], recall.threshold):
                yield LeafBatch(rows, np.zeros(len(rows), int), True)
                continue
            max_depth = max(max_depth, depth + 1)
            for position in rng.integers(
                N_TOKENS, size=floor(branching_factor + rng.random())
            ):
                sorted_rows = rows[np.argsort(sketches[rows, position], kind="stable")]
                child_ids = sketches[sorted_rows, position]
                is_small = np.bincount(child_ids)[child_ids] <= max_leaf_sets
                yield LeafBatch(sorted_rows[is_small], child_ids[is_small], False)
                large_children = np.split(
                    sorted_rows[~is_small], find_run_starts(child_ids[~is_small])
                )[1:]
                stack += [(child_rows, depth + 1) for child_rows in large_children]
        depths.append(max_depth)


def _is_dense(sketches: np.ndarray, threshold: float) -> bool:
    """Apply the same density test as `_find_large_nodes`, but using all tokens."""
    n = len(sketches)
    sign_sums = 2.0 * (sketches < 0x80).sum(axis=0) - len(sketches)
    return np.mean(sign_sums**2) - n >= DENSE_FRACTION * threshold * n * (n - 1)


def _build_first_level(
    roots_df: DataFrame, sets: DataFrame, recall: RecallTarget
) -> DataFrame:
    """Build the first tree level. Most of its nodes are singletons, so drop those before joining the sketches."""
    members_df = _expand_children(roots_df, "tokens", TOKEN_BYTES, recall).select(
        "node", "set"
    )
    non_singleton_df = spread_join(
        members_df,
        members_df.groupBy("node").count().filter("count > 1"),
        "node",
        "left_semi",
    )
    return materialize(non_singleton_df.join(sets, "set").select(*_MEMBER_COLUMNS))


def _expand_children(
    members_df: DataFrame, tokens_col: str, token_bytes: int, recall: RecallTarget
) -> DataFrame:
    """Assign members to child nodes. The parent node's hash determines how many token positions to use, and which."""
    branching_factor = 1 / recall.threshold
    has_extra_branch_sql = (
        f"pmod(xxhash64(node, 'count'), {2**30}) < {ceil(branching_factor % 1 * 2**30)}"
    )
    branches_df = members_df.selectExpr(
        "*",
        f"explode(sequence(1, {floor(branching_factor)} + int({has_extra_branch_sql}))) AS nth",
    )
    token_sql = f"substr({tokens_col}, int(pmod(xxhash64(node, nth), {N_TOKENS})) * {token_bytes} + 1, {token_bytes})"
    return branches_df.withColumn("node", F.expr(f"xxhash64(node, nth, {token_sql})"))


def _find_large_nodes(
    members_df: DataFrame, threshold: float, max_task_sets: int
) -> DataFrame:
    """Return each `node` that is too large for a single task, with an `is_dense` flag.

    Each token maps to a pseudorandom sign. The expected product of two sets' signs equals their
    similarity, so a node's mean pairwise similarity can be estimated from the sums of the signs.
    """
    sign_sums = (
        f"sum(IF(substr(sketch, {position + 1}, 1) < X'80', 1, -1))"
        for position in range(DENSITY_TOKENS)
    )
    sum_of_squares_sql = " + ".join(f"pow({sign_sum}, 2)" for sign_sum in sign_sums)
    similarity_sql = f"(({sum_of_squares_sql}) / {DENSITY_TOKENS} - count(*)) / (count(*) * (count(*) - 1D))"
    large_nodes_df = (
        members_df.groupBy("node").count().filter(f"count > {max_task_sets}")
    )
    large_node_members_df = spread_join(
        members_df, large_nodes_df.select("node"), "node", "left_semi"
    )
    return large_node_members_df.groupBy("node").agg(
        F.expr(f"{similarity_sql} >= {DENSE_FRACTION * threshold}D AS is_dense")
    )
