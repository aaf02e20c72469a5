"""Hash-consed segment trees over the term counts of a few groups, and L1 distances between them.

A leaf holds a count, and an internal node is a pair of children. Identical nodes are deduplicated within
and across trees. Terms are sorted by frequency, so the long tail of zeros and small counts collapses to a
few nodes. All trees are processed one level at a time, so each step takes only a few vectorized operations.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

# Shares are fixed-point integers in billionths, computed by three-step long division to avoid overflow.
_DIVISION_STEPS = (1_000, 1_000, 1_000)
SCALE = int(np.prod(_DIVISION_STEPS))


class CountForest(NamedTuple):
    """The count at each leaf, the two `children` of each node per level (bottom-up), and each group's root."""

    leaves: np.ndarray
    children: list[np.ndarray]
    roots: np.ndarray


def build_hash_consed_forest(counts: np.ndarray) -> CountForest:
    """Build one tree per row of a count matrix whose width is a power of two."""
    nodes, leaves = pd.factorize(counts.ravel())
    children, n_nodes = [], len(leaves)
    while len(nodes) > len(counts):
        nodes, unique_pairs = pd.factorize(nodes[0::2] * n_nodes + nodes[1::2])
        children.append(np.column_stack(np.divmod(unique_pairs, n_nodes)))
        n_nodes = len(unique_pairs)
    return CountForest(leaves, children, nodes)


def compute_l1_distances(
    forest: CountForest, totals: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute the L1 distance for each pair of groups, with leaf counts normalized by the groups' `totals`.

    Both trees are traversed together. A subtree distance depends only on the two nodes and the two totals,
    so each such combination is computed once and memoized for all of its occurrences.
    """
    total_ids, distinct_totals = pd.factorize(totals)
    n_totals, memo_indices = len(distinct_totals), []
    total_pairs, left, right = (
        total_ids[one] * n_totals + total_ids[other],
        forest.roots[one],
        forest.roots[other],
    )
    for level in reversed([forest.leaves, *forest.children]):
        memo_index, unique_keys = pd.factorize(
            (total_pairs * len(level) + left) * len(level) + right
        )
        memo_indices.append(memo_index)
        total_pairs, left, right = np.unravel_index(
            unique_keys, (n_totals**2, len(level), len(level))
        )
        if level is not forest.leaves:
            total_pairs, left, right = (
                total_pairs.repeat(2),
                level[left].ravel(),
                level[right].ravel(),
            )

    left_totals, right_totals = (
        distinct_totals[ids] for ids in np.divmod(total_pairs, n_totals)
    )
    distances = np.abs(
        shares(forest.leaves[left], left_totals)
        - shares(forest.leaves[right], right_totals)
    )
    for memo_index in reversed(memo_indices[1:]):
        distances = distances[memo_index[0::2]] + distances[memo_index[1::2]]
    return distances[memo_indices[0]]


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute `SCALE * counts // totals` exactly, for totals below 9 * 10^15."""
    quotient, remainder = 0, counts
    for step in _DIVISION_STEPS:
        digits, remainder = np.divmod(remainder * step, totals)
        quotient = quotient * step + digits
    return quotient
