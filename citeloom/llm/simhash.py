"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

The search is meet-in-the-middle: two fingerprints within the radius share a bit-flipped variant within
half the radius of both. Each distinct fingerprint emits all such variants, and equal variants are grouped.

The shuffle key is the cell, the lowest bits of a variant. One row represents all variants of a
fingerprint in a cell, and the cell's task enumerates them, so a few dozen rows are shuffled instead
of two thousand. A cell with too many variants is split on additional bits, so neither a large
corpus nor a dense cluster of near duplicates can overload a task.
"""

from functools import partial, reduce
from itertools import combinations, count, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import map_text_slices, find_run_starts, split_words
from citeloom.llm.documents import WrappedDocuments, document_key
from citeloom.operators.graphs import connected_components
from citeloom.runtime.scratch import materialize, materialize_counting, tidy
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    ensure_parallelism,
)

BITS = 64
HASH_SEED = 42
BITS_PER_SPLIT = 4
VARIANTS_PER_CELL = 3_000_000
SHINGLES_PER_BATCH = 100_000


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of the XXH64 hashes of its shingles.

    Words are delimited by ASCII whitespace and ASCII-lowercased. Shingles are weighted by frequency. A text
    with fewer than `shingle_words` words forms one shingle, and a text with no words has fingerprint zero.
    """
    return map_text_slices(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `radius`, so all null and empty texts form
    one group. Duplicate rows are preserved. `component_id` is null if every id in the group is null. Texts
    are never truncated, empty input yields empty output, and other columns are dropped.
    """
    members = _assign_groups(docs, shingle_words, radius)
    component_ids = members.groupBy("group").agg(
        F.expr("min(document.doc_id) AS component_id")
    )
    return spread_join(members, component_ids, "group").select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per group of `find_near_duplicate_groups`: the one with the lowest `doc_id`, nulls last.

    Ties are broken by the hash of the text, then by the hash of the other columns.
    All columns are returned unchanged, regardless of their names.
    """
    sort_key = "struct(document.doc_id IS NULL AS last, document)"
    representatives = (
        _assign_groups(docs, shingle_words, radius)
        .groupBy("group")
        .agg(F.expr(f"min({sort_key}).document AS document"))
    )
    wrapped = WrappedDocuments(docs)
    other_columns = ", ".join(name for name in wrapped.rows.columns if name != "text")
    row_number_expr = f"row_number() OVER (PARTITION BY document ORDER BY xxhash64(CAST(struct({other_columns}) AS string)))"
    unique_docs = wrapped.rows.withColumn("place", F.expr(row_number_expr)).filter(
        "place = 1"
    )
    return wrapped.restore(unique_docs.join(representatives, "document", "left_semi"))


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 3, variants_per_cell: int = VARIANTS_PER_CELL
) -> DataFrame:
    """Return verified edges (`src`, `dst`) among distinct `fingerprint` values that connect all pairs within `radius`.

    Among fingerprints that share a variant, only the one nearest to the variant is paired with the others.
    This preserves connectivity: any two within the radius share a variant at most `radius // 2` from one
    of them. The nearest fingerprint is no further from that variant, so it is within the radius of both.
    """
    cells = repartition_across_tasks(
        _partition_into_cells(fingerprints, (radius + 1) // 2, variants_per_cell),
        "depth",
        "cell",
    )
    pairs = cells.groupBy("depth", "cell").applyInArrow(
        lambda rows: _find_colliding_pairs(rows, radius), "src bigint, dst bigint"
    )
    return pairs.distinct()


@tidy
def _assign_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's `document` key, its `fingerprint` and a `group` id shared by all its near duplicates."""
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    fingerprints = materialize(
        texts.select(
            document_key(),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = materialize(
        link_fingerprints(
            materialize(fingerprints.select("fingerprint").distinct()), radius
        )
    )
    groups = connected_components(
        edges.selectExpr("string(src) AS src", "string(dst) AS dst")
    )
    groups = groups.selectExpr("bigint(node) AS fingerprint", "bigint(group) AS group")
    return spread_join(fingerprints, groups, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _compute_fingerprints(texts: pa.StringArray, shingle_words: int) -> pa.Int64Array:
    words = split_words(pc.ascii_lower(texts))
    shingle_widths = np.minimum(words.counts, shingle_words)
    starts = np.flatnonzero(words.place <= (words.counts - shingle_widths)[words.owner])
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    for offset in range(0, len(starts), SHINGLES_PER_BATCH):
        batch_starts = starts[offset : offset + SHINGLES_PER_BATCH]
        text_indices = words.owner[batch_starts]
        shingles = (
            words.joined(batch_starts, shingle_widths[text_indices])
            .cast(pa.binary())
            .to_numpy(False)
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            ">u8",
            len(batch_starts),
        )
        run_starts = find_run_starts(text_indices)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts[text_indices[run_starts]] += np.add.reduceat(
            bits, run_starts, dtype=np.int32
        )
    n_shingles = np.bincount(words.owner[starts], minlength=len(texts))
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None]).view(">i8").astype(np.int64)
    )


def _bit_flip_masks(positions: range, max_flips: int) -> np.ndarray:
    """Return all masks with at most `max_flips` bits set among `positions`, in ascending order of bit count."""
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(positions, n)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _partition_into_cells(
    fingerprints: DataFrame, max_flips: int, variants_per_cell: int
) -> DataFrame:
    """Return one row per `fingerprint` and `cell` of `depth` bits that contains any of its variants.

    Those variants end in the cell's bits and differ from the fingerprint in at most `spare` of the other bits.
    """
    rows = fingerprints.selectExpr("fingerprint", "0L AS cell", f"{max_flips} AS spare")
    finalized = []
    for depth in count(0, BITS_PER_SPLIT):
        n_variants = [
            sum(comb(BITS - depth, n) for n in range(flips_left + 1))
            for flips_left in range(max_flips + 1)
        ]
        cell_loads = rows.groupBy("cell").agg(
            F.sum(F.lit(n_variants)[F.col("spare")]).alias("load")
        )
        oversized_cells, n_oversized = materialize_counting(
            cell_loads.filter(f"load > {variants_per_cell} AND {depth} < {BITS}")
        )
        if not n_oversized:
            return reduce(
                DataFrame.unionByName,
                [*finalized, rows.withColumn("depth", F.lit(depth))],
            )
        finalized.append(
            spread_join(rows, oversized_cells, "cell", "left_anti").withColumn(
                "depth", F.lit(depth)
            )
        )
        rows = _split_cells(
            materialize(spread_join(rows, oversized_cells, "cell", "left_semi")),
            depth,
            max_flips,
        )


def _split_cells(rows: DataFrame, depth: int, max_flips: int) -> DataFrame:
    mask_literals = ", ".join(
        f"{mask}L"
        for mask in _bit_flip_masks(range(depth, depth + BITS_PER_SPLIT), max_flips)
    )
    next_bits = f"(fingerprint ^ flip) & shiftleft({2**BITS_PER_SPLIT - 1}L, {depth})"
    return (
        rows.selectExpr("*", f"explode(array({mask_literals})) AS flip")
        .selectExpr(
            "fingerprint",
            f"cell | ({next_bits}) AS cell",
            "spare - bit_count(flip) AS spare",
        )
        .filter("spare >= 0")
    )


def _find_colliding_pairs(rows: pa.Table, radius: int) -> pa.Table:
    """Enumerate the variants in one cell and pair the fingerprints whose variants collide."""
    depth = rows["depth"][0].as_py()
    cell = rows["cell"][0].as_py()
    rows = rows.sort_by("fingerprint")
    fingerprints = rows["fingerprint"].to_numpy()
    flips_left = rows["spare"].to_numpy()
    base_variants = fingerprints >> depth << depth | cell
    hamming_balls = [
        (
            np.flatnonzero(flips_left == n).astype(np.int32),
            _bit_flip_masks(range(depth, BITS), n),
        )
        for n in np.unique(flips_left)
    ]
    variants = np.concatenate(
        [
            (base_variants[indices, None] ^ masks).ravel()
            for indices, masks in hamming_balls
        ]
    )
    row_indices = np.concatenate(
        [np.repeat(indices, len(masks)) for indices, masks in hamming_balls]
    )

    order = np.argsort(variants)
    equals_next = np.diff(variants[order]) == 0
    colliding = order[np.append(equals_next, False) | np.append(False, equals_next)]
    variants = variants[colliding]
    members = fingerprints[row_indices[colliding]]

    order = np.lexsort((members, _hamming_distance(members, variants), variants))
    members = members[order]
    run_starts = find_run_starts(variants[order])
    nearest = np.repeat(members[run_starts], np.diff(run_starts, append=len(members)))
    is_edge = (nearest != members) & (_hamming_distance(nearest, members) <= radius)
    pairs = pa.table(
        {
            "src": np.minimum(nearest, members)[is_edge],
            "dst": np.maximum(nearest, members)[is_edge],
        }
    )
    return pairs.group_by(["src", "dst"], use_threads=False).aggregate([])


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
