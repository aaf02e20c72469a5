"""Mix sources to target weights by sampling an integer number of copies of each document.

All documents in a source have the same expected number of copies, set by the source's target. The
fractional part is rounded by pivotal sampling: two units randomly transfer probability, preserving their
expected word count, until one reaches 0 or 1. The other is the residual and moves on to the next step. Each
node of a reduction tree emits one residual, so only the final one makes a source deviate from its target.

To keep the final residual small, each node starts with its largest document. A residual r times the size
of its partner would survive about r * r steps, so it is paired with a batch of that many units at once.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, count, groupby
from operator import itemgetter
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import WrappedDocuments, document_key, words
from citeloom.runtime.ordering import with_row_number
from citeloom.runtime.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
    tidy,
)
from citeloom.runtime.skew import spread_join, ensure_parallelism
from citeloom.runtime.tasks import map_partitions

# A source's final residual is also rounded randomly, unless that could miss the target by more than this fraction.
TOLERANCE = 0.01

# Wrap the source in a struct to make it a null-safe join key.
_ORIGIN_SQL = "struct(source) AS origin"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, ordering sources by code point with nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("source", "struct(source IS NULL AS last, source) AS name")
    )
    weight = F.lit([float(value) for value in cycle])[
        ((F.col("place") - 1) % len(cycle)).cast("int")
    ]
    return with_row_number(sources, "name", "place").select(
        "source", weight.alias("weight")
    )


@tidy
def mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, the source's `target`, `copies` and words `taken` per row.

    Sizes are word counts. A total of `budget` times the corpus size is allocated to sources according to
    `weights`, a table of `source` and `weight`. Each target is capped at `max_copies` times the source size,
    and the excess is redistributed to the other sources. Null is treated as a regular source. Sources without
    a positive weight and rows without words, such as null texts, get zero copies. Rows with the same id,
    source and text get the same number of copies. Documents are never truncated, empty input gives empty
    output, and other columns are dropped.

    Across seeds, all documents in a source have the same expected number of copies, regardless of size. The
    only exception is a final residual too large for `TOLERANCE`, which is rounded to the nearest integer.

    The result depends on the rows, `seed` and `fan_in` (the number of documents per tree node), but
    not on partitioning or task retries.
    """
    sizes = _compute_document_sizes(docs)
    targets = _compute_source_targets(sizes, weights, budget, max_copies)
    plan = spread_join(
        sizes, _sample_copy_counts(sizes, targets, seed, fan_in), ["document", "origin"]
    )
    return spread_join(plan, targets, "origin").selectExpr(
        "document.doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


@tidy
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Repeat each row according to `mixing_plan`, add a zero-based `copy` index and randomize order within partitions.

    Other columns are preserved, except an existing `copy` column.
    """
    wrapped = WrappedDocuments(docs)
    sizes = _compute_document_sizes(docs)
    rows = wrapped.rows.withColumn(
        "origin", F.struct(wrapped["source"].alias("source"))
    )
    copy_counts = _sample_copy_counts(
        sizes, _compute_source_targets(sizes, weights, budget, max_copies), seed, fan_in
    )
    sampled = spread_join(
        rows, copy_counts.filter("copies > 0"), ["document", "origin"]
    )
    mixed = sampled.selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
    return wrapped.restore(
        mixed.sortWithinPartitions(F.xxhash64("document", "copy", F.lit(seed))),
        copy=F.col("copy"),
    )


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    size = F.size(words("text")).cast("bigint").alias("size")
    return materialize(
        ensure_parallelism(docs.select("doc_id", "source", "text")).select(
            document_key(), F.expr(_ORIGIN_SQL), size
        )
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return `n_docs`, `source_size` and `target` for each `origin`.

    Uses water-filling: the words per unit of weight are increased until no additional source reaches its cap.
    """
    weights = weights.groupBy(F.expr(_ORIGIN_SQL)).agg(
        F.expr("double(max(weight)) AS weight")
    )
    sources, totals = materialize_with_metrics(
        sizes.groupBy("origin")
        .agg(F.expr("count(*) AS n_docs"), F.expr("sum(size) AS source_size"))
        .join(weights, "origin", "left")
        .withColumns(
            {
                "weight": F.expr("greatest(weight, 0)"),
                "most": F.col("source_size") * max_copies,
            }
        ),
        size="coalesce(sum(source_size), 0)",
    )
    words_per_weight = 0.0
    while True:
        is_capped_sql = f"weight * {words_per_weight!r}D >= most"
        remaining_sql = (
            f"{float(budget * totals['size'])!r}D - sum(IF({is_capped_sql}, most, 0))"
        )
        (next_words_per_weight,) = sources.selectExpr(
            f"try_divide({remaining_sql}, sum(IF({is_capped_sql}, 0, weight)))"
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target_sql = f"least(weight * {words_per_weight!r}D, most) AS target"
            return sources.selectExpr("origin", "n_docs", "source_size", target_sql)
        words_per_weight = next_words_per_weight


def _sample_copy_counts(
    sizes: DataFrame, targets: DataFrame, seed: int, fan_in: int
) -> DataFrame:
    """Sample an integer number of `copies` for each `document` and `origin`, using one reduction tree per origin."""
    if fan_in < 2:
        raise ValueError("A node must join at least two documents.")
    units = sizes.groupBy("document", "origin").agg(F.expr("sum(size) AS mass"))
    units = spread_join(units, targets, "origin").withColumn(
        "rate", F.expr("IF(mass > 0, target / source_size, 0)")
    )
    residuals = units.selectExpr(
        "document",
        "origin",
        "mass",
        "target",
        "n_docs AS n_nodes",
        "int(rate) AS copies",
        "rate % 1 AS chance",
    )
    resolved_dfs = []
    for level in count():
        nodes = (
            residuals.withColumn("n_nodes", F.ceil(F.col("n_nodes") / fan_in))
            .withColumn(
                "node", F.expr(f"pmod(xxhash64(document, {seed}, {level}), n_nodes)")
            )
            .withColumn("node_seed", F.expr(f"xxhash64(origin, node, {seed}, {level})"))
            .repartition("origin", "node")
            .sortWithinPartitions(
                "origin",
                "node",
                F.desc("mass"),
                F.xxhash64("document", "node_seed"),
                "document",
            )
        )
        units, n_unresolved = materialize_counting(
            map_partitions(nodes, _sample_within_nodes, residuals.schema.toDDL()),
            "chance > 0",
        )
        resolved_dfs.append(
            units.filter("chance = 0").select("document", "origin", "copies")
        )
        if not n_unresolved:
            return reduce(DataFrame.union, resolved_dfs)
        residuals = units.filter("chance > 0")


def _sample_within_nodes(units: Iterator[dict]) -> Iterator[dict]:
    """Run pivotal sampling in each node, leaving at most one residual. At a source's root, round the residual too."""
    for _, node_units in groupby(units, itemgetter("origin", "node")):
        node_units = list(node_units)
        rng = Random(node_units[0]["node_seed"])
        for unit, prob in zip(
            node_units,
            pivotal_sample(
                [unit["mass"] for unit in node_units],
                [unit["chance"] for unit in node_units],
                rng,
            ),
        ):
            if unit["n_nodes"] == 1 and 0 < prob < 1:
                within_tolerance = (
                    max(prob, 1 - prob) * unit["mass"] <= TOLERANCE * unit["target"]
                )
                prob = float(rng.random() < prob if within_tolerance else prob >= 0.5)
            yield unit | {"copies": unit["copies"] + int(prob), "chance": prob % 1}


class _SamplingUnit(NamedTuple):
    """A batch of units in the index range [`first`, `end`), sampled together with inclusion probability `chance`."""

    first: int
    end: int
    chance: float


def pivotal_sample(
    masses: Sequence[int], probs: Sequence[float], rng: Random
) -> list[float]:
    """Round all but at most one inclusion probability to 0 or 1. Units must be sorted by descending mass.

    Preserves the mass-weighted sum of the probabilities and the expected value of each.
    """
    prefix_sums, result, pending = [0, *accumulate(masses)], list(probs), []
    for prob, indices in groupby(reversed(range(len(masses))), probs.__getitem__):
        indices = list(indices)
        pending += (
            [_SamplingUnit(indices[-1], indices[0] + 1, prob)] if 0 < prob < 1 else []
        )

    def pop_batch(n_units: int) -> _SamplingUnit:
        batch = pending.pop()
        if (end := batch.first + n_units) >= batch.end:
            return batch
        pending.append(batch._replace(first=end))
        return batch._replace(end=end)

    while pending:
        residual = pop_batch(1)
        result[residual.first] = residual.chance
        if not pending:
            break
        partner = pop_batch(
            max(masses[residual.first] ** 2 // masses[pending[-1].first] ** 2, 1)
        )
        pair = [
            (batch.chance, prefix_sums[batch.end] - prefix_sums[batch.first])
            for batch in (partner, residual)
        ]
        for batch, prob in zip((partner, residual), _pivotal_step(*pair, rng.random())):
            if 0 < prob < 1:
                pending.append(batch._replace(chance=prob))
            else:
                result[batch.first : batch.end] = [prob] * (batch.end - batch.first)
    return result


def _pivotal_step(
    left: tuple[float, int], right: tuple[float, int], draw: float
) -> tuple[float, float]:
    """Transfer expected words between two (probability, mass) units until one has a probability of 0 or 1.

    The direction is chosen at random, with odds that preserve each unit's expected probability.
    """

    def transfer(
        src: tuple[float, int], dst: tuple[float, int]
    ) -> tuple[float, tuple[float, float]]:
        available = src[0] * src[1]
        capacity = (1 - dst[0]) * dst[1]
        amount = min(available, capacity)
        return amount, ((available - amount) / src[1], 1 - (capacity - amount) / dst[1])

    (forward_amount, forward_probs), (reverse_amount, reverse_probs) = transfer(
        left, right
    ), transfer(right, left)
    return (
        forward_probs
        if draw * (forward_amount + reverse_amount) < reverse_amount
        else reverse_probs[::-1]
    )
