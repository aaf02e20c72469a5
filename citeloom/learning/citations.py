"""Citation forecasting and reference recommendation based on the citation graph."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.learning.linear import with_margin
from citeloom.operators.citations import (
    citations_per_year,
    paper_years,
    count_citations_by_target,
)
from citeloom.operators.communities import find_communities
from citeloom.runtime.ordering import top_n_per_group, with_row_number
from citeloom.runtime.scratch import materialize, materialize_counting
from citeloom.runtime.skew import repartition_across_tasks, spread_join

# Pseudo-counts added to each community, following the corpus-wide citation distribution.
# This smoothing stabilizes the rankings of small communities.
PRIOR_CITATIONS = 100

# A paper with a huge reference list scans deep into a ranking, so split its range across tasks.
_SLOTS_PER_ROW = 1_000


def forecast_citations(
    papers: DataFrame, references: DataFrame, last_year: int, horizon: int = 3
) -> DataFrame:
    """Return the `predicted` citation count over the next `horizon` years for each paper up to `last_year`.

    The model is trained on the same task shifted back by `horizon` years, so no data after `last_year`
    leaks into the forecast. It is a linear regression on log counts, which limits the influence of
    highly cited outliers. `n_past` and `n_future` are the actual counts, for evaluation.
    """
    features_df = _build_history_features(
        papers, references, [last_year - horizon, last_year], horizon
    )
    features_df, n_train = materialize_counting(features_df, f"now < {last_year}")
    features_df = features_df.withColumn("features", array_to_vector(F.col("features")))
    forecast_df = features_df.filter(f"now = {last_year}")
    if n_train:
        train_df = features_df.filter(f"now < {last_year}").selectExpr(
            "features", "log1p(n_future) AS label"
        )
        forecast_df = with_margin(
            forecast_df, LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        )
    else:
        forecast_df = forecast_df.selectExpr("*", "log1p(n_past) AS margin")
    # Round away floating-point noise from summation order, and cap the margin to keep forecasts finite.
    predicted_sql = "round(expm1(least(greatest(margin, 0), 40)), 6) AS predicted"
    return forecast_df.selectExpr("id", "n_past", "n_future", predicted_sql)


def _build_history_features(
    papers: DataFrame, references: DataFrame, years: list[int], horizon: int
) -> DataFrame:
    """Build point-in-time `features` and past and future citation counts per paper and cutoff year (`now`)."""

    def sum_citations_sql(first_year: str, last_year: str) -> str:
        return f"coalesce(sum(n_citations) FILTER (WHERE citing_year BETWEEN {first_year} AND {last_year}), 0)"

    cumulative_sql = sum_citations_sql("0", "now")
    recent_periods = [
        sum_citations_sql("now", "now"),
        sum_citations_sql(f"now - {horizon - 1}", "now"),
        sum_citations_sql(f"now - {2 * horizon - 1}", f"now - {horizon}"),
    ]
    log_features = [
        f"log1p({expr})"
        for expr in (
            cumulative_sql,
            *recent_periods,
            f"{cumulative_sql} / (age + 1)",
            "age",
        )
    ]
    yearly_df = paper_years(papers).join(
        citations_per_year(papers, references), "id", "left"
    )
    return (
        yearly_df.withColumn("now", F.explode(F.lit(years)))
        .selectExpr("*", "now - pub_year AS age")
        .filter("age >= 0")
        .groupBy("id", "age", "now")
        .agg(
            F.expr(f"{cumulative_sql} AS n_past"),
            F.expr(f"{sum_citations_sql('now + 1', f'now + {horizon}')} AS n_future"),
            F.expr(f"array({', '.join(log_features)}, 1 / (age + 1)) AS features"),
        )
    )


def split_holdout(
    citations: DataFrame, min_citations: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Hold out one citation from each paper that makes at least `min_citations`, to evaluate recommendations.

    Returns the remaining and the held-out citations. The split is hash-based and deterministic.
    """
    holdout_df = materialize(
        citations.groupBy("id")
        .agg(
            F.expr("min_by(ref_id, sha2(concat(id, ':', ref_id), 256)) AS ref_id"),
            F.expr("count(*) AS n"),
        )
        .filter(f"n >= {min_citations}")
        .drop("n")
    )
    return (
        materialize(citations.join(holdout_df, ["id", "ref_id"], "left_anti")),
        holdout_df,
    )


def recommend_references(
    papers: DataFrame, citations: DataFrame, ids: DataFrame, n: int = 10
) -> DataFrame:
    """For each citing paper in `ids`, recommend the top `n` stored papers that it does not already cite.

    Communities are detected from the citations. A candidate's `score` is its citation count within the
    paper's community, plus its share of `PRIOR_CITATIONS`. Scores depend only on the community, so there
    is one ranking per community and one global ranking. For a paper with k references, the exact top `n`
    is within the first k + `n` + 1 entries of those two rankings, so only these entries are scanned.
    """
    membership_df = find_communities(citations)
    rankings_df = _build_rankings(papers, citations, membership_df)
    citing_df = (
        citations.groupBy("id")
        .count()
        .join(ids, "id", "left_semi")
        .join(membership_df, "id")
    )
    queries_df = citing_df.selectExpr(
        "id",
        f"count + {n + 1} AS depth",
        "explode(array(string(community), 'all')) AS ranking",
    )
    candidates_df = (
        spread_join(_explode_top_slots(queries_df, rankings_df), rankings_df, "slot")
        .filter("id <> ref_id")
        .groupBy("id", "ref_id")
        .agg(F.expr("max(score) AS score"))
        .join(citations, ["id", "ref_id"], "left_anti")
    )
    return top_n_per_group(candidates_df, "id", "score DESC, ref_id", n).select(
        "id", "place", "ref_id", "score"
    )


def _build_rankings(
    papers: DataFrame, citations: DataFrame, membership_df: DataFrame
) -> DataFrame:
    """Order `ref_id` by `score` within each `ranking`, with `slot` as a global row number across all rankings."""
    citation_counts_df = papers.join(count_citations_by_target(citations), "id", "left")
    prior_sql = f"coalesce(n_citations, 0) * {PRIOR_CITATIONS} / {max(citations.count(), 1)} AS score"
    global_scores_df = citation_counts_df.selectExpr("id AS ref_id", prior_sql)
    community_counts_df = (
        spread_join(citations, membership_df, "id")
        .groupBy("community", "ref_id")
        .count()
    )
    scores_df = (
        spread_join(community_counts_df, global_scores_df, "ref_id")
        .selectExpr("string(community) AS ranking", "ref_id", "count + score AS score")
        .union(global_scores_df.selectExpr("'all'", "ref_id", "score"))
    )
    keyed_df = scores_df.selectExpr(
        "*", "struct(ranking, -score AS loss, ref_id) AS rank"
    )
    return materialize(with_row_number(keyed_df, "rank", "slot").drop("rank"))


def _explode_top_slots(queries_df: DataFrame, rankings_df: DataFrame) -> DataFrame:
    """Return one row per `id` and `slot` for the first `depth` slots of the requested `ranking`."""
    bounds_df = rankings_df.groupBy("ranking").agg(
        F.expr("min(slot) AS first"), F.expr("max(slot) AS last")
    )
    ranges_df = spread_join(queries_df, bounds_df, "ranking").withColumn(
        "last", F.expr("least(last, first + depth - 1)")
    )
    chunks_df = ranges_df.selectExpr(
        "id", "last", f"explode(sequence(first, last, {_SLOTS_PER_ROW})) AS start"
    )
    explode_slots_sql = (
        f"explode(sequence(start, least(last, start + {_SLOTS_PER_ROW - 1}))) AS slot"
    )
    return repartition_across_tasks(chunks_df, "id", "start").selectExpr(
        "id", explode_slots_sql
    )
