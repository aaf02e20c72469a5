"""Exact set-similarity search for the best-matching title, treating titles as sets of words.

With words globally ordered from rare to common, the first few words shared by two similar titles
fall within the prefixes of both. Each title is therefore indexed under every three-word combination
from its prefix, and only titles that share such a signature are compared. Single words would not be
selective enough in a large corpus, because the vocabulary grows much more slowly than the corpus.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.overlaps import SLACK
from citeloom.runtime.ordering import with_row_number
from citeloom.runtime.scratch import materialize, materialize_counting, tidy
from citeloom.runtime.skew import spread_join, two_sided_salted_join

SIGNATURE_WORDS = 3

# Titles longer than this would generate too many signatures, so they use single-word signatures.
LONG_TITLE_WORDS = 40


@tidy
def best_matches(
    wanted: DataFrame, offered: DataFrame, threshold: float, min_words: int
) -> DataFrame:
    """Match each `wanted` title (`id`, distinct `words`) to the `offered` title with the highest Jaccard similarity.

    Returns `id`, `match_id` and `similarity` for matches that reach `threshold`; ties go to the lowest
    id. Titles that differ only in words absent from the other side are deduplicated, and titles with
    an exact match skip the search, so boilerplate titles and numbered series add almost no cost.
    """
    titles = wanted.selectExpr("true AS wanted", "id", "words").union(
        offered.selectExpr("false", "id", "words")
    )
    titles = materialize(titles.selectExpr("*", "size(words) AS size")).filter(
        f"size >= {min_words}"
    )
    titles = materialize(
        _with_ranked_words(titles).filter(
            f"size(words) >= {threshold}D * size - {SLACK}"
        )
    )

    min_ids = F.expr("min(IF(wanted, id, NULL)) AS id"), F.expr(
        "min(IF(wanted, NULL, id)) AS match_id"
    )
    unique_titles = materialize(titles.groupBy("size", "words").agg(*min_ids))
    has_exact_match = "match_id IS NOT NULL AND size(words) = size"
    exact_matches = unique_titles.filter(
        f"id IS NOT NULL AND {has_exact_match}"
    ).selectExpr("size", "words", "match_id", "1D AS similarity")
    queries = unique_titles.filter(f"id IS NOT NULL AND NOT ({has_exact_match})").drop(
        "match_id"
    )
    candidates = unique_titles.filter("match_id IS NOT NULL").selectExpr(
        "size", "words", "match_id AS id"
    )

    matches = _find_best_matches(queries, candidates, threshold, min_words).union(
        exact_matches
    )
    return spread_join(titles.filter("wanted"), matches, ["size", "words"]).select(
        "id", "match_id", "similarity"
    )


def _with_ranked_words(titles: DataFrame) -> DataFrame:
    """Replace `words` with their sorted frequency ranks (rarest first), keeping only words found on both sides."""
    occurrences = titles.selectExpr("wanted", "id", "size", "explode(words) AS word")
    vocabulary = occurrences.groupBy("word").agg(
        F.expr("double(count_if(wanted)) * count_if(NOT wanted) AS n_pairs")
    )
    shared_words = vocabulary.filter("n_pairs > 0").selectExpr(
        "word", "struct(n_pairs, word) AS rarity"
    )
    ranks = materialize(with_row_number(shared_words, "rarity", "rank").drop("rarity"))
    ranked = spread_join(occurrences, ranks, "word").repartition("wanted", "id")
    return ranked.groupBy("wanted", "id", "size").agg(
        F.expr("sort_array(collect_list(rank)) AS words")
    )


def _find_best_matches(
    sought: DataFrame, candidates: DataFrame, threshold: float, min_words: int
) -> DataFrame:
    """Return `size`, `words`, best `match_id` and `similarity` for each query title in `sought` that has a match.

    Runs in up to three passes: candidates sharing the query's rarest word, its second rarest, then the
    rest. The best similarity so far replaces the threshold, so more common words, such as those of
    boilerplate titles, are only probed if they could still yield an equal or better match.

    The query title's size determines the signature width. Each candidate is indexed for both the
    smallest and the largest title it could match.
    """
    min_overlap = math.ceil(threshold * min_words - SLACK)

    def width_expr(size: str) -> str:
        return (
            f"IF({size} <= {LONG_TITLE_WORDS}, {min(SIGNATURE_WORDS, min_overlap)}, 1)"
        )

    width_for_smallest = width_expr(f"size * {threshold}D - {SLACK}")
    width_for_largest = width_expr(f"size / {threshold}D + {SLACK}")
    signature_index = materialize(
        _build_signatures(
            candidates,
            f"{threshold}D",
            f"array_distinct(array({width_for_smallest}, {width_for_largest}))",
        )
    )
    sought = sought.selectExpr(
        "id", "size", "words", "string(NULL) AS match_id", f"{threshold}D AS similarity"
    )
    for position, first_word_filter in enumerate(("at = 0", "at = 1", "at >= 2")):
        query_signatures = _build_signatures(
            sought, "similarity", f"array({width_expr('size')})", first_word_filter
        )
        updated = _best_of(
            _join_on_signatures(query_signatures, sought, signature_index, candidates),
            sought,
        )
        sought, n_unresolved = materialize_counting(
            updated, f"{_max_missing_words_expr('similarity')} > {position}"
        )
        if not n_unresolved:
            break
    return sought.filter("match_id IS NOT NULL").select(
        "size", "words", "match_id", "similarity"
    )


def _max_missing_words_expr(similarity: str) -> str:
    """Return SQL for the number of a title's ranked words that a match can lack and still reach `similarity`."""
    return f"int(size(words) - ceil({similarity} * size - {SLACK}))"


def _build_signatures(
    titles: DataFrame, similarity: str, widths: str, first_word_filter: str = "true"
) -> DataFrame:
    """Return `id` and a `signature` for each `width`-word combination that could be a match's first shared words.

    If a match may lack d words, the first `width` shared words are among the title's first d + `width`.
    `first_word_filter` is a SQL predicate on `at`, the position of the combination's first word.
    """
    max_missing = f"{_max_missing_words_expr(similarity)} AS spare"
    combinations = titles.selectExpr(
        "id",
        "words",
        max_missing,
        "-1 AS at",
        "0L AS signature",
        f"explode({widths}) AS width",
    )
    for i in range(SIGNATURE_WORDS):
        next_position = (
            f"explode(IF({i} < width, sequence(at + 1, spare + {i}), array(at))) AS at"
        )
        combinations = combinations.selectExpr("* EXCEPT (at)", next_position).filter(
            "true" if i else first_word_filter
        )
        combinations = combinations.withColumn(
            "signature", F.expr("xxhash64(signature, words[at])")
        )
    return combinations.select("id", "signature")


def _join_on_signatures(
    query_signatures: DataFrame,
    sought: DataFrame,
    signature_index: DataFrame,
    candidates: DataFrame,
) -> DataFrame:
    """Join query and candidate titles on signature. Word arrays are attached only to signatures found on both sides."""
    query_signatures = spread_join(
        query_signatures,
        signature_index.select("signature").distinct(),
        "signature",
        "left_semi",
    )
    query_signatures = materialize(
        query_signatures.join(
            sought.selectExpr("id", "size", "words", "similarity AS so_far"), "id"
        )
    )
    signature_index = spread_join(
        signature_index,
        query_signatures.select("signature").distinct(),
        "signature",
        "left_semi",
    ).join(candidates, "id")
    matches = signature_index.selectExpr(
        "signature", "id AS match_id", "size AS match_size", "words AS match_words"
    )
    return two_sided_salted_join(query_signatures, materialize(matches), "signature")


def _best_of(pairs: DataFrame, sought: DataFrame) -> DataFrame:
    """Update each query title with the better of its current match and its most similar candidate in `pairs`.

    Pairs are scored in the join tile that produces them, and only each title's best match is shuffled.
    """
    n_shared = "size(array_intersect(words, match_words))"
    scored = pairs.withColumn(
        "similarity", F.expr(f"{n_shared} / (size + match_size - {n_shared})")
    )
    return (
        sought.union(scored.filter("similarity >= so_far").select(sought.columns))
        .groupBy("id", "size", "words")
        .agg(
            F.expr(
                "min_by(match_id, struct(-similarity, match_id IS NULL, match_id)) AS match_id"
            ),
            F.expr("max(similarity) AS similarity"),
        )
    )
