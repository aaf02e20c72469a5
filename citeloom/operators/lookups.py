"""Paper and author lookups. Ids and names are matched exactly against the stored values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import sql_literal
from citeloom.runtime.skew import spread_join


def union_by_source(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several catalogues' tables, prepending a `source` column."""
    labelled_dfs = (
        df.selectExpr(f"{sql_literal(source)} AS source", *columns)
        for source, df in tables.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def lookup_papers(papers: DataFrame, ids: str | DataFrame) -> DataFrame:
    """Look up a single id or a DataFrame with an `id` column, adding a `found` flag and the paper's columns.

    A single id is pushed down as a scan filter, so files that cannot contain it are skipped.
    """
    if isinstance(ids, str):
        papers = papers.filter(f"id = {sql_literal(ids)}")
        ids = papers.sparkSession.sql(f"SELECT {sql_literal(ids)} AS id")
    joined = spread_join(ids, papers.withColumn("found", F.lit(True)), "id", "left")
    return joined.selectExpr(
        *ids.columns, "found <=> true AS found", *papers.drop("id").columns
    )


def find_undated_papers(papers: DataFrame) -> DataFrame:
    """Return the ids of papers with a null publication date. Empty or unparseable dates do not count as missing."""
    return papers.filter("publication_date IS NULL").select("id")


def paper_authors(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Return each paper's `id`, `title`, `authors` (sorted by name, duplicates included) and `n_authors`.

    Duplicates are pre-aggregated and orphan author rows are dropped before the arrays are built, so
    only data that appears in the result is collected.
    """
    name_counts = authors.groupBy(
        F.expr("paper_id AS id"), "last_name", "first_name"
    ).count()
    author_lists = (
        spread_join(name_counts, papers.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(
            F.expr(
                "sort_array(flatten(collect_list(array_repeat(struct(last_name, first_name), int(count))))) AS authors"
            )
        )
    )
    return papers.join(author_lists, "id", "left").selectExpr(
        "id",
        "title",
        "coalesce(authors, array()) AS authors",
        "bigint(coalesce(array_size(authors), 0)) AS n_authors",
    )


def papers_by_author(
    papers: DataFrame, authors: DataFrame, names: DataFrame
) -> DataFrame:
    """Return the papers for each distinct `last_name`, `first_name` in `names`. A null first name is a wildcard.

    Each author row is keyed by both its full name and its last name alone, so a single equi-join
    handles both kinds of query, however common the last name is.
    """
    join_keys = ["last_name", "given"]
    query_keys = names.selectExpr(
        "last_name", "coalesce(concat('=', first_name), '') AS given"
    ).distinct()
    author_keys = authors.selectExpr(
        "last_name",
        "explode(array('', concat('=', first_name))) AS given",
        "paper_id AS id",
    )
    matches = spread_join(
        spread_join(author_keys, query_keys, join_keys, "left_semi").distinct(),
        papers.select("id", "title"),
        "id",
    )
    return matches.selectExpr(
        "last_name", "substr(nullif(given, ''), 2) AS first_name", "id", "title"
    )
