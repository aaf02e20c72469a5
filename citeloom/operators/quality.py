"""Data quality checks for the five tables, which have no keys or constraints to enforce consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.skew import spread_join


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and empty strings per column of each string-typed table, in one pass per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = ", ".join(
            f"""struct('{table_name}' AS table_name, '{column}' AS column_name, {position} AS column_no, count(*) AS n_rows,
                       count_if({column} IS NULL) AS n_null, count_if({column} = '') AS n_empty)"""
            for position, column in enumerate(df.columns, 1)
        )
        return df.selectExpr(f"array({column_stats}) AS columns").selectExpr(
            "inline(columns)"
        )

    return reduce(
        DataFrame.union,
        (profile_table(table_name, df) for table_name, df in tables.items()),
    )


def id_usage(papers: DataFrame, authors: DataFrame, references: DataFrame) -> DataFrame:
    """Report where and how often each id occurs across the catalogue's tables."""
    occurrences = (
        papers.selectExpr("id", "'paper' AS use")
        .union(authors.selectExpr("paper_id", "'author'"))
        .union(references.selectExpr("stack(2, id, 'outgoing', ref_id, 'incoming')"))
    )
    return (
        occurrences.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("max(use = 'paper') AS is_stored"),
            F.expr("count_if(use = 'author') AS n_authors"),
            F.expr("count_if(use = 'outgoing') AS n_outgoing"),
            F.expr("count_if(use = 'incoming') AS n_incoming"),
        )
    )


def audit_corpus(
    arxiv_papers: DataFrame,
    arxiv_authors: DataFrame,
    inspire_papers: DataFrame,
    inspire_authors: DataFrame,
    inspire_references: DataFrame,
) -> DataFrame:
    """Count integrity violations per `finding` and `paper_id`. A row may count towards several findings."""
    return (
        _audit_authors("arxiv", arxiv_papers, arxiv_authors)
        .union(_audit_authors("inspire", inspire_papers, inspire_authors))
        .union(_audit_references(inspire_papers, inspire_references))
    )


def _audit_authors(source: str, papers: DataFrame, authors: DataFrame) -> DataFrame:
    stored_ids = papers.selectExpr("id AS paper_id", "true AS stored")
    author_counts = authors.groupBy("paper_id").count()
    unmatched = author_counts.join(stored_ids, "paper_id", "full").filter(
        "stored IS NULL OR count IS NULL"
    )
    return unmatched.selectExpr(
        f"IF(stored, '{source}_no_author', '{source}_orphan_author') AS finding",
        "paper_id",
        "coalesce(count, 1) AS n_rows",
    )


def _audit_references(papers: DataFrame, references: DataFrame) -> DataFrame:
    violation_exprs = {
        "null_reference": "IF(ref_id IS NULL, count, 0)",
        "dangling_reference": "IF(ref_id IS NOT NULL AND stored IS NULL, count, 0)",
        "self_reference": "IF(ref_id = id, count, 0)",
        "repeated_reference": "IF(ref_id IS NULL, 0, count - 1)",
    }
    stored_ids = papers.selectExpr("id", "true AS stored")
    pairs = spread_join(
        references.groupBy("id", "ref_id").count(),
        stored_ids.toDF("ref_id", "stored"),
        "ref_id",
        "left",
    )
    per_paper = pairs.groupBy("id").agg(
        F.expr("sum(count) AS n_rows"),
        *(
            F.expr(f"sum({expr}) AS {finding}")
            for finding, expr in violation_exprs.items()
        ),
    )
    findings = per_paper.join(stored_ids, "id", "left").selectExpr(
        "id AS paper_id", "IF(stored, 0, n_rows) AS orphan_reference", *violation_exprs
    )
    unpivoted = findings.unpivot("paper_id", None, "finding", "n_rows")
    return unpivoted.filter("n_rows > 0").select("finding", "paper_id", "n_rows")
