"""Publication trends by research category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import tokens


def category_trends(arxiv_papers: DataFrame) -> DataFrame:
    """Count e-prints per `month` and `category`, with primary-category counts and a rolling 12-month total.

    The window runs over monthly aggregates, so each category's partition has at most one row per month.
    """
    month = F.expr("regexp_substr(created, '^[0-9]{4}-(0[1-9]|1[0-2])') AS month")
    paper_categories = arxiv_papers.select(
        month,
        F.posexplode(F.array_distinct(tokens("categories"))).alias("nth", "category"),
    )
    monthly_counts = (
        paper_categories.filter("month IS NOT NULL")
        .groupBy("month", "category")
        .agg(F.expr("count(*) AS n_papers"), F.expr("count_if(nth = 0) AS n_primary"))
    )
    rolling_window = "PARTITION BY category ORDER BY 12 * int(left(month, 4)) + int(right(month, 2)) RANGE 11 PRECEDING"
    return monthly_counts.selectExpr(
        "*", f"sum(n_papers) OVER ({rolling_window}) AS n_last_12"
    )
