"""Machine learning queries. Each model holds out part of its input for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.learning import citations, texts
from citeloom.operators.inspire import parse_page_payloads
from citeloom.queries import inputs
from citeloom.sources.tables import read_table, read_tables

FORECAST_FROM_YEAR = 2009


def predict_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each harvested MARC record is a theory paper from its title and abstract."""
    return texts.predict_subject(
        parse_page_payloads(inputs.pages(spark, data_dir, "inspire"))
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arXiv category of each INSPIRE paper from its title and abstract."""
    return texts.predict_category(read_table(spark, data_dir, "inspire_papers"))


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each arXiv paper to one of up to 20 research topics based on its title and abstract."""
    return texts.abstract_topics(read_table(spark, data_dir, "arxiv_papers"))


def forecast_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's predicted and actual citation counts for the three years after `FORECAST_FROM_YEAR`."""
    papers, references = read_tables(
        spark, data_dir, "inspire_papers", "inspire_references"
    )
    return citations.forecast_citations(papers, references, FORECAST_FROM_YEAR)


def recommend_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new references for each paper that cites at least five papers, one of which is held out."""
    papers, edges = inputs.load_citation_graph(spark, data_dir)
    train_edges, holdout_edges = citations.split_holdout(edges)
    return citations.recommend_references(
        papers, train_edges, holdout_edges.select("id")
    )
