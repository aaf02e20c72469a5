"""Build and query an inverted index of paper titles and abstracts. Searches read only the index.

<index>/postings/     sorted by word to enable file skipping
<index>/words/        also sorted by word
<index>/index.json    manifest, written last, with the corpus version that was indexed
"""

import json

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.text import sql_literal
from citeloom.operators.search import (
    InvertedIndex,
    best_hits,
    champions,
    build_weighted_postings,
)
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import tidy, write_and_read_parquet
from citeloom.sources.corpus import Corpus

_MANIFEST_FILE = "index.json"
_SCHEMAS = {
    "postings": "word string, id string, weight double",
    "words": "word string, best double, champions array<struct<id: string, weight: double>>",
}


@tidy
def write_index(
    spark: SparkSession,
    corpus_folder: str,
    index_folder: str,
    table: str = "inspire_papers",
) -> None:
    """Write an inverted index of the titles and abstracts in either paper table to a new folder."""
    corpus = Corpus(spark, corpus_folder).require()
    postings = build_weighted_postings(
        corpus.table(table).selectExpr("id", "concat_ws(' ', title, abstract) AS text")
    )
    postings = write_and_read_parquet(
        postings.orderBy("word", "id"), f"{index_folder}/postings"
    )
    champions(postings).orderBy("word").write.parquet(f"{index_folder}/words")
    manifest = {"corpus": corpus.folder, "version": corpus.version, "table": table}
    SharedPath(spark, f"{index_folder}/{_MANIFEST_FILE}").write_new(
        json.dumps(manifest, indent=1)
    )


def search_papers(
    spark: SparkSession,
    index_folder: str,
    queries: str | DataFrame,
    n_hits: int = 10,
    skip_own_id: bool = False,
) -> DataFrame:
    """Return the top-ranked papers for a query string or a DataFrame of `query_id` and `text`. See `best_hits`."""
    if not SharedPath(spark, f"{index_folder}/{_MANIFEST_FILE}").exists():
        raise FileNotFoundError(f"There is no finished index in {index_folder}.")
    if isinstance(queries, str):
        queries = spark.sql(
            f"SELECT {sql_literal(queries)} AS query_id, query_id AS text"
        )
    tables = {
        name: spark.read.schema(schema).parquet(f"{index_folder}/{name}")
        for name, schema in _SCHEMAS.items()
    }
    return best_hits(InvertedIndex(**tables), queries, n_hits, skip_own_id)
