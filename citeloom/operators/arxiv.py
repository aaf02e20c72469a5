"""Parse arXiv records into rows for the `arxiv_papers` and `arxiv_authors` tables.

In these tables a missing XML element is stored as '' and an empty one as null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import first_token, strip
from citeloom.operators.oai import explode_records
from citeloom.sources.tables import CORPUS_COLUMNS

_VALUE_ELEMENTS = ("title", "abstract", "categories", "created", "doi", "comments")
_AUTHOR_ELEMENTS = {
    "first_name": "forenames",
    "last_name": "keyname",
    "affiliation": "affiliation",
}


def _build_element_schema(*elements: str) -> str:
    return ", ".join(f"{element} array<string>" for element in elements)


def _stored(text_expr: str) -> str:
    return f"IF({text_expr} IS NULL, '', nullif({text_expr}, ''))"


def arxiv_entries(pages: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Return one entry per record with its paper columns, `authors` and a `rejection` reason (null if valid).

    If a record has multiple DOIs, only the first is kept because later ones tend to be errata.
    """
    authors_schema = f"authors array<struct<author array<struct<{_build_element_schema(*_AUTHOR_ELEMENTS.values())}>>>>"
    records = explode_records(
        pages,
        f"arXiv array<struct<{_build_element_schema('id', *_VALUE_ELEMENTS)}, {authors_schema}>>",
        keep_pages=keep_pages,
    )
    entries = records.selectExpr(
        "* EXCEPT (metadata, datestamp, set_specs)",
        "nullif(metadata.arXiv[0].id[0], '') AS id",
        f"{_stored('identifier')} AS oai_id",
        f"{_stored('datestamp')} AS datestamp",
        *(
            f"{_stored(f'metadata.arXiv[0].{name}[0]')} AS {name}"
            for name in _VALUE_ELEMENTS
        ),
        "metadata.arXiv[0].authors[0].author AS authors",
    )
    return entries.withColumns(
        {
            "abstract": strip("abstract"),
            "doi": F.when(F.expr("doi = ''"), "").otherwise(first_token("doi")),
            "rejection": F.expr(
                "CASE WHEN is_deleted THEN 'deleted' WHEN id IS NULL THEN 'malformed' END"
            ),
        }
    )


def explode_authors(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per author element, with the entry's `extra_columns` first. Whitespace is not trimmed."""
    return entries.selectExpr(*extra_columns, "id", "inline(authors)").selectExpr(
        *extra_columns,
        "id AS paper_id",
        *(
            f"{_stored(f'{element}[0]')} AS {column}"
            for column, element in _AUTHOR_ELEMENTS.items()
        ),
    )


def table_rows(entries: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to append for these entries, keyed by table name."""
    return {
        "arxiv_papers": entries.select(*CORPUS_COLUMNS["arxiv_papers"]),
        "arxiv_authors": explode_authors(entries),
    }
