"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators and their helpers use internally.
CONFLICTING_COLUMNS = (
    "document",
    "spans",
    "runs",
    "place",
    "origin",
    "copies",
    "assessed",
    "_key_hash",
    "carried_2",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "É é x\x1fy\x85z 𝔘 \x00",
    "\n\n\n\n",
    "a " * 600,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "né", "ru", "sto", "ve", "ß", "an", "the"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n", "\t "], [30, 3, 2, 1])[0]
        for word in words
    ).strip()


def with_ids(texts: list[str | None]) -> list[tuple]:
    return list(enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, source) rows.

    If `clashing` is set, add the `CONFLICTING_COLUMNS`, each filled with its own name.
    """
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def sample_rows(data_root, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        data_root / "sf0.01" / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
