"""Join per-document results back to their input rows.

Results omit the text and use `document` as the join key: a struct of the id and a hash of the text. This
distinguishes rows with a null or duplicate id, while rows with the same id and text get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.skew import spread_join

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITE_SPACE}]+"


def document_key() -> Column:
    """Return the `document` join key.

    It is cast to the type it has when read back from a table, so that two joins can reuse one shuffle of the texts.
    """
    return F.expr(
        "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, text_hash: bigint>) AS document"
    )


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. A null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, quoted so that dots are not parsed as field access."""
    return F.col(f"`{name.replace('`', '``')}`")


class WrappedDocuments:
    """Expose documents as `rows` of `document` and `text`, with other columns aliased to avoid name collisions."""

    def __init__(self, docs: DataFrame):
        aliases = {name: f"carried_{i}" for i, name in enumerate(docs.columns)}
        passthrough_cols = [
            quoted_col(name).alias(alias)
            for name, alias in aliases.items()
            if name not in ("doc_id", "text")
        ]
        self.rows = docs.select(document_key(), "text", *passthrough_cols)
        self._places = aliases | {"doc_id": "document.doc_id", "text": "text"}

    def __getitem__(self, name: str) -> Column:
        return F.col(self._places[name])

    def with_findings(self, findings: DataFrame) -> DataFrame:
        """Left join the rows with `findings`, which must have at most one row per `document`."""
        return spread_join(self.rows, findings, "document", "left")

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the original column names. Each of `results` replaces the column of that name or is appended."""
        restored_cols = [
            results.pop(name.lower(), self[name]).alias(name) for name in self._places
        ]
        return rows.select(
            *restored_cols, *(column.alias(name) for name, column in results.items())
        )
