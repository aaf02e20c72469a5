"""Request parameters and record-to-row transformations for the arXiv and INSPIRE metadata feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from citeloom.operators import arxiv, inspire


@dataclass(frozen=True)
class FeedConfig:
    name: str
    metadata_prefix: str
    set_spec: str
    earliest_day: str
    entries: Callable[..., DataFrame]
    table_rows: Callable[[DataFrame], dict[str, DataFrame]]

    def table(self, suffix: str) -> str:
        """Return this feed's corpus table name for a suffix such as `papers`."""
        return f"{self.name}_{suffix}"


def build_inspire_feed(
    subjects: inspire.Subjects = inspire.THEORY_SUBJECTS,
) -> FeedConfig:
    """Build an INSPIRE feed config that accepts records matching the given (scheme, term) subjects."""

    def parse_entries(pages_df: DataFrame, keep_pages: bool = False) -> DataFrame:
        return inspire.build_inspire_entries(
            inspire.parse_page_payloads(pages_df, keep_pages), subjects
        )

    # INSPIRE's OAI-PMH metadata prefix, literature set and earliest datestamp.
    return FeedConfig(
        "inspire",
        "marcxml",
        "INSPIRE:HEP",
        "1934-10-31",
        parse_entries,
        inspire.table_rows,
    )


# arXiv's OAI-PMH metadata prefix, theory set and earliest datestamp.
ARXIV = FeedConfig(
    "arxiv",
    "arXiv",
    "physics:hep-th",
    "2007-05-23",
    arxiv.arxiv_entries,
    arxiv.table_rows,
)
INSPIRE = build_inspire_feed()
FEEDS = (ARXIV, INSPIRE)
