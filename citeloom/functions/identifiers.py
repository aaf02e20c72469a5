"""Column expressions for paper IDs, DOIs and dates. All are stored as strings, so `07` and `7` are distinct."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import ascii_lower, remove_prefix, null_if_empty


def normalize_eprint_id(eprint_id: Column | str) -> Column:
    """Normalize an e-print ID to arXiv's format by removing INSPIRE's `arXiv:` prefix."""
    return remove_prefix(eprint_id, "arXiv:")


def extract_eprint_ids(text: Column | str) -> Column:
    """Extract the distinct old- and new-style e-print IDs that follow `arXiv:` in the text."""
    return F.array_distinct(
        F.regexp_extract_all(
            text, F.lit(r"(?<!\w)arXiv:((?:[0-9]{4}\.|[a-z-]++/)[0-9]++)"), 1
        )
    )


def normalize_doi(doi: Column | str) -> Column:
    """Normalize a DOI for comparison: lowercase ASCII letters and convert an empty string to null."""
    return ascii_lower(null_if_empty(doi))


def extract_oai_paper_id(identifier: Column | str) -> Column:
    """Extract the paper ID from an `oai:<host>:<id>` header identifier, or null if it is malformed."""
    pattern = r"(?s)^[^:]*:[^:]*:(.*)"
    return F.when(
        F.regexp_like(identifier, F.lit(pattern)),
        F.regexp_extract(identifier, pattern, 1),
    )


def extract_year(date: Column | str) -> Column:
    """Extract the year from a free-text date, or null if it does not start with four digits."""
    return F.regexp_substr(date, F.lit("^[0-9]{4}")).cast("int")


def truncate_to_day(datestamp: Column | str) -> Column:
    """Drop the time component of a datestamp."""
    return F.substring_index(datestamp, "T", 1)


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    return F.regexp_substr(text, F.lit(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")).try_cast(
        "date"
    )
