"""Column expressions for the names of arXiv PDFs and the tar chunks they are distributed in."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import null_if_empty

# The arXiv category for theoretical high-energy physics.
DEFAULT_CATEGORY = "hep-th"

# Chunk file name in the bulk store. Captures the month and the sequence number within that month.
_CHUNK_NAME_PATTERN = r"arXiv_pdf_([0-9]+)_([0-9]+)\.tar\z"


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def chunk_month(url: Column | str) -> Column:
    """Extract a chunk's `yymm` as a string, since `9211` precedes `0001`; null if the name is malformed."""
    return null_if_empty(F.regexp_extract(url, _CHUNK_NAME_PATTERN, 1))


def chunk_number(url: Column | str) -> Column:
    """Extract a chunk's zero-padded sequence number within its month, or null if the name is malformed."""
    return null_if_empty(F.regexp_extract(url, _CHUNK_NAME_PATTERN, 2))


def paper_month(file_name: Column | str) -> Column:
    """Extract `yymm` (the first four consecutive digits) from an old- or new-style file name; null if absent."""
    return F.regexp_substr(file_name, F.lit("[0-9]{4}"))


def pdf_name(paper_id: Column | str) -> Column:
    """Build an e-print's file name by removing slashes from its ID and appending `.pdf`."""
    return F.concat(F.translate(paper_id, "/", ""), F.lit(".pdf"))


def paper_id_from_path(path: Column | str) -> Column:
    """Extract the e-print ID from a new-style path by removing the first `.pdf` from its base name."""
    return F.regexp_replace(base_name(path), r"(?s)^(.*?)\.pdf", "$1")


def filename_matches_category(path: Column | str, category: str) -> Column:
    """Check whether an old-style name such as `hep-th9901001.pdf` matches a category; null for new-style names."""
    file_name = base_name(path)
    return F.when(
        file_name.rlike("^[A-Za-z]"), file_name.rlike(f"^{re.escape(category)}[0-9]")
    )


def safe_relative_path(path: Column | str) -> Column:
    """Remove empty and `.` segments from a relative path; return null if it could escape its base folder."""
    is_safe = F.regexp_like(path, F.lit(r"(?s)^(?!/)(?!(.*/)?\.\.(/|\z))"))
    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    return F.when(is_safe, null_if_empty(F.array_join(segments, "/")))


def extract_stamp_line(page_text: Column | str) -> Column:
    """Extract the first line of a page that contains the `arXiv:` stamp, or null if there is none."""
    return F.regexp_substr(page_text, F.lit(r"(?dm)^.*(?<!\w)arXiv:.*"))


def contains_category(line: Column | str, category: str) -> Column:
    """Check whether a line contains the category with no adjacent word characters. Never returns null."""
    return F.coalesce(
        F.regexp_like(line, F.lit(rf"(?<!\w){re.escape(category)}(?!\w)")), F.lit(False)
    )
