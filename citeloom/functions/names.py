"""Column expressions for parsing and normalizing person and institution names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import null_if_empty, squeeze, strip

# Lowercase stroked or dotless Latin letters, which have no Unicode decomposition.
_STROKED_TO_ASCII = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o"}

_LATIN_CHARS = map(chr, (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)))
_ACCENTED_TO_ASCII = {
    letter: base
    for letter in _LATIN_CHARS
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
} | _STROKED_TO_ASCII


def last_name(full_name: Column | str) -> Column:
    """Extract the last name from `Last, First`. Names with no comma or a leading comma are returned in full."""
    return strip(F.coalesce(F.regexp_substr(full_name, F.lit("^[^,]+")), full_name))


def first_name(full_name: Column | str) -> Column:
    """Extract the first line of text after the last name, including suffixes such as `, Jr.`, or '' if absent."""
    return strip(F.regexp_extract(full_name, r"(?U)^[^,]+,\s*([^\n]*)", 1))


def tokenize_name(name: Column | str) -> Column:
    """Split a name into lowercase alphanumeric tokens, removing both precomposed and combining accents."""
    folded_name = F.translate(
        F.replace(F.lower(name), F.lit("ß"), F.lit("ss")),
        "".join(_ACCENTED_TO_ASCII),
        "".join(_ACCENTED_TO_ASCII.values()),
    )
    return F.regexp_extract_all(
        F.regexp_replace(folded_name, r"\p{M}", ""), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def strip_umlaut_transliteration(folded_name: Column | str) -> Column:
    """Remove each e that may transliterate an umlaut from an accent-folded name, as in Mueller for Müller.

    This also turns Xue into Xu, so names that are equal in this form are only candidate matches.
    """
    return F.regexp_replace(folded_name, "(?<=[aou])e+", "")


def has_umlaut(name: Column | str) -> Column:
    """Check whether a name contains an umlaut or similar letter that is commonly transliterated with an e."""
    return F.coalesce(
        F.lower(name).rlike("[äöüø]|[aou]\N{COMBINING DIAERESIS}"), F.lit(False)
    )


def normalize_affiliation(affiliation: Column | str) -> Column:
    """Lowercase an affiliation and collapse its whitespace, returning null if the result is empty."""
    return null_if_empty(F.lower(squeeze(affiliation)))
