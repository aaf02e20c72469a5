"""Text helpers. Whitespace follows the Unicode definition; letters and digits are ASCII only."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TOKEN_PATTERN = r"(?U)\S+"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's `trim` would remove only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def tokens(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens, preserving order."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def first_token(text: Column | str) -> Column:
    """Return the first whitespace-delimited token, or null if there is none."""
    return F.regexp_substr(text, F.lit(_TOKEN_PATTERN))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.array_join(tokens(text), " ")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), 0)


def remove_prefix(text: Column | str, prefix: str) -> Column:
    """Remove one leading occurrence of the literal `prefix`."""
    return F.regexp_replace(text, "^" + re.escape(prefix), "")


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def sql_literal(value: str) -> str:
    """Quote a Python string as a Spark SQL literal, escaped to also prevent `${variable}` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
