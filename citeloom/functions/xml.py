"""Helpers that make `from_xml` check well-formedness strictly and preserve text values exactly.

`from_xml` does not handle namespaces or entity declarations, and a comment can split a value in two.
It is therefore given only *plain* XML, which avoids those features and is what servers normally send.
Any other input first goes through a namespace-aware parser, which rejects it or reserializes it as plain XML.
"""

from collections.abc import Callable
from xml.etree.ElementTree import ParseError, XMLParser
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import sql_literal

_FROM_XML_OPTIONS = "map('ignoreNamespace', 'true', 'ignoreSurroundingSpaces', 'false', 'columnNameOfCorruptRecord', '_raw')"

# Plain XML consists of text and tags with ASCII names. Namespace prefixes are allowed only where guaranteed to be
# in scope: in a schema hint right after the declaration, and on tags inside an element that declares its own prefix.
_NAME_PATTERN = r"(?!xml[:=])[A-Za-z_][\w.-]*+"
_VALUE_PATTERN = """(?:"[^"]*+"|'[^']*+')"""
_NAMESPACE_PATTERN = '"[^"&]++"'
_ATTRIBUTES_PATTERN = rf"(?:\s++(?:{_NAME_PATTERN}={_VALUE_PATTERN}|xmlns:xsi={_NAMESPACE_PATTERN}(?:\s++xsi:{_NAME_PATTERN}={_VALUE_PATTERN})?+))*+\s*+"
_PREFIXED_ELEMENT_PATTERN = (
    rf"<(?!xmlns)({_NAME_PATTERN}):({_NAME_PATTERN}){_ATTRIBUTES_PATTERN}xmlns:\1={_NAMESPACE_PATTERN}{_ATTRIBUTES_PATTERN}>"
    rf"(?:[^<]++|<(?!/\1:\2[\s>])/?+(?:\1:)?+{_NAME_PATTERN}{_ATTRIBUTES_PATTERN}/?+>)*+</\1:\2>"
)
_PLAIN_XML_PATTERN = (
    r"""\A\x{FEFF}?+(?:<\?xml version=["']1\.0["'](?: encoding=["'](?i:utf-8)["'])?+ ?\?>)?+\s*+(?=<)"""
    rf"(?:[^<]++|</?+{_NAME_PATTERN}{_ATTRIBUTES_PATTERN}/?+>|{_PREFIXED_ELEMENT_PATTERN})*+\z"
)

# Two characters that XML forbids, and the suffixes of the two reserved namespace URIs that documents must not bind.
_NON_PLAIN_MARKERS = ("￾", "￿", "XML/1998/namespace", "2000/xmlns/")

# Sentinel element name, chosen not to collide with any element in a real document.
_SENTINEL_TAG = "last_child_7f3c9e51b2a84d60"


def is_plain(xml_expr: str) -> str:
    """Return a SQL predicate for whether `parse_root_sql` can validate the XML as is. It may still be malformed."""
    ends_in_closing_tag = (
        rf"substring_index({xml_expr}, '</', -1) RLIKE r'\A[^<>]*+>\s*+\z'"
    )
    has_non_plain_marker = " OR ".join(
        f"contains({xml_expr}, '{marker}')" for marker in _NON_PLAIN_MARKERS
    )
    return f"({ends_in_closing_tag} AND NOT ({has_non_plain_marker}) AND {xml_expr} RLIKE {sql_literal(_PLAIN_XML_PATTERN)})"


def normalize_xml(raw_xml: Column) -> Column:
    """Reserialize a document's elements, attributes and text as plain XML, or return null if it is malformed."""

    @F.arrow_udf("string")
    def reserialize_batch(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                document and _reserialize_xml(document) or None
                for document in documents.to_pylist()
            ],
            pa.string(),
        )

    return reserialize_batch(raw_xml)


def parse_root_sql(
    xml_expr: str, schema: str, preprocess: Callable[[str], str] = str
) -> str:
    """Return SQL that parses plain XML into an array holding the root's `schema` fields, empty if malformed.

    `from_xml` stops reading at the end of the root. To detect trailing content, a sentinel element is
    inserted before the last closing tag. The root spans the whole input only if the sentinel is parsed
    as one of its children. `preprocess` can rewrite the XML expression before parsing.
    """
    sentinel = f"<{_SENTINEL_TAG}>1</{_SENTINEL_TAG}>"
    tail = f"substring_index({xml_expr}, '</', -1)"
    with_sentinel = f"overlay(binary({xml_expr}), binary('{sentinel}'), octet_length({xml_expr}) - octet_length({tail}) - 1, 0)"
    parsed = f"from_xml({preprocess(f'string({with_sentinel})')}, '{schema}, {_SENTINEL_TAG} string, _raw string', {_FROM_XML_OPTIONS})"
    return f"filter(array({parsed}), r -> r._raw IS NULL AND r.{_SENTINEL_TAG} IS NOT NULL)"


def _reserialize_xml(text: str) -> str | None:
    parser = XMLParser(target=_PlainXmlWriter())
    try:
        parser.feed(text)
        return parser.close()
    except ParseError:
        return None


class _PlainXmlWriter:
    """`XMLParser` target that serializes elements by local name and drops namespaced attributes."""

    def __init__(self) -> None:
        self._pieces: list[str] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        serialized_attributes = "".join(
            f" {name}={quoteattr(value)}"
            for name, value in attributes.items()
            if "}" not in name
        )
        self._pieces.append(f"<{tag.rpartition('}')[2]}{serialized_attributes}>")

    def end(self, tag: str) -> None:
        self._pieces.append(f"</{tag.rpartition('}')[2]}>")

    def data(self, text: str) -> None:
        self._pieces.append(escape(text, {"\r": "&#13;"}))

    def close(self) -> str:
        return "".join(self._pieces)
