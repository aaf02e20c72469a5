"""SQL builders for extracting values from a parsed MARC record in the `payload` column.

Tags and codes can repeat and their order matters, so records use arrays rather than maps.
A path such as `245$a` selects the subfields with code `a` in the fields with tag `245`.

The functions return Spark SQL strings for `selectExpr` and `expr`. Nested lambdas are more
readable in SQL, and an entire record mapping can be sent to Spark in a single call.
"""

from collections.abc import Iterable

from citeloom.functions.text import sql_literal

SCHEMA = (
    "controlfield array<struct<_tag string, _VALUE string>>, "
    "datafield array<struct<_tag string, subfield array<struct<_code string, _VALUE string>>>>"
)

# Matches the end of a subfield or control field start tag whose text may be whitespace-only or start with `>`.
_VALUE_NEEDING_ESCAPE_PATTERN = r"""field(?<=[bl]field)\s(?:[^"'<>/]++|"[^"<]*+"|'[^'<]*+')*+(>)(?=\s++(?:<|&#)|>|&gt;|&#)"""


def with_marked_values(text: str) -> str:
    """Prefix whitespace-only values in plain XML with `>` so that `from_xml` does not drop them.

    Values that already start with `>` are prefixed too, so a leading `>` is always an escape marker.
    """
    start_tag_pattern = sql_literal(
        rf"<(?:[^\s<>:]++:)?(?:sub|control){_VALUE_NEEDING_ESCAPE_PATTERN}"
    )
    escaped_xml = f"regexp_replace({text}, {start_tag_pattern}, '$0$1')"
    return f"IF({text} RLIKE {sql_literal(_VALUE_NEEDING_ESCAPE_PATTERN)}, {escaped_xml}, {text})"


def _element_text(element: str) -> str:
    return f"coalesce(IF(startswith({element}._VALUE, '>'), substr({element}._VALUE, 2), {element}._VALUE), '')"


def record_id() -> str:
    """Return SQL for the first 001 control field, or null if it is missing or empty."""
    ids = f"transform(filter(payload.controlfield, c -> c._tag = '001'), c -> {_element_text('c')})"
    return f"nullif(get({ids}, 0), '')"


def fields(tag: str) -> str:
    """Return SQL for the data fields with the given tag, in document order."""
    return f"filter(coalesce(payload.datafield, array()), f -> f._tag = {sql_literal(tag)})"


def subfields(field: str, code: str) -> str:
    """Return SQL for the values of a field's subfields with the given code. Empty subfields yield ''."""
    matching_subfields = f"filter(coalesce({field}.subfield, array()), s -> s._code = {sql_literal(code)})"
    return f"transform({matching_subfields}, s -> {_element_text('s')})"


def first_subfield(field: str, code: str) -> str:
    """Return SQL for the value of a field's first subfield with the given code, or null if there is none."""
    return f"get({subfields(field, code)}, 0)"


def all_values(path: str) -> str:
    """Return SQL for all values at a MARC path, in document order."""
    tag, separator, code = path.partition("$")
    if not (tag and separator and code):
        raise ValueError(f"A MARC path looks like 245$a, not {path!r}.")
    return f"flatten(transform({fields(tag)}, f -> {subfields('f', code)}))"


def first_value(*paths: str) -> str:
    """Return SQL for the first value, even if empty, of the first matching path, or null if none match."""
    return f"coalesce({', '.join(f'get({all_values(path)}, 0)' for path in paths)})"


def all_subfields() -> str:
    """Return SQL for all of the record's subfields as (tag, code, value) structs."""
    subfield_struct = (
        f"named_struct('tag', f._tag, 'code', s._code, 'value', {_element_text('s')})"
    )
    return f"flatten(transform(payload.datafield, f -> transform(coalesce(f.subfield, array()), s -> {subfield_struct})))"


def has_subject(subjects: Iterable[tuple[str, str]]) -> str:
    """Return a non-null SQL predicate for whether any subject field (650) matches a given (scheme, term) pair."""
    allowed_subjects = ", ".join(
        f"array({sql_literal(scheme)}, {sql_literal(term)})"
        for scheme, term in subjects
    )
    field_subject = f"array({first_subfield('f', '2')}, {first_subfield('f', 'a')})"
    return (
        f"exists({fields('650')}, f -> {field_subject} IN ({allowed_subjects}))"
        if allowed_subjects
        else "false"
    )
