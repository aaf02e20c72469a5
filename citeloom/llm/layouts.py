"""Normalize chat records with different layouts into canonical turns.

A record is a JSON string or a variant. Its nested field paths, such as `messages[].role`, are
hashed into a schema fingerprint. Each distinct fingerprint is matched once against the declarative
layouts, and the matching layout converts all records with that fingerprint.

The helpers return Spark SQL strings because nested lambdas are more readable in SQL.
"""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import sql_literal
from citeloom.runtime.scratch import materialize, materialize_with_metrics
from citeloom.runtime.skew import spread_join

log = logging.getLogger(__name__)

# Spark's JSON parser rejects strings over 20 million characters. Strings above this threshold bypass the parser.
_LONG_STRING_THRESHOLD = 1 << 20


@dataclass(frozen=True)
class TurnRule:
    """Rule that extracts one turn per value at the path `each`. An empty path refers to the record itself.

    The non-empty strings at the `text` paths, relative to that value, are joined with blank lines. The
    role is `role` if set; otherwise it is read from `role_path` and mapped through `aliases`. An `optional`
    turn is dropped if it has no text.
    """

    text: Sequence[str]
    role: str | None = None
    role_path: str = "role"
    each: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False


@dataclass(frozen=True)
class Layout:
    """Turn extraction rules for records that contain all the required paths in `needs`."""

    name: str
    needs: Sequence[str]
    turns: Sequence[TurnRule]


_SYSTEM_RULE = TurnRule(["system", "system_prompt"], "system", optional=True)


def _single_turn_layout(
    name: str, prompt_paths: Sequence[str], answer_path: str
) -> Layout:
    return Layout(
        name,
        [prompt_paths[0], answer_path],
        [
            _SYSTEM_RULE,
            TurnRule(prompt_paths, "user"),
            TurnRule([answer_path], "assistant"),
        ],
    )


# Common layouts in public chat and instruction datasets. The first match is used.
LAYOUTS = (
    Layout(
        "message_parts",
        ["messages[].role", "messages[].content[].text"],
        [_SYSTEM_RULE, TurnRule(["content", "content[].text"], each="messages[]")],
    ),
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        [_SYSTEM_RULE, TurnRule(["content"], each="messages[]")],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_RULE,
            TurnRule(
                ["value"],
                None,
                "from",
                "conversations[]",
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    _single_turn_layout("instruction_output", ["instruction", "input"], "output"),
    _single_turn_layout("instruction_response", ["instruction", "context"], "response"),
    _single_turn_layout("prompt_completion", ["prompt"], "completion"),
    _single_turn_layout("prompt_response", ["prompt"], "response"),
    _single_turn_layout("question_answer", ["question"], "answer"),
    Layout("single_message", ["role", "content"], [TurnRule(["content"])]),
    Layout("single_turn", ["role", "text"], [TurnRule(["text"])]),
)


def to_record(*columns: Column | str) -> Column:
    """Pack typed columns, flat or nested, into a variant record. Paths with null values are preserved."""
    return F.to_variant_object(F.struct(*columns))


def profile_schemas(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return `paths`, `n_records` and the matching `layout` (or null) per schema `fingerprint` of the `record` column.

    Paths are traversed to the maximum depth any layout requires. Null records and malformed JSON have no paths.
    """
    required_paths = {
        layout.name: ", ".join(map(sql_literal, layout.needs)) for layout in layouts
    }
    when_clauses = (
        f"WHEN size(array_except(array({required_paths[name]}), paths)) = 0 THEN {sql_literal(name)}"
        for name in required_paths
    )
    return (
        _with_schema_fingerprint(records.select("record"), layouts)
        .groupBy("fingerprint", "paths")
        .agg(F.expr("count(*) AS n_records"))
        .withColumn("layout", F.expr(f"CASE {' '.join(when_clauses)} END"))
    )


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode (`conv_id`, `turn`, `record`) rows into one row per turn: `conv_id`, `turn`, `position`, `role`, `text`.

    A record holds either a whole conversation or a part of one, ordered by `turn`; `position` is the index of
    a turn within its record. A null role or text becomes an empty string, and duplicate rows are preserved.
    Records that match no layout are skipped with a warning; `find_rejected_records` returns them. Texts are
    never truncated, empty input gives empty output, and other columns are dropped.
    """
    profile, metrics = materialize_with_metrics(
        profile_schemas(records, layouts), n="sum(IF(layout IS NULL, n_records, 0))"
    )
    if metrics["n"]:
        log.warning("%d records fit no layout.", metrics["n"])
    layout_lookup = profile.select("fingerprint", "layout")
    with_layout = spread_join(
        _with_schema_fingerprint(records.select("conv_id", "turn", "record"), layouts),
        layout_lookup,
        "fingerprint",
    )
    when_clauses = (
        f"WHEN {sql_literal(layout.name)} THEN concat({', '.join(map(_turns_sql, layout.turns))})"
        for layout in layouts
    )
    turns = with_layout.selectExpr(
        "*", f"posexplode(CASE layout {' '.join(when_clauses)} END) AS (position, said)"
    )
    text_expr = "said.text"
    if "long_strings" in turns.columns:
        text_expr = "aggregate(map_entries(long_strings), said.text, (text, long) -> replace(text, long.key, long.value))"
    return turns.selectExpr(
        "conv_id", "turn", "position", "said.role", f"{text_expr} AS text"
    )


def find_rejected_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the `conv_id`, `turn`, `record` and `paths` of the rows that match no layout."""
    unmatched_fingerprints = materialize(
        profile_schemas(records, layouts).filter("layout IS NULL").select("fingerprint")
    )
    fingerprinted = _with_schema_fingerprint(
        records.select("conv_id", "turn", "record"), layouts
    )
    return spread_join(
        fingerprinted, unmatched_fingerprints, "fingerprint", "left_semi"
    ).select("conv_id", "turn", "record", "paths")


def _with_schema_fingerprint(
    records: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    max_depth = max(
        path.count(".") + path.count("[]") + 1
        for layout in layouts
        for path in layout.needs
    )
    paths = f"transform({_leaf_paths_sql(sql_literal(''), 'value', max_depth)}, path -> TRIM(LEADING '.' FROM path))"
    return (
        _with_variant_value(records)
        .selectExpr("*", f"sort_array(array_remove({paths}, '')) AS paths")
        .selectExpr("*", "xxhash64(paths) AS fingerprint")
    )


def _with_variant_value(records: DataFrame) -> DataFrame:
    """Add each record as a variant column `value`. Long JSON strings are replaced by digests and kept in `long_strings`."""
    if dict(records.dtypes)["record"] == "variant":
        return records.selectExpr("*", "record AS value")
    is_long = f"coalesce(octet_length(record), 0) > {_LONG_STRING_THRESHOLD}"
    shorten_udf = F.udf(
        _replace_long_strings,
        "struct<json: string, long_strings: map<string, string>>",
        useArrow=False,
    )
    long_records = (
        records.filter(is_long)
        .withColumn("short", shorten_udf("record"))
        .select(*records.columns, "short.*")
    )
    json_records = long_records.union(
        records.filter(f"NOT {is_long}").selectExpr("*", "record AS json", "map()")
    )
    return json_records.selectExpr("* EXCEPT (json)", "try_parse_json(json) AS value")


def _replace_long_strings(record: str) -> tuple[str | None, dict[str, str]]:
    long_strings = {}

    def shorten(value: object) -> object:
        if isinstance(value, dict):
            return {key: shorten(child) for key, child in value.items()}
        if isinstance(value, list):
            return list(map(shorten, value))
        if not isinstance(value, str) or len(value) <= _LONG_STRING_THRESHOLD:
            return value
        long_strings[
            digest := hashlib.sha256(value.encode(errors="replace")).hexdigest()
        ] = value
        return digest

    try:
        return json.dumps(shorten(json.loads(record))), long_strings
    except json.JSONDecodeError:
        return None, {}


def _leaf_paths_sql(path: str, value: str, depth: int) -> str:
    """Build SQL for the distinct leaf paths under `value`, descending at most `depth` levels."""
    if not depth:
        return f"array({path})"
    fields = f"map_entries(try_variant_get({value}, '$', 'map<string, variant>'))"
    items = f"try_variant_get({value}, '$', 'array<variant>')"
    children = f"""coalesce(
        transform({fields}, entry -> named_struct('path', {path} || '.' || entry.key, 'value', entry.value)),
        transform({items}, item -> named_struct('path', {path} || '[]', 'value', item)))"""
    child_paths = _leaf_paths_sql(
        f"child{depth}.path", f"child{depth}.value", depth - 1
    )
    return f"coalesce(array_distinct(flatten(transform({children}, child{depth} -> {child_paths}))), array({path}))"


def _values_sql(value: str, path: str) -> str:
    """Build SQL for all values at `path`, where `[]` matches every element of an array."""
    head, is_array, rest = path.partition("[]")
    json_path = sql_literal(
        "$" + "".join(f'["{name}"]' for name in head.split(".") if name)
    )
    if not is_array:
        return f"array(try_variant_get({value}, {json_path}, 'variant'))"
    items = (
        f"coalesce(try_variant_get({value}, {json_path}, 'array<variant>'), array())"
    )
    return f"flatten(transform({items}, item -> {_values_sql('item', rest)}))"


def _text_sql(value: str, paths: Sequence[str]) -> str:
    values = f"concat({', '.join(_values_sql(value, path) for path in paths)})"
    non_arrays = (
        f"filter({values}, one -> try_variant_get(one, '$', 'array<variant>') IS NULL)"
    )
    return rf"array_join(array_remove(transform({non_arrays}, one -> try_variant_get(one, '$', 'string')), ''), '\n\n')"


def _turns_sql(rule: TurnRule) -> str:
    role = (
        sql_literal(rule.role) if rule.role else _text_sql("message", [rule.role_path])
    )
    if rule.aliases:
        alias_pairs = ", ".join(
            sql_literal(name) for pair in rule.aliases.items() for name in pair
        )
        role = f"coalesce(try_element_at(map({alias_pairs}), {role}), {role})"
    turn = f"named_struct('role', {role}, 'text', {_text_sql('message', rule.text)})"
    turns = f"transform({_values_sql('value', rule.each)}, message -> {turn})"
    return f"filter({turns}, said -> said.text <> '')" if rule.optional else turns
