"""Tests for chat normalization and formatting. All chat turns are synthetic."""

import hashlib
import json
import random
from collections import defaultdict

import pytest

from citeloom.llm import queries
from citeloom.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from citeloom.llm.layouts import (
    Layout,
    TurnRule,
    to_record,
    normalize_turns,
    find_rejected_records,
    profile_schemas,
)
from tests.llm.corpus import sample_rows
from tests.support.sessions import assert_same_rows

RECORD_SCHEMA = "conv_id bigint, turn bigint, record string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MERGED_EXCHANGE = [("user", "Q\n\nR"), ("assistant", "A")]
CONTENT_PARTS = [{"text": "Q"}, {"text": "R"}]

RECORDS_AND_TURNS = [
    ({"prompt": "Q", "completion": "A"}, EXCHANGE),
    ({"completion": None, "prompt": "Q"}, [("user", "Q"), ("assistant", "")]),
    (
        {"question": "Q", "answer": 42, "meta": {"tags": ["x"]}},
        [("user", "Q"), ("assistant", "42")],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
    (
        {"system": "S", "instruction": "Q", "input": "R", "output": "A"},
        [("system", "S"), *MERGED_EXCHANGE],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    (
        {"prompt": "unused", "messages": [{"role": "tool", "content": '["x"]'}]},
        [("tool", '["x"]')],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": CONTENT_PARTS},
                {"role": "assistant", "content": "A"},
            ]
        },
        MERGED_EXCHANGE,
    ),
    ({"messages": []}, []),
    ({"title": "no chat"}, []),
]


def expected_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


@pytest.fixture(scope="module")
def records(spark):
    texts = [
        *(json.dumps(record) for record, _ in RECORDS_AND_TURNS),
        None,
        "{not json",
        "[1]",
    ]
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, RECORD_SCHEMA).selectExpr(
        "*", "1 AS layout", "2 AS fingerprint", "3 AS value"
    )


def test_query_round_trips_every_conversation(spark, data_root):
    rows = sample_rows(data_root, "conversations", "conv_id", "turn", "role", "text")
    result = queries.formatted_conversations(spark, str(data_root / "sf0.01"))
    assert_same_rows(result.drop("formatted_chars"), expected_digests(rows))


def test_rejects_records_matching_no_layout(records):
    first_rejected_id = len(RECORDS_AND_TURNS) - 2
    expected = ['{"messages": []}', '{"title": "no chat"}', None, "{not json", "[1]"]
    assert_same_rows(
        find_rejected_records(records).select("conv_id", "record"),
        list(enumerate(expected, first_rejected_id)),
    )


def test_normalizes_each_layout_to_canonical_turns(records):
    expected = [
        (conv_id, position, *turn)
        for conv_id, (_, turns) in enumerate(RECORDS_AND_TURNS)
        for position, turn in enumerate(turns)
    ]
    assert_same_rows(normalize_turns(records).drop("turn"), expected)


def test_schema_profile_groups_by_paths_and_counts_unknown_layouts(records):
    profile = {
        tuple(row.paths): (row.n_records, row.layout)
        for row in profile_schemas(records).collect()
    }
    assert profile["completion", "prompt"] == (2, "prompt_completion")
    assert profile["answer", "meta.tags[]", "question"] == (1, "question_answer")
    assert (
        sum(n_records for n_records, layout in profile.values() if layout is None) == 5
    )


def test_supports_custom_layout_declarations(spark):
    nested_df = spark.sql(
        "SELECT 1 AS conv_id, 0 AS turn, array(struct(struct('bot' AS kind) AS who, 'A' AS said)) AS log"
    )
    rule = TurnRule(
        ["said"], role_path="who.kind", each="log[]", aliases={"bot": "assistant"}
    )
    turns = normalize_turns(
        nested_df.withColumn("record", to_record("log")),
        [Layout("log", ["log[].who.kind"], [rule])],
    )
    assert_same_rows(turns, [(1, 0, 0, "assistant", "A")])


def test_adversarial_texts_and_long_conversations_round_trip(spark):
    rng, template = random.Random(10), ChatTemplate()
    parts = [
        *template.controls,
        *'\\\\~<[\n\r\x00𝔘$"',
        "\\~",
        "/s>",
        "s>",
        "INST]",
        "$1",
        " ok ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(9)))

    def random_row(conv_id: int | None) -> tuple:
        turn = rng.choice([None, 3, rng.randrange(-40, 40), rng.randrange(10**12)])
        role = rng.choice(["user", "assistant", "assistant", None, random_text()])
        return conv_id, turn, role, rng.choice([None, random_text(), random_text()])

    rows = [random_row(rng.choice([0, None, rng.randrange(1, 90)])) for _ in range(900)]
    rows += [*rows[:30], (100, 0, "assistant", "long \\ </s> " * 50_000)]
    records = spark.createDataFrame(rows, TURN_SCHEMA).withColumn(
        "record", to_record("role", "text")
    )
    formatted = format_conversations(
        normalize_turns(records), template, turns_per_part=8
    ).cache()
    digests, parts = (
        compute_conversation_digests(formatted, template).collect(),
        formatted.collect(),
    )
    formatted.unpersist()

    assert_same_rows([digest[:-1] for digest in digests], expected_digests(rows))
    assert sum(digest.formatted_chars for digest in digests) == sum(
        len(part.text) for part in parts
    )
    assert max(part.text.count(template.end) for part in parts) == 8
    all_text = "".join(part.text for part in parts)
    assert [all_text.count(control) for control in template.controls] == [
        len(rows)
    ] * 3 + [0] * len(template.reserved)


def test_turn_exceeding_json_string_limit_is_not_truncated(spark):
    text_expr = "repeat('word ', 4100000 + int(id)) AS text"
    long_turn_df = spark.range(1).selectExpr(
        "id AS conv_id", "id AS turn", "'user' AS role", text_expr
    )
    turns = normalize_turns(
        long_turn_df.withColumn("record", to_record("role", "text"))
    )
    assert_same_rows(turns.selectExpr("length(text)"), [(20_500_000,)])


def test_json_with_very_long_string_is_rejected_only_if_malformed(spark):
    json_expr = "to_json(named_struct('role', 'user', 'text', repeat('word ', 4200000 + int(id))))"
    records = spark.range(2).selectExpr(
        "id AS conv_id", "id AS turn", f"concat({json_expr}, repeat('?', id)) AS record"
    )
    assert_same_rows(
        normalize_turns(records).selectExpr("conv_id", "role", "length(text)"),
        [(0, "user", 21_000_000)],
    )
    assert_same_rows(find_rejected_records(records).select("conv_id"), [(1,)])


def test_loss_mask_covers_only_assistant_text(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "é[E]"), (1, 0, "user", "Q")], TURN_SCHEMA
    )
    template = ChatTemplate("[B]", "[:]", "[E]", reserved=())
    (formatted,) = format_conversations(
        turns.selectExpr("*", "0 AS position"), template
    ).collect()
    assert (
        formatted.text == "[B]user[:]Q[E][B]assistant[:]é[\\~E][E]" and formatted.whole
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "é[\\~E]"
    ]


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError):
        ChatTemplate(begin="<<s>")


def test_empty_input_returns_empty_output(spark):
    assert compute_conversation_digests(
        format_conversations(normalize_turns(spark.createDataFrame([], RECORD_SCHEMA)))
    ).isEmpty()
