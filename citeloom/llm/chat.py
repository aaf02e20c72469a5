"""Format canonical chat turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import spread_join
from citeloom.runtime.tasks import map_partitions

_TURN_ORDER = "ORDER BY turn NULLS LAST, position, role, text"
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `begin`, role, `separator`, text and `end`. `reserved` lists additional control strings.

    Roles and texts are escaped by doubling backslashes and inserting `\\~` after the first character of
    every control string, so their content can never be mistaken for a turn delimiter.
    """

    begin: str = "<s>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or {"\\", "~"} & {*control} or first_chars & {*control[1:]}
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no \\ or ~, and no first character inside any."
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.begin, self.separator, self.end, *self.reserved)

    def escape(self, text: Column | str) -> Column:
        backslash_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.regexp_replace(
            backslash_escaped,
            f"(?s)(?={'|'.join(map(re.escape, self.controls))}).",
            r"$0\\~",
        )

    def unescape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, r"\\(?:(\\)|~)", "$1")

    def read_turns(self, formatted: Column | str) -> Column:
        """Parse formatted text into an array of (`role`, `text`) structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                self.unescape(F.substring_index(raw_turn, self.separator, side))
                for side in (1, -1)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        turn_pattern = F.lit(f"(?s){re.escape(self.begin)}(.*?){re.escape(self.end)}")
        return F.transform(F.regexp_extract_all(formatted, turn_pattern, 1), parse_turn)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Render canonical turns as conversation `text`, with `loss_spans` covering the texts of `trained_roles`.

    Spans are zero-based code point offsets with an exclusive `end`. Turns are ordered by `turn` (nulls
    last) and `position`, with ties broken by role and text. Duplicate rows are kept, and all rows with
    a null `conv_id` form one conversation.

    A conversation of up to `turns_per_part` turns produces one row, flagged as `whole`. A longer one is
    split across tasks into rows of at most that many turns, whose texts concatenate in `part` order.
    A turn is never split. Empty input produces empty output, and extra columns are dropped.
    """
    header = F.concat(
        F.lit(template.begin), template.escape("role"), F.lit(template.separator)
    )
    escaped_df = _split_into_parts(turns, turns_per_part).withColumns(
        {"head": header, "body": template.escape("text")}
    )
    window_sql = f"OVER (PARTITION BY conversation, block, part {_TURN_ORDER}, place ROWS UNBOUNDED PRECEDING)"
    end_offset = F.expr(
        f"sum(length(head) + length(body) + {len(template.end)}) {window_sql}"
    ) - len(template.end)
    loss_span = F.when(
        F.col("role").isin(*trained_roles),
        F.expr("struct(end - length(body) AS start, end)"),
    )
    segment = F.struct(
        "end", F.concat("head", "body", F.lit(template.end)).alias("marked")
    )
    return (
        escaped_df.withColumn("end", end_offset)
        .groupBy("conversation", "block", "part", "whole")
        .agg(
            F.array_join(F.sort_array(F.collect_list(segment))["marked"], "").alias(
                "text"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
        )
        .select("conversation.conv_id", "part", "whole", "text", "loss_spans")
    )


def compute_conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute checksums and counts per `conv_id`, to audit formatted conversations against their source.

    `turns_sha256` hashes the role and text of all `n_turns` turns, each followed by a newline.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. `formatted_chars` is the
    length of the formatted text. Multi-part conversations are hashed incrementally in `part` order.
    """
    turns = template.read_turns("text")
    lines = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    loss_texts = F.expr(
        "transform(loss_spans, span -> substr(text, int(span.start + 1), int(span.end - span.start)))"
    )
    parsed_df = formatted.select(
        *("conv_id", "part", "whole"),
        lines.alias("lines"),
        F.array_join(F.transform(loss_texts, template.unescape), "").alias("loss"),
        F.length("text").alias("formatted_chars"),
    )
    # Hash single-part conversations here. Multi-part ones carry their text in the digest columns to be hashed below.
    parts_df = materialize(
        parsed_df.selectExpr(
            *(
                "conv_id",
                "part",
                "whole",
                "formatted_chars",
                "size(lines) AS n_turns",
                "length(loss) AS loss_chars",
            ),
            "IF(whole, sha2(array_join(lines, ''), 256), array_join(lines, '')) AS turns_sha256",
            "IF(whole, sha2(loss, 256), loss) AS loss_sha256",
        ),
        large_values=True,
    )
    multipart_digests_df = map_partitions(
        parts_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part"),
        _digest_parts,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint",
    )
    return multipart_digests_df.union(
        parts_df.filter("whole").select(multipart_digests_df.columns)
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Bucket long conversations into blocks by turn number, then split any oversized blocks into parts."""
    turns = turns.selectExpr(
        "struct(conv_id) AS conversation", "turn", "position", "role", "text"
    )
    long_conversations_df = materialize(
        turns.groupBy("conversation").count().filter(f"count > {turns_per_part}")
    )
    block_sql = f"IF(count IS NULL, 0, coalesce(turn DIV {turns_per_part}, {2**63 - 1})) AS block"
    return (
        spread_join(
            turns.fillna("", ["role", "text"]),
            long_conversations_df,
            "conversation",
            "left",
        )
        .selectExpr("*", "count IS NULL AS whole", block_sql)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY conversation, block {_TURN_ORDER}) - 1 AS place",
        )
        .selectExpr("*", f"array(block, place DIV {turns_per_part}) AS part")
    )


def _digest_parts(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(_COUNT_COLUMNS, 0)
        digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        yield {"conv_id": conv_id} | totals | {
            name: digest.hexdigest() for name, digest in digests.items()
        }
