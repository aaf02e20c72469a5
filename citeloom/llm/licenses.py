"""Detect license notices in texts with an exact set-similarity join.

Tokens are word bigrams, so words that are nearby but not adjacent do not match. Notices are grouped into
length classes. For each class, a text is split into blocks with 50% overlap, so any notice in the class
fits entirely within one block, regardless of line breaks. A block matches a notice if it contains
a given fraction of the notice's distinct tokens. Tokens are ordered by ascending corpus frequency,
and the prefix, length and positional filters prune only pairs that cannot reach that threshold.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    TokenizedTexts,
    to_list_array,
    map_text_slices,
    find_run_starts,
    split_words,
    to_struct_array,
    translate_bytes,
)
from citeloom.llm.notices import NOTICES, LICENSE_PHRASES, LicenseNotice
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import ensure_parallelism

# Byte translation table applied before splitting words on spaces.
_NORMALIZATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)

_SCAN_SCHEMA = """struct<
    n_words: bigint,
    places: array<struct<word: bigint, label: string>>,
    blocks: array<struct<stride: int, block_start: bigint, tokens: array<int>>>>"""

Token = tuple[str, str]


def _normalize_words(text: str) -> list[str]:
    return [
        word.decode() for word in text.encode().translate(_NORMALIZATION_TABLE).split()
    ]


def _to_bigrams(text: str) -> list[Token]:
    return list(pairwise(_normalize_words(text)))


class _Template(NamedTuple):
    """A tokenized notice: its distinct `tokens`, the minimum overlap `needed`, and the tokens of its `naming` phrases.

    Blocks for this notice start every `stride` words and are twice that long.
    """

    label: str
    tokens: set[Token]
    needed: int
    naming: set[Token]
    stride: int

    def is_narrowed_by(self, other: "_Template") -> bool:
        """Return whether `other` is a more specific notice of a different license that would also match this one."""
        is_match = (
            len(self.tokens & other.tokens) >= self.needed
            and self.naming <= other.tokens
        )
        return (
            is_match
            and other.label != self.label
            and len(other.tokens) > len(self.tokens)
        )


@dataclass(frozen=True)
class LicenseSearchConfig:
    """Phrases and notices to search for. `containment` is the fraction of a notice's distinct tokens a block must contain."""

    phrases: Mapping[str, str] = field(default_factory=LICENSE_PHRASES.copy)
    notices: Sequence[LicenseNotice] = NOTICES
    containment: float = 0.8

    def __post_init__(self):
        if not all(
            _to_bigrams(text)
            for notice in self.notices
            for text in (notice.text, *notice.naming)
        ):
            raise ValueError(
                "A notice and each of its naming phrases need at least two words."
            )

    @cached_property
    def templates(self) -> list[_Template]:
        return [self._template(notice) for notice in self.notices]

    @cached_property
    def tokens(self) -> list[Token]:
        return sorted(
            {
                token
                for template in self.templates
                for token in template.tokens | template.naming
            }
        )

    @cached_property
    def vocabulary(self) -> dict[str, int]:
        """Map each word in the phrases and tokens to its index in sorted order."""
        words = {
            word
            for ngram in (*self.tokens, *map(_normalize_words, self.phrases))
            for word in ngram
        }
        return {word: word_id for word_id, word in enumerate(sorted(words))}

    @cached_property
    def classes(self) -> dict[int, np.ndarray]:
        """Map each stride to a boolean mask of the tokens used by its notices."""
        tokens_by_stride = defaultdict(set)
        for template in self.templates:
            tokens_by_stride[template.stride] |= template.tokens | template.naming
        return {
            stride: np.array([token in used_tokens for token in self.tokens])
            for stride, used_tokens in tokens_by_stride.items()
        }

    def _template(self, notice: LicenseNotice) -> _Template:
        tokens = _to_bigrams(notice.text)
        naming_tokens = {
            token for phrase in notice.naming for token in _to_bigrams(phrase)
        }
        min_overlap = max(ceil(Fraction(str(self.containment)) * len(set(tokens))), 1)
        return _Template(
            notice.label,
            set(tokens),
            min_overlap,
            naming_tokens,
            1 << len(tokens).bit_length(),
        )


def scan_licenses(
    docs: DataFrame, search: LicenseSearchConfig = LicenseSearchConfig()
) -> DataFrame:
    """Scan each row for license phrases and notices, returning `doc_id`, `n_words` and the match results.

    `n_base` is the number of phrase matches, `first_word` and `last_word` are their minimum and maximum
    word offsets (zero-based; null if there are none), and `base_labels` are their labels. `labels` adds the labels
    of matched notices whose naming phrases occur in the block. The most specific notice takes precedence: a text
    with the CC BY-NC-ND notice is not labeled CC BY-NC, whose notice is a subset of it. Labels are sorted and
    comma-separated. `score` is the highest containment of any matched notice, with or without its naming
    phrases, or 0 if none match.

    A null text has no words. Each row is scanned independently and in full, regardless of length or id.
    Duplicate rows are preserved, empty input gives empty output, and other columns are dropped.
    """
    scanned = _scan_documents(docs, search)
    matched = (
        _match_notices(scanned, search)
        .groupBy("row_id")
        .agg(
            F.expr(
                "collect_set(struct(notice, label, narrower)) FILTER (WHERE named) AS found"
            ),
            F.expr("max(containment) AS score"),
        )
        .withColumn(
            "noticed",
            F.expr(
                "filter(found, one -> NOT arrays_overlap(one.narrower, found.notice)).label"
            ),
        )
    )
    return scanned.join(matched, "row_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, coalesce(noticed, array()))), ',') AS labels",
        "coalesce(score, 0) AS score",
    )


def find_matching_blocks(
    docs: DataFrame, search: LicenseSearchConfig = LicenseSearchConfig()
) -> DataFrame:
    """Return one row per block-notice match: `doc_id`, `block_start`, `notice`, `label`, `containment`, `named`.

    `notice` is the index into `search.notices`, and `named` is whether the block contains its naming phrases.
    A notice's matches are independent of the other notices in the search.
    """
    return _match_notices(_scan_documents(docs, search), search).drop(
        "row_id", "narrower"
    )


def _scan_documents(docs: DataFrame, search: LicenseSearchConfig) -> DataFrame:
    """Scan the texts in a single pass, keeping only the tokens in `search.tokens`, encoded as indices into that list."""
    scan_col = map_text_slices(partial(_scan_texts, search=search), _SCAN_SCHEMA).alias(
        "found"
    )
    scanned = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", scan_col
    )
    return materialize(
        scanned.select(
            F.monotonically_increasing_id().alias("row_id"), "doc_id", "found.*"
        )
    )


def _match_notices(scanned: DataFrame, search: LicenseSearchConfig) -> DataFrame:
    blocks = scanned.selectExpr("row_id", "doc_id", "inline(blocks)")
    token_ranks = _rank_tokens_by_frequency(blocks, search.tokens)
    min_overlap_by_stride = {
        template.stride: template.needed
        for template in sorted(search.templates, key=lambda template: -template.needed)
    }
    min_overlap_sql = f"map({', '.join(f'{stride}, {n}' for stride, n in ({0: 1} | min_overlap_by_stride).items())})[stride]"
    ranks_sql = (
        f"CAST(array({', '.join(map(str, token_ranks.values()))}) AS array<int>)"
    )
    return (
        blocks.withColumn("spare", F.expr(f"size(tokens) - {min_overlap_sql}"))
        .filter("spare >= 0")
        .withColumn(
            "tokens",
            F.expr(f"sort_array(transform(tokens, token -> {ranks_sql}[token]))"),
        )
        .selectExpr("*", "posexplode(slice(tokens, 1, spare + 1)) AS (place, token)")
        .join(
            F.broadcast(
                scanned.sparkSession.createDataFrame(
                    _build_prefix_index(search, token_ranks)
                )
            ),
            ["stride", "token"],
        )
        .filter("size(tokens) >= needed")
        .filter(
            "least(size(tokens) - place, size(notice_tokens) - notice_place) >= needed"
        )
        .withColumn("shared", F.array_intersect("tokens", "notice_tokens"))
        # A pair may share several prefix tokens. Deduplicate by keeping only the row for the rarest.
        .filter("size(shared) >= needed AND token = array_min(shared)")
        .selectExpr(
            *("row_id", "doc_id", "block_start", "notice", "label", "narrower"),
            "size(shared) / size(notice_tokens) AS containment",
            "size(array_except(naming, tokens)) = 0 AS named",
        )
    )


def _rank_tokens_by_frequency(
    blocks: DataFrame, tokens: list[Token]
) -> dict[Token, int]:
    """Map each token to its rank by ascending block frequency, preserving the order of `tokens`."""
    block_counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = np.argsort(
        [block_counts.get(token_id, 0) for token_id in range(len(tokens))],
        kind="stable",
    )
    return dict(zip(tokens, np.argsort(rarest_first).tolist()))


def _build_prefix_index(
    search: LicenseSearchConfig, token_ranks: dict[Token, int]
) -> pa.Table:
    """Build one row per prefix (rarest) token of each notice. A matching block must contain at least one of them."""
    rows = []
    for notice_id, template in enumerate(search.templates):
        tokens, naming_tokens = (
            sorted(token_ranks[token] for token in token_set)
            for token_set in (template.tokens, template.naming)
        )
        narrower_ids = [
            other_id
            for other_id, other in enumerate(search.templates)
            if template.is_narrowed_by(other)
        ]
        base_row = template._asdict() | {
            "notice": notice_id,
            "notice_tokens": tokens,
            "naming": naming_tokens,
            "narrower": narrower_ids,
        }
        prefix = tokens[: len(tokens) - template.needed + 1]
        rows += [
            base_row | {"token": token, "notice_place": position}
            for position, token in enumerate(prefix)
        ]
    column_types = dict.fromkeys(
        ("stride", "token", "notice_place", "notice", "needed"), pa.int32()
    ) | {"label": pa.string()}
    column_types |= dict.fromkeys(
        ("notice_tokens", "naming", "narrower"), pa.list_(pa.int32())
    )
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _scan_texts(texts: pa.StringArray, search: LicenseSearchConfig) -> pa.StructArray:
    words = split_words(translate_bytes(texts, _NORMALIZATION_TABLE))
    vocab = search.vocabulary
    word_ids = (
        pc.index_in(words.vocabulary, pa.array(list(vocab), pa.string()))
        .fill_null(-1)
        .to_numpy()[words.ids]
    )
    phrases = [
        [vocab[word] for word in _normalize_words(phrase)] for phrase in search.phrases
    ]
    return to_struct_array(
        n_words=words.counts,
        places=_find_phrase_positions(
            words, word_ids, phrases, pa.array(search.phrases.values(), pa.string())
        ),
        blocks=_extract_blocks(words, word_ids, search),
    )


def _find_phrase_positions(
    words: TokenizedTexts,
    word_ids: np.ndarray,
    phrases: list[list[int]],
    labels: pa.Array,
) -> pa.ListArray:
    is_start = np.zeros((len(word_ids), len(phrases)), bool)
    for phrase_id, phrase in enumerate(phrases):
        starts = words.window_starts(len(phrase))
        for offset, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == word_id]
        is_start[starts, phrase_id] = True
    starts, phrase_ids = np.nonzero(is_start)
    return to_list_array(
        words.owner[starts],
        len(words.counts),
        to_struct_array(word=words.place[starts], label=labels.take(phrase_ids)),
    )


def _extract_blocks(
    words: TokenizedTexts, word_ids: np.ndarray, search: LicenseSearchConfig
) -> pa.ListArray:
    """Return each text's blocks for every length class, with their distinct tokens. Blocks without tokens are omitted."""
    vocab, starts = search.vocabulary, words.window_starts(2)
    starts = starts[(word_ids[starts] >= 0) & (word_ids[starts + 1] >= 0)]
    bigram_keys = pa.array(
        [vocab[first] * len(vocab) + vocab[second] for first, second in search.tokens],
        pa.int64(),
    )
    tokens = (
        pc.index_in(
            word_ids[starts] * np.int64(len(vocab)) + word_ids[starts + 1], bigram_keys
        )
        .fill_null(-1)
        .to_numpy()
    )
    starts, tokens, entries = (
        starts[tokens >= 0],
        tokens[tokens >= 0],
        [np.empty((4, 0), np.int64)],
    )
    for stride, is_used in search.classes.items():
        doc_idx, position, token = (
            values[is_used[tokens]]
            for values in (words.owner[starts], words.place[starts], tokens)
        )
        last_block = np.maximum((words.counts[doc_idx] - 2) // stride - 1, 0)
        for block in np.clip(position // stride - [[0], [1]], 0, last_block):
            entries.append(
                np.stack(
                    [doc_idx, np.full(len(doc_idx), stride), block * stride, token]
                )
            )
    entries = np.hstack(entries)
    entries = entries[:, np.lexsort(entries[::-1])]
    doc_idx, stride, block_start, token = entries[:, find_run_starts(*entries)]
    offsets = find_run_starts(doc_idx, stride, block_start)
    block_tokens = pa.ListArray.from_arrays(
        np.append(offsets, len(token)).astype(np.int32), token.astype(np.int32)
    )
    blocks = to_struct_array(
        stride=stride[offsets].astype(np.int32),
        block_start=block_start[offsets],
        tokens=block_tokens,
    )
    return to_list_array(doc_idx[offsets], len(words.counts), blocks)
