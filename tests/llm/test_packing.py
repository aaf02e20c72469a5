import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citeloom.llm import queries, tokens
from citeloom.llm.packing import (
    PackingConfig,
    _OpenWindows,
    _Piece,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_ids,
    generate_text,
    sample_rows,
)
from tests.support.sessions import assert_same_rows


@pytest.fixture(scope="module")
def definition() -> str:
    return tokens.read_tokenizer()


def expected_token_ids(
    definition: str, texts: list[str | None], *end_ids: int
) -> list[bytes]:
    encoded = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, *end_ids], "<u4").tobytes() for encoding in encoded
    ]


def group_contiguous_pieces(
    pieces: list, group_col: str, position_col: str
) -> dict[int, list]:
    """Group pieces by document or sequence in position order, asserting that they are contiguous from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        group = groups[piece[group_col]]
        assert (
            piece[position_col]
            == (group[-1][position_col] + group[-1].length if group else 0)
            and piece.length > 0
        )
        group.append(piece)
    return groups


def get_sequence_lengths(pieces: list) -> list[int]:
    return [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 2000)
    rng = random.Random(5)
    definition = tokens.read_tokenizer(name)
    parts = [
        *"    \n\n\t\r\x1c\x85  　'.<1é𝔘語я\x00",
        *"|>\v\f",
        "'s",
        "'ll",
        "the",
        "Word",
        "<|endoftext|>",
    ]
    encoder = tokens.Encoder(definition)
    for _ in range(6):
        texts = [
            "",
            *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(600)),
        ]
        assert encoder.encode(pa.array(["skipped", *texts])[1:]) == expected_token_ids(
            definition, texts
        )
    assert encoder.encode(pa.array(["", ""])) == [b"", b""]


def test_query_packs_every_token_once_with_little_padding(spark, data_root, definition):
    doc_ids, texts = zip(*sample_rows(data_root, "documents", "doc_id", "text"))
    ids_by_doc = dict(zip(doc_ids, expected_token_ids(definition, texts, 0)))
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        assert 4 * piece.doc_tokens == len(ids_by_doc[piece.doc_id])
    end_offsets = {
        doc_id: last.start + last.length
        for doc_id, (*_, last) in group_contiguous_pieces(
            pieces, "doc_id", "start"
        ).items()
    }
    assert end_offsets == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.995 * 1024


@pytest.mark.parametrize("max_padding", [2, 64])
def test_edge_case_rows_round_trip_with_few_open_windows(
    spark, definition, max_padding
):
    rng = random.Random(6)
    rows = with_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(rng, rng.randrange(40)) for _ in range(300)),
            generate_text(rng, 20_000),
        ]
    )
    rows += [*rows[:20], (None, "no id")]
    config = PackingConfig(length=64, end_id=7, open_windows=4, max_padding=max_padding)
    packed_df = pack_documents(
        create_documents_df(spark, rows, clashing=True), definition, config
    )
    pieces = packed_df.collect()

    rebuilt = [
        (group[0].doc_id, b"".join(p.ids for p in group))
        for group in group_contiguous_pieces(pieces, "row_id", "start").values()
    ]
    doc_ids, texts = zip(*rows)
    assert_same_rows(
        rebuilt, list(zip(doc_ids, expected_token_ids(definition, texts, 7)))
    )
    lengths = sorted(get_sequence_lengths(pieces))
    assert lengths[1] >= 64 - max_padding and lengths[-1] == 64
    assert max_padding < 64 or all(piece.start % 64 == 0 for piece in pieces)

    expected = []
    for sequence_id, group in group_contiguous_pieces(
        pieces, "sequence_id", "offset"
    ).items():
        ids = b"".join(piece.ids for piece in group)
        n_tokens = sum(piece.length for piece in group)
        padding = b"\x09\0\0\0" * (0 if n_tokens.bit_count() == 1 else 64 - n_tokens)
        expected.append(
            (sequence_id, n_tokens, [piece.offset for piece in group], ids + padding)
        )
    assert_same_rows(build_padded_sequences(packed_df, 64, pad_id=9), expected)


def test_power_of_two_length_is_not_padded_and_empty_input_returns_empty_result(
    spark, definition
):
    end_tokens_df = pack_documents(
        create_documents_df(spark, [(1, None), (2, "")]), definition
    )
    assert [row.ids for row in build_padded_sequences(end_tokens_df).collect()] == [
        bytes(8)
    ]
    assert pack_documents(create_documents_df(spark, []), definition).isEmpty()


def test_packs_by_best_fit_and_evicts_fullest_window_when_none_fits():
    def reference_best_fit(
        lengths: list[int], capacity: int, max_open: int
    ) -> list[int]:
        fills, emitted = [], []
        for length in lengths:
            candidates = [fill for fill in fills if fill + length <= capacity]
            if not candidates and len(fills) == max_open:
                emitted.append(max(fills))
                fills.remove(max(fills))
            best = max(candidates, default=0)
            if best:
                fills.remove(best)
            (emitted if best + length == capacity else fills).append(best + length)
        return emitted

    lengths = np.random.default_rng(8).integers(1, 65, 2000).tolist()
    packer = _OpenWindows(PackingConfig(length=64, open_windows=5, max_padding=64))
    emitted = packer.place(
        _Piece(row_id, row_id, length, 0, bytes(4 * length))
        for row_id, length in enumerate(lengths)
    )
    assert [64 - window.room for window in emitted] == reference_best_fit(
        lengths, 64, 5
    )
