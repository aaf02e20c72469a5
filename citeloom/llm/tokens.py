"""Batch-encode texts to token ids, with a cache so that each distinct word is tokenized only once."""

import json
import os
import string
from collections.abc import Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from citeloom.llm.arrays import from_raw_bytes, to_raw_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_KNOWN_WORDS = 1_000_000
WORDS_PER_CALL = 500

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class Encoder:
    """Encodes texts to the tokenizer's ids as little-endian 32-bit values, without adding special tokens.

    A byte-level BPE tokenizer always splits at the space before a word and at the punctuation after
    it, so texts are split at those boundaries and the ids of each piece are cached. Other tokenizers
    fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._word_by_word = _splits_at_spaces(settings)
        added_tokens = {
            token["id"]: token["content"].encode() for token in settings["added_tokens"]
        }
        self._starts_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens.values())],
        )
        self._ends_word = _build_word_boundary_table(added_tokens.values())
        # A byte-level vocabulary represents each byte as one character, so token length equals byte length.
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        self._forget()

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        if not self._word_by_word:
            return [self._ids(text).tobytes() for text in texts.to_pylist()]
        data, text_offsets = to_raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._ends_word.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~is_boundary[:-2])
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = to_raw_bytes(
            self._look_up(from_raw_bytes(data, boundaries, pa.string()))
        )
        return from_raw_bytes(
            ids, id_offsets[np.searchsorted(boundaries, text_offsets)], pa.binary()
        ).to_pylist()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _look_up(self, words: pa.StringArray) -> pa.BinaryArray:
        if len(self._known) > MAX_KNOWN_WORDS:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        self._known = dict_encoded.dictionary
        batch_starts = range(n_cached, len(self._known), WORDS_PER_CALL)
        new_ids = [
            self._ids_by_word(self._known[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _ids_by_word(self, words: pa.StringArray) -> pa.BinaryArray:
        """Return each word's token ids. For speed, words that always start a new token are concatenated before encoding."""
        data, offsets = to_raw_bytes(words)
        first_bytes = data[offsets[1:-1]]
        second_bytes = data.take(offsets[1:-1] + 1, mode="clip")
        can_concat = (
            (first_bytes == ord(" "))
            & self._starts_word[second_bytes]
            & (np.diff(offsets[1:]) > 1)
        )
        ids = self._ids(
            from_raw_bytes(
                data, offsets[~np.pad(can_concat, 1)], pa.string()
            ).to_pylist()
        )
        token_offsets = np.searchsorted(
            np.append(0, np.cumsum(self._token_bytes[ids])), offsets
        )
        return from_raw_bytes(ids, token_offsets * TOKEN_ID_DTYPE.itemsize, pa.binary())

    def _ids(self, text: str | list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _build_word_boundary_table(added_tokens: Iterable[bytes]) -> np.ndarray:
    """Build a lookup table of the byte pairs that a byte-level tokenizer always splits between."""
    is_boundary = np.zeros((256, 256), bool)
    alphanumerics = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    is_boundary[np.ix_(alphanumerics, punctuation)] = is_boundary[
        np.ix_(alphanumerics + punctuation, list(b" \t\r\n"))
    ] = True
    for pair in chain.from_iterable(map(pairwise, added_tokens)):
        is_boundary[pair] = False
    return is_boundary


def _splits_at_spaces(settings: dict) -> bool:
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        settings["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in settings["added_tokens"]
        )
    )
