"""Arrow and NumPy helpers for vectorized text processing within a task, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A slice's intermediate arrays use roughly 20 times as much memory as its text.
SLICE_BYTES = 2 << 20


def iter_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of about `slice_bytes` without splitting a text. Nulls become empty strings."""
    texts = texts.cast(pa.string()).fill_null("")
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    for start, end in pairwise([*find_run_starts(slice_ids), len(texts)]):
        yield texts[start:end]


def map_text_slices(
    func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `func` to slices of a text column in an Arrow UDF. `func` must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    return apply_to_slices(text)


def iter_group_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group is split, yielding each batch with its group start offsets.

    The input must be sorted by `key`, and group sizes must be bounded.
    """
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(batch[key].dictionary_encode().indices.to_numpy())
        if len(starts) > 1:
            yield batch[: starts[-1]], starts[:-1]
        pending = batch[starts[-1] :]
    if pending is not None:
        yield pending, np.zeros(1, np.int64)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive positions with equal values in all keys."""
    is_start = np.arange(len(keys[0])) == 0
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def to_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_raw_bytes(
    values: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit each value."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of `to_raw_bytes`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets.astype(np.int32), data))],
    )


def translate_bytes(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Map every byte of the texts through a translation table."""
    data, offsets = to_raw_bytes(texts)
    return from_raw_bytes(
        np.frombuffer(data.tobytes().translate(table), np.uint8), offsets, pa.string()
    )


class TokenizedTexts(NamedTuple):
    """The flattened words of several texts.

    For each word, `ids` is its index in `vocabulary`, `owner` the index of its text and `place` its
    position within that text. `counts` is the number of words per text.
    """

    vocabulary: pa.StringArray
    ids: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    counts: np.ndarray

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all `width`-word windows that fit within a single text."""
        return np.flatnonzero(self.place + width <= self.counts[self.owner])

    def window_ranks(self, width: int) -> np.ndarray:
        """Rank each `width`-word window, so that two ranks are equal exactly when the windows are.

        Uses prefix doubling (sorting pairs of ranks) instead of hashing, so there are no collisions.
        """
        ranks = self.ids.astype(np.int64)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            ranks = np.unique(
                ranks[:-step] * len(self.ids) + ranks[step:], return_inverse=True
            )[1]
            current_width += step
        return ranks

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.StringArray:
        """Join the words of each range with single spaces."""
        offsets = np.append(0, np.cumsum(lengths))
        positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.vocabulary.take(self.ids[positions])
            ),
            " ",
        )


def split_words(texts: pa.StringArray) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_non_empty).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    positions = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, positions, counts
    )
