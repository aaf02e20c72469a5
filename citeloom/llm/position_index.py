"""A bit-sliced position index for finding strings at edit distance one.

For each position and letter, a bitset holds the strings that have that letter at that position. A query
scans its letters once, tracking the strings that match exactly so far and those that match with one
substitution, insertion or deletion. An insertion or deletion shifts the remaining letters of a match
by one position, so those two states read the bitsets of the next and previous position.

One machine word holds 64 strings. All queries advance in lockstep, each on only the words in its own
candidate range, and a word is pruned for a query as soon as none of its candidates can still match.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

WORD_BITS = 64


class PositionIndex:
    """Index over strings given as concatenated, zero-based letter codes (`letters`) and their `lengths`."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        self._letters = letters
        self._lengths = lengths
        self._starts = np.cumsum(lengths) - lengths
        self._shape = letters.max(initial=0) + 1, -(-len(lengths) // WORD_BITS)

    def one_edit_apart(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair each string with every string in its candidate range that is at edit distance exactly one.

        Returns the query indices, the match indices, and whether one string is a prefix of the other.
        """
        query, word = _expand_ranges(starts // WORD_BITS, -(-ends // WORD_BITS))
        candidates = _range_bitmasks(
            word, starts[query], ends[query]
        ) & ~_range_bitmasks(word, query, query + 1)
        all_but_last, exact, replaced, inserted, deleted = self._run(
            query, word, candidates
        )
        matches = []
        for bitsets, length_diff, is_prefix in (
            (replaced & ~exact, 0, False),
            (inserted & ~exact, 1, False),
            (deleted & ~all_but_last, -1, False),
            (exact, 1, True),
            (all_but_last, -1, True),
        ):
            row, bit = _find_set_bits(bitsets)
            query_ids = query[row]
            match_ids = word[row] * WORD_BITS + bit
            has_expected_length = (
                self._lengths[match_ids] == self._lengths[query_ids] + length_diff
            )
            matches.append(
                (
                    query_ids[has_expected_length],
                    match_ids[has_expected_length],
                    np.full(has_expected_length.sum(), is_prefix),
                )
            )
        return tuple(np.concatenate(parts) for parts in zip(*matches))

    def _run(
        self, query: np.ndarray, word: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the exact-match state before each query's last letter, then the four match states after it."""
        states = np.zeros((5, len(query)), np.uint64)
        active = np.arange(len(query))
        slices = self._slices()
        states[1] = candidates
        prev_slice = np.zeros(self._shape, np.uint64)
        current_slice = next(slices)
        for position, next_slice in enumerate(slices):
            active = active[
                (self._lengths[query[active]] > position)
                & states[1:, active].any(axis=0)
            ]
            if not len(active):
                return states
            index = self._letters[self._starts[query[active]] + position], word[active]
            _, exact, replaced, inserted, deleted = states[:, active]
            states[:, active] = (
                exact,
                exact & current_slice[index],
                replaced & current_slice[index] | exact,
                (inserted | exact) & next_slice[index],
                deleted & prev_slice[index] | exact,
            )
            prev_slice = current_slice
            current_slice = next_slice

    def _slices(self) -> Iterator[np.ndarray]:
        """Lazily yield the per-letter bitsets for each position. Only three slices are held at a time."""
        string_ids = np.arange(len(self._lengths))
        for position in count():
            string_ids = string_ids[self._lengths[string_ids] > position]
            bitsets = np.zeros(self._shape, np.uint64)
            word, bit = np.divmod(string_ids, WORD_BITS)
            np.add.at(
                bitsets,
                (self._letters[self._starts[string_ids] + position], word),
                1 << bit.astype(np.uint64),
            )
            yield bitsets


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode half-open ranges into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids]


def _range_bitmasks(
    word: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return, for each machine word, a mask of the bits whose string index is in `[start, end)`."""
    low_bits = np.array([2**n - 1 for n in range(WORD_BITS + 1)], np.uint64)
    before_start, before_end = (
        low_bits[np.clip(bound - word * WORD_BITS, 0, WORD_BITS)]
        for bound in (starts, ends)
    )
    return before_end & ~before_start


def _find_set_bits(bitsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nonzero_rows = np.flatnonzero(bitsets)
    bits = np.unpackbits(
        bitsets[nonzero_rows].astype("<u8").view(np.uint8), bitorder="little"
    )
    row, bit = np.divmod(np.flatnonzero(bits), WORD_BITS)
    return nonzero_rows[row], bit
