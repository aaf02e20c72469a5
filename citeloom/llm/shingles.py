"""Task-local operations on word shingle sets: MinHash tokens and exact intersection counts for small groups.

A set is stored as the sorted 64-bit hashes of its shingles. Hash collisions have a probability of about
1 in 2^64 per pair of distinct shingles and are ignored.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citeloom.llm.arrays import (
    to_raw_bytes,
    find_run_starts,
    split_words,
    to_struct_array,
)

N_TOKENS = 128
TOKEN_BYTES = 4

PROFILE_SCHEMA = (
    "struct<n_shingles: bigint, digest: binary, tokens: binary, sketch: binary>"
)

# Limits on the size of intermediate matrices.
_SHINGLES_PER_BATCH = 1024
_CELLS_PER_BATCH = 1 << 22

# Shingles in at most this many sets are counted pair by pair, and more frequent ones by matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 24

# Odd multiplier derived from the golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(
    texts: pa.StringArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield each text's shingle set, ASCII-lowercased. Too few words give one shingle, and no words an empty set."""
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.ids]
    n_remaining = words.counts[words.owner] - words.place
    hashes = np.zeros(len(word_hashes), np.uint64)
    for offset in range(min(shingle_words, len(hashes))):
        limit = len(hashes) - offset
        mixed = (hashes[:limit] ^ word_hashes[offset:]) * _HASH_MULTIPLIER
        np.copyto(
            hashes[:limit], mixed ^ (mixed >> 32), where=n_remaining[:limit] > offset
        )
    shingle_starts = np.flatnonzero((n_remaining >= shingle_words) | (words.place == 0))
    hashes = hashes[shingle_starts]
    for start, end in pairwise(
        np.searchsorted(words.owner[shingle_starts], np.arange(len(texts) + 1)).tolist()
    ):
        text_hashes = np.sort(hashes[start:end])
        yield text_hashes[find_run_starts(text_hashes)]


def packed_sets(texts: pa.StringArray, shingle_words: int) -> pa.BinaryArray:
    return pa.array(
        [shingles.tobytes() for shingles in iter_shingle_sets(texts, shingle_words)],
        pa.binary(),
    )


def profiles(texts: pa.StringArray, shingle_words: int, seed: int) -> pa.StructArray:
    """Return each shingle set's size, content digest, MinHash tokens (one per random permutation) and sketch.

    The sketch holds one byte of each token. For an empty set, both the tokens and the sketch are empty.
    """
    rng = np.random.default_rng(seed)
    permutations = rng.integers(2**32, size=(N_TOKENS, 1), dtype=np.uint32) | 1
    token_multipliers = rng.integers(2**64, size=N_TOKENS, dtype=np.uint64) | 1
    sizes, digests, tokens = [], [], []
    for shingles in iter_shingle_sets(texts, shingle_words):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        tokens.append(
            (_compute_minhashes(shingles, permutations) * token_multipliers >> 32)
            .astype(np.uint32)
            .tobytes()
            if len(shingles)
            else b""
        )
    sketches = pa.array([signature[::TOKEN_BYTES] for signature in tokens])
    return to_struct_array(
        n_shingles=pa.array(sizes),
        digest=pa.array(digests),
        tokens=pa.array(tokens),
        sketch=sketches,
    )


def count_intersections(sets: pa.BinaryArray) -> np.ndarray:
    """Return a matrix of pairwise intersection sizes of the packed sets. Only entries above the diagonal are valid."""
    data, offsets = to_raw_bytes(sets)
    shingles = data.copy().view(np.uint64)
    n_sets = len(sets)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(n_sets, dtype=np.int32), np.diff(offsets) // 8)[order]
    doc_freq = np.diff(find_run_starts(shingles[order]), append=len(order))
    intersections = np.full(
        (n_sets, n_sets), np.count_nonzero(doc_freq == n_sets), np.int32
    )

    is_rare = doc_freq <= min(_RARE_SHINGLE_THRESHOLD, n_sets - 1)
    positions = np.flatnonzero(is_rare.repeat(doc_freq))
    run_ends = np.cumsum(doc_freq).repeat(doc_freq)
    for gap in range(1, doc_freq[is_rare].max(initial=0)):
        positions = positions[positions + gap < run_ends[positions]]
        np.add.at(
            intersections.ravel(),
            set_ids[positions] * n_sets + set_ids[positions + gap],
            np.int32(1),
        )

    is_common = ~is_rare & (doc_freq < n_sets)
    n_columns = np.count_nonzero(is_common)
    batch_width = _CELLS_PER_BATCH // n_sets
    set_ids = set_ids[is_common.repeat(doc_freq)]
    column_ids = np.arange(n_columns).repeat(doc_freq[is_common])
    for start in range(0, n_columns, batch_width):
        incidence = np.zeros((n_sets, min(batch_width, n_columns - start)), np.float32)
        batch = slice(*np.searchsorted(column_ids, [start, start + batch_width]))
        incidence[set_ids[batch], column_ids[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _compute_minhashes(shingles: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each permutation, an odd multiplier applied to the shingle's low 32 bits."""
    batches = (
        shingles[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
    )
    batch_minima = [
        batch[(permutations * batch.astype(np.uint32)).argmin(axis=1)]
        for batch in batches
    ]
    if len(batch_minima) == 1:
        return batch_minima[0]
    batch_minima = np.column_stack(batch_minima)
    return batch_minima[
        np.arange(len(permutations)),
        (permutations * batch_minima.astype(np.uint32)).argmin(axis=1),
    ]
