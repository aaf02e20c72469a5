"""Brute-force reference implementations of the operators, over (id, text) rows."""

from collections import Counter

import xxhash

from tests.llm.corpus import split_words


def compute_base_statistics(text: str | None) -> tuple:
    """Return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def deduplicate_lines(rows: list[tuple]) -> dict[int, list[str]]:
    seen, lines_by_doc = set(), {}
    for doc_id, text in sorted(set(rows)):
        lines, duplicate_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - 2):
            window = "\n".join(lines[start : start + 3])
            if window in seen and split_words(window):
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(window)
        lines_by_doc[doc_id] = [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]
    return lines_by_doc


def deduplicate_word_spans(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's id, original word count and the words left after deduplication."""

    def get_ngrams(text: str | None) -> list[str]:
        words = split_words(text)
        return [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(text) if doc_id is not None else ():
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        duplicate_indices, words = {
            start + offset for start in duplicate_starts for offset in range(width)
        }, split_words(text)
        results.append(
            (
                doc_id,
                len(words),
                [word for i, word in enumerate(words) if i not in duplicate_indices],
            )
        )
    return results


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def group_near_duplicates(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    """Map each id to the smallest id in its cluster, linking fingerprints within Hamming distance `radius`."""
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def compute_source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name, target in targets.items()
            if target > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
