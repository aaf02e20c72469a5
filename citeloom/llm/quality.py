"""Quality filtering on text statistics, using two fixed rules and boosted trees trained on labelled documents."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.arrays import (
    map_text_slices,
    to_raw_bytes,
    split_words,
    to_struct_array,
)
from citeloom.llm.documents import WrappedDocuments
from citeloom.llm.trees import BoostingParams, Forest, fit_forest
from citeloom.runtime.skew import ensure_parallelism

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_stops": ".?",
}
_WORD_STATISTICS = (
    "n_words",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
)
STATISTICS = (
    *_WORD_STATISTICS,
    "n_lines",
    "n_dup_lines",
    "word_chars",
    *_CHARACTER_CLASSES,
)

# Model features as (numerator, optional denominator, monotonic constraint on the score).
# Constraints: 1 = increasing, -1 = decreasing, 0 = unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_top_word", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
)

_STATISTICS_FIELDS = ", ".join(f"{name}: bigint" for name in STATISTICS)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a `quality` classifier (1: good, 0: bad) on at most `max_examples` labelled documents, sampled by id hash.

    Training uses only documents that pass the fixed rules, since the score decides only for those.
    Null labels and labels with no matching document are ignored. If an id has several labels, the
    lowest is used. With no labels, the model scores every document 0.5.
    """
    sampled_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(CAST(quality AS int)) > 0 AS good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    statistics_col = map_text_slices(
        lambda texts: to_struct_array(**_compute_statistics(texts)),
        f"struct<{_STATISTICS_FIELDS}>",
    )
    examples = (
        ensure_parallelism(docs.select("doc_id", "text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "good", statistics_col.alias("statistics"))
        .distinct()
        .orderBy(F.xxhash64("doc_id", "statistics"), "doc_id")
        .limit(max_examples)
        .select("good", "statistics.*")
        .toArrow()
    )
    statistics = {name: examples[name].to_numpy() for name in STATISTICS}
    passes_rules = ~_fails_base_rules(statistics)
    constraints = np.array([constraint for *_, constraint in FEATURES])
    return fit_forest(
        _build_features(statistics)[passes_rules],
        examples["good"].to_numpy()[passes_rules],
        constraints,
        settings,
    )


def assess_quality(docs: DataFrame, model: Forest, min_score: float = 0.5) -> DataFrame:
    """Add the `STATISTICS` columns, the model's `score`, `base_failed` and `kept` in one pass over the texts.

    Words are delimited by ASCII whitespace, and `word_chars` counts their code points. Blank lines are
    ignored; `n_dup_lines` counts lines equal to an earlier one. `n_repeat_words` counts words covered by
    a word 5-gram that occurs more than once in the text.

    `base_failed` flags texts with fewer than ten words (including null and empty texts) or more than 20%
    repeated words. Any other row is `kept` if it scores at least `min_score`. Each row is scored on its
    full text alone, regardless of length or id. Duplicate rows are preserved and empty input yields
    empty output. Other columns are passed through unless an output column has the same name.
    """
    wrapped = WrappedDocuments(ensure_parallelism(docs))
    assessment_col = map_text_slices(
        partial(_score_texts, model=model),
        f"struct<{_STATISTICS_FIELDS}, score: double>",
    )
    metrics = {name: F.col("assessed")[name] for name in (*STATISTICS, "score")}
    base_failed = _fails_base_rules(metrics)
    is_kept = ~base_failed & (metrics["score"] >= min_score)
    return wrapped.restore(
        wrapped.rows.withColumn("assessed", assessment_col),
        **metrics,
        base_failed=base_failed,
        kept=is_kept,
    )


def _fails_base_rules[Values: (Column, np.ndarray)](
    statistics: dict[str, Values],
) -> Values:
    n_words = statistics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _score_texts(texts: pa.StringArray, model: Forest) -> pa.StructArray:
    statistics = _compute_statistics(texts)
    return to_struct_array(
        **statistics, score=model.probability(_build_features(statistics))
    )


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator] / np.maximum(statistics.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    return _count_words(texts) | _count_lines(texts) | _count_characters(texts)


def _count_words(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words, n_texts = split_words(texts), len(texts)
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_keys = (
        words.window_ranks(REPEAT_WINDOW)[starts] * n_texts + words.owner[starts]
    )
    _, ngram_ids, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[ngram_counts[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True

    term_keys, term_counts = np.unique(
        words.ids.astype(np.int64) * n_texts + words.owner, return_counts=True
    )
    n_top_word = np.zeros(n_texts, np.int64)
    np.maximum.at(n_top_word, term_keys % n_texts, term_counts)
    is_short = (pc.utf8_length(words.vocabulary).to_numpy() <= 3)[words.ids]
    return {
        "n_words": words.counts,
        "n_repeat_words": np.bincount(words.owner[is_repeated], minlength=n_texts),
        "n_distinct_words": np.bincount(term_keys % n_texts, minlength=n_texts),
        "n_top_word": n_top_word,
        "n_short_words": np.bincount(words.owner[is_short], minlength=n_texts),
    }


def _count_lines(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    n_texts = len(texts)
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    text_indices = pc.list_parent_indices(lines).filter(is_nonblank).to_numpy()
    line_ids = (
        lines.flatten()
        .filter(is_nonblank)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    n_lines = np.bincount(text_indices, minlength=n_texts)
    n_distinct = np.bincount(
        np.unique(line_ids * n_texts + text_indices) % n_texts, minlength=n_texts
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_characters(texts: pa.StringArray) -> dict[str, np.ndarray]:
    data, offsets = to_raw_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
    # Exclude UTF-8 continuation bytes (0x80 to 0xBF) so each code point is counted once.
    word_bytes = np.setdiff1d(
        np.arange(256), [*string.whitespace.encode(), *range(0x80, 0xC0)]
    )
    classes = {"word_chars": word_bytes} | {
        name: list(chars.encode()) for name, chars in _CHARACTER_CLASSES.items()
    }
    return {
        name: byte_counts[:, byte_values].sum(axis=1)
        for name, byte_values in classes.items()
    }
