"""Check keyword search against brute-force BM25 scoring. All texts are synthetic."""

import math
import random
from collections import Counter

import pytest

from citeloom.operators import search
from citeloom.plans.search import search_papers, write_index
from citeloom.runtime.scratch import materialize
from citeloom.sources.corpus import Corpus
from tests.support import builders as b
from tests.support.sessions import assert_same_rows, create_no_broadcast_session

VOCABULARY = [f"w{n}" for n in range(300)]


def compute_expected_ranking(texts: dict[str, str], query: str) -> list[tuple]:
    term_freqs = {paper_id: Counter(text.split()) for paper_id, text in texts.items()}
    doc_freqs = Counter(word for tf in term_freqs.values() for word in tf)
    mean_length = sum(tf.total() for tf in term_freqs.values()) / len(texts)
    scores = Counter()
    for paper_id, tf in term_freqs.items():
        for word in set(query.split()) & set(tf):
            idf = math.log(
                1 + (len(texts) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
            )
            scores[paper_id] += (
                idf
                * 2.2
                * tf[word]
                / (tf[word] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
            )
    return sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))


def test_pruning_preserves_top_hits_and_common_terms_add_no_candidates(spark):
    rng = random.Random(5)
    session = create_no_broadcast_session(spark, adaptive=True)
    session.conf.unset("spark.citeloom.rowsPerSlice")

    def generate_text(n_words: int) -> str:
        return " ".join(
            rng.choices(
                VOCABULARY, [1 / (n + 1) for n in range(len(VOCABULARY))], k=n_words
            )
        )

    texts = {
        str(n): "w0 w1 w250" if n % 3 == 0 else generate_text(rng.randrange(60))
        for n in range(900)
    }
    postings = materialize(
        search.build_weighted_postings(
            b.create_df(session, "id string, text string", texts.items())
        )
    )
    index = search.InvertedIndex(
        postings, materialize(search.champions(postings, per_word=8))
    )
    queries = {str(n): generate_text(rng.randrange(9)) for n in range(60)} | {
        "3": texts["3"],
        "6": texts["6"],
        "x": "unknown",
    }
    hits = search.best_hits(
        index,
        b.create_df(session, "query_id string, text string", queries.items()),
        4,
        skip_own_id=True,
    )
    expected = {
        query_id: [
            hit for hit in compute_expected_ranking(texts, query) if hit[0] != query_id
        ]
        for query_id, query in queries.items()
    }
    assert_same_rows(
        hits,
        [
            (query_id, rank, *hit)
            for query_id in queries
            for rank, hit in enumerate(expected[query_id][:4], 1)
        ],
    )

    terms = search._build_query_terms(
        index,
        b.create_df(
            session, "search int, word string", [(1, "w0"), (1, "w1"), (1, "w90")]
        ),
        4,
    )
    assert_same_rows(terms.filter("NOT is_weak").select("word"), [("w90",)])


def test_each_tile_emits_only_its_top_hits(spark, monkeypatch):
    rng = random.Random(8)
    session = create_no_broadcast_session(spark, adaptive=True)
    session.conf.unset("spark.citeloom.rowsPerSlice")
    # No word is rare, and a third of the papers are duplicates.
    texts = {
        str(n): (
            " ".join(rng.choices(VOCABULARY[:20], k=rng.randint(1, 30)))
            if n % 3
            else "w0 w1"
        )
        for n in range(900)
    }
    queries = {f"q{n}": " ".join(rng.sample(VOCABULARY[:20], 5)) for n in range(20)} | {
        "copy": "w0 w1"
    }
    postings = materialize(
        search.build_weighted_postings(
            b.create_df(session, "id string, text string", texts.items())
        )
    )
    index = search.InvertedIndex(
        postings, materialize(search.champions(postings, per_word=8))
    )
    original_scored, scored_dfs = search._scored, []
    monkeypatch.setattr(
        search,
        "_scored",
        lambda *args: scored_dfs.append(original_scored(*args)) or scored_dfs[-1],
    )
    monkeypatch.setattr(
        search, "POSTINGS_PER_SHARD", postings.count() // 4 + 1, raising=False
    )
    monkeypatch.setattr(search, "TERMS_PER_BLOCK", 8, raising=False)
    hits = search.best_hits(
        index, b.create_df(session, "query_id string, text string", queries.items()), 3
    )
    expected = {
        query_id: compute_expected_ranking(texts, query)[:3]
        for query_id, query in queries.items()
    }
    assert_same_rows(
        hits,
        [
            (query_id, rank, *hit)
            for query_id in queries
            for rank, hit in enumerate(expected[query_id], 1)
        ],
    )
    assert scored_dfs[0].count() <= len(queries) * 4 * (3 + 1)


def test_single_query_reads_only_the_index(spark, tmp_path):
    papers = [
        {"id": "1", "title": "Black holes", "abstract": "black"},
        {"id": "2", "abstract": "Holes"},
        {"id": "3"},
    ]
    corpus = str(tmp_path / "corpus")
    index = str(tmp_path / "index")
    Corpus(spark, corpus).create(
        {"inspire_papers": b.create_df(spark, "inspire_papers", papers)}
    )
    with pytest.raises(FileNotFoundError):
        search_papers(spark, index, "black")
    write_index(spark, corpus, index)
    (tmp_path / "corpus").rename(tmp_path / "elsewhere")
    expected = compute_expected_ranking(
        {"1": "black holes black", "2": "holes", "3": ""}, "black holes"
    )
    assert_same_rows(
        search_papers(spark, index, "BLACK-holes, black").select("id", "score"),
        expected,
    )
