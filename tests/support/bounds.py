"""Invariant and accuracy checks for approximate and ML queries. Each check is named after its query."""

import hashlib
import math
import re
from collections import Counter

import numpy as np

from tests.support.by_hand import ReferenceResults, first, group_by_key


def _index_by_unique_id(rows, ids) -> dict:
    assert sorted(row[0] for row in rows) == sorted(ids)
    return {row[0]: row for row in rows}


def _assign_split(paper_id: str, label) -> str:
    return (
        "unlabelled"
        if label is None
        else "test" if paper_id[-1:] in ("0", "1") else "train"
    )


def _entropy(values) -> float:
    return -sum(
        n / len(values) * math.log(n / len(values)) for n in Counter(values).values()
    )


def citation_pagerank(rows, reference: ReferenceResults):
    scores = _index_by_unique_id(rows, reference.years)
    index_by_paper = {paper: i for i, paper in enumerate(reference.years)}
    n = len(index_by_paper)
    adjacency = np.zeros((n, n))
    for citing, cited in reference.citations:
        adjacency[index_by_paper[cited], index_by_paper[citing]] = 1
    adjacency[:, ~adjacency.any(axis=0)] = 1
    exact = np.linalg.solve(
        np.eye(n) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(n, 0.15)
    )
    np.testing.assert_allclose(
        [scores[paper].score for paper in index_by_paper], exact, rtol=2e-7
    )


def approx_authors_per_year(rows, reference: ReferenceResults):
    authors_by_year = group_by_key(
        (reference.years[paper], author)
        for author, paper in reference.authorships
        if reference.years[paper] is not None
    )
    cumulative_authors = set()
    for year, row in sorted(_index_by_unique_id(rows, authors_by_year).items()):
        cumulative_authors.update(authors_by_year[year])
        for estimate, exact in (
            (row.n_authors, len(set(authors_by_year[year]))),
            (row.n_authors_so_far, len(cumulative_authors)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def approx_citation_quantiles(rows, reference: ReferenceResults):
    citation_counts = Counter(target for _, target in reference.citations)
    counts_by_year = group_by_key(
        (year, citation_counts[paper])
        for paper, year in reference.years.items()
        if year is not None
    )
    for year, row in _index_by_unique_id(rows, counts_by_year).items():
        counts = np.array(counts_by_year[year])
        assert row.n_papers == len(counts) and row.p50 <= row.p90 <= row.p99
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in counts
            assert (counts <= value).mean() >= quantile - 0.005 and (
                counts < value
            ).mean() <= quantile + 0.005


def approx_most_referenced(rows, reference: ReferenceResults):
    exact = Counter(
        target
        for _, target in reference.table("inspire_references")
        if target is not None
    )
    estimates, n = dict(rows), exact.total()
    assert len(estimates) == len(rows)
    assert all(
        target in estimates for target, count in exact.items() if count > 0.001 * n
    )
    assert all(
        exact[target] >= 0.0005 * n >= abs(count - exact[target])
        for target, count in estimates.items()
    )


def approx_citation_reach(rows, reference: ReferenceResults):
    citers_by_paper = group_by_key(edge[::-1] for edge in reference.citations)
    errors = []
    for paper, row in _index_by_unique_id(rows, reference.years).items():
        reachable = {paper}
        for _ in range(3):
            reachable |= {
                citer for node in reachable for citer in citers_by_paper[node]
            }
        if exact := len(reachable) - 1:
            errors.append(
                0 if abs(row.reach - exact) <= 2 else abs(row.reach - exact) / exact
            )
        else:
            assert row.reach == 0
    assert max(errors, default=0) <= 0.3 and sum(
        error > 0.1 for error in errors
    ) <= 0.05 * len(errors)


def citation_communities(rows, reference: ReferenceResults):
    community_by_paper = {
        paper: row.community
        for paper, row in _index_by_unique_id(rows, reference.years).items()
    }
    members = group_by_key(
        (community, paper) for paper, community in community_by_paper.items()
    )
    assert all(
        (row.community, row.n_papers)
        == (min(members[row.community]), len(members[row.community]))
        for row in rows
    )
    if (n := len(reference.citations)) > 5000:
        intra_fraction = (
            sum(
                community_by_paper[citing] == community_by_paper[cited]
                for citing, cited in reference.citations
            )
            / n
        )
        expected_fraction = sum(
            (degree / 2 / n) ** 2
            for degree in Counter(
                community_by_paper[node]
                for edge in reference.citations
                for node in edge
            ).values()
        )
        assert intra_fraction > 0.5 and intra_fraction - expected_fraction > 0.4


def disambiguate_authors(rows, reference: ReferenceResults):
    mentions = set()
    for source in ("arxiv", "inspire"):
        paper_ids = {row[0] for row in reference.table(f"{source}_papers")}
        mentions |= {
            (source, row[-1], row[1], row[0])
            for row in reference.table(f"{source}_authors")
            if row[-1] in paper_ids
        }
    assert Counter(tuple(row[:4]) for row in rows) == Counter(mentions)
    assert all(
        (row.person_id is None) == (not re.search(r"\w", row.last_name or ""))
        for row in rows
    )
    capitalized_rows = [
        row
        for row in rows
        if re.match("[A-Z].*,[A-Z]", f"{row.last_name or ''},{row.first_name or ''}")
    ]
    initials_by_person = group_by_key(
        (row.person_id, row.last_name[0] + row.first_name[0])
        for row in capitalized_rows
    )
    assert all(len(set(initials)) == 1 for initials in initials_by_person.values())


def predict_subject(rows, reference: ReferenceResults):
    labels = reference.subject_labels()
    for paper, row in _index_by_unique_id(rows, labels).items():
        assert (row.split, row.label) == (
            _assign_split(paper, labels[paper]),
            labels[paper],
        ) and 0 <= row.score <= 1
    test_scores = group_by_key(
        (row.label, row.score) for row in rows if row.split == "test"
    )
    if len(test_scores) == 2 and sum(map(len, test_scores.values())) >= 50:
        assert (
            np.mean(
                (np.sign(np.subtract.outer(test_scores[True], test_scores[False])) + 1)
                / 2
            )
            >= 0.75
        )


def predict_category(rows, reference: ReferenceResults):
    labels = {row[0]: row[2] or None for row in reference.table("inspire_papers")}
    train_label_counts = Counter(row.label for row in rows if row.split == "train")
    for paper, row in _index_by_unique_id(rows, labels).items():
        assert (row.split, row.label) == (
            _assign_split(paper, labels[paper]),
            labels[paper],
        )
        assert row.predicted in (train_label_counts or [None])
    test_rows = [row for row in rows if row.split == "test"]
    if len(test_rows) >= 80:
        majority_label = train_label_counts.most_common(1)[0][0]
        assert (
            np.mean(
                [
                    (row.predicted == row.label) - (majority_label == row.label)
                    for row in test_rows
                ]
            )
            >= 0.1
        )


def abstract_topics(rows, reference: ReferenceResults):
    papers = {row[0]: row for row in reference.table("arxiv_papers")}
    words_by_paper = {
        paper: re.findall("[A-Za-z0-9]+", f"{row[2] or ''} {row[4] or ''}")
        for paper, row in papers.items()
    }
    vocabulary = {word.lower() for words in words_by_paper.values() for word in words}
    top_words_by_topic = {}
    pairs = []
    for paper, row in _index_by_unique_id(rows, papers).items():
        assert (
            (row.topic is None)
            == (row.top_words is None)
            == (not words_by_paper[paper])
        )
        if words_by_paper[paper]:
            assert (
                0 <= row.topic < 20
                and top_words_by_topic.setdefault(row.topic, row.top_words)
                == row.top_words
            )
            assert 1 <= len(row.top_words) == len(set(row.top_words) & vocabulary) <= 10
            if category := first((papers[paper][5] or "").split()):
                pairs.append((row.topic, category))
    if len(pairs) >= 900:
        topics, categories = zip(*pairs)
        assert _entropy(topics) + _entropy(categories) - _entropy(
            pairs
        ) >= 0.3 * _entropy(categories)


def forecast_citations(rows, reference: ReferenceResults):
    citing_years = group_by_key(
        (cited, reference.years[citing])
        for citing, cited in reference.citations
        if reference.years[citing] is not None
    )
    eligible_papers = [
        paper
        for paper, year in reference.years.items()
        if year is not None and year <= 2009
    ]
    for paper, row in _index_by_unique_id(rows, eligible_papers).items():
        assert row.n_past == sum(year <= 2009 for year in citing_years[paper])
        assert row.n_future == sum(2010 <= year <= 2012 for year in citing_years[paper])
        assert 0 <= row.predicted < math.inf
    if len(rows) >= 500:
        actual, predicted = np.log1p([(row.n_future, row.predicted) for row in rows]).T
        assert np.mean((actual - predicted) ** 2) <= 0.9 * actual.var()


def recommend_references(rows, reference: ReferenceResults):
    held_out = {
        paper: min(
            targets,
            key=lambda target: hashlib.sha256(f"{paper}:{target}".encode()).hexdigest(),
        )
        for paper, targets in group_by_key(reference.citations).items()
        if len(targets) >= 5
    }
    train_citations = reference.citations - set(held_out.items())
    targets_by_paper = group_by_key(train_citations)
    citation_counts = Counter(target for _, target in train_citations)
    popularity_ranking = sorted(
        reference.years, key=lambda paper: (-citation_counts[paper], paper)
    )
    recommendations = group_by_key((row.id, row) for row in sorted(rows))
    hits_over_baseline = 0
    assert set(recommendations) <= set(held_out)
    for paper, target in held_out.items():
        excluded_ids, recommended_ids = {paper, *targets_by_paper[paper]}, [
            row.ref_id for row in recommendations[paper]
        ]
        baseline = [
            candidate
            for candidate in popularity_ranking[: len(excluded_ids) + 10]
            if candidate not in excluded_ids
        ][:10]
        assert [row.place for row in recommendations[paper]] == list(
            range(1, len(baseline) + 1)
        )
        assert len(set(recommended_ids) - excluded_ids) == len(recommended_ids) and all(
            ref_id in reference.years for ref_id in recommended_ids
        )
        assert all(
            math.inf > a.score >= b.score
            for a, b in zip(recommendations[paper], recommendations[paper][1:])
        )
        hits_over_baseline += (target in recommended_ids) - (target in baseline)
    assert len(held_out) < 400 or hits_over_baseline > 0
