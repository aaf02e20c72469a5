"""Check that held-out data does not leak into the models. Accuracy is checked in `test_queries`."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from citeloom.learning import citations, labels, texts
from citeloom.operators.citations import paper_years
from citeloom.operators.inspire import parse_page_payloads
from citeloom.sources.tables import read_table, read_tables
from tests.support import builders as b
from tests.support.sessions import assert_same_rows, to_multiset


def test_held_out_labels_do_not_affect_category_predictions(spark, data_root):
    papers = read_table(spark, str(data_root / "sf0.001"), "inspire_papers")
    relabelled = papers.withColumn(
        "arxiv_category", F.expr("IF(id RLIKE '[01]$', 'changed', arxiv_category)")
    )
    assert_same_rows(
        *(
            texts.predict_category(df).select("id", "predicted")
            for df in (papers, relabelled)
        )
    )


def test_predict_category_handles_many_classes(spark):
    rows = [
        {"id": f"{n}{suffix}", "title": f"on w{n}", "arxiv_category": f"c{n}"}
        for n in range(300)
        for suffix in "05"
    ]
    predictions = texts.predict_category(
        b.create_df(spark, "inspire_papers", rows)
    ).collect()
    assert len(predictions) == 600 and all(
        row.predicted == row.label for row in predictions
    )


def test_tiled_label_prediction_matches_brute_force(spark):
    rng = random.Random(6)
    label_names = [f"c{n}" for n in range(150)]
    vocabulary = [f"w{n}" for n in range(60)]
    per_word = {label: rng.randrange(3) / 4 for label in label_names}
    weights = {
        (word, label): float(rng.randrange(4))
        for word in vocabulary[:50]
        for label in rng.sample(label_names, 9)
    }
    rows = [(str(n), rng.sample(vocabulary, rng.randrange(12))) for n in range(300)]

    def get_best_label(words: list[str]) -> str:
        known_words = [word for word in words if word in vocabulary[:50]]
        return min(
            (
                -sum(
                    per_word[label] + weights.get((word, label), 0)
                    for word in known_words
                ),
                label,
            )
            for label in label_names
        )[1]

    predictions = labels.predict_labels(
        spark.createDataFrame(rows, "id string, words array<string>"),
        spark.createDataFrame(
            [(*key, value) for key, value in weights.items()],
            ["word", "label", "weight"],
        ),
        spark.createDataFrame(list(per_word.items()), ["label", "per_word"]),
    )
    assert_same_rows(
        predictions, [(paper_id, get_best_label(words)) for paper_id, words in rows]
    )


def test_subject_model_converges_as_tolerance_decreases(spark):
    other_subject = ("650", [("2", "arXiv"), ("a", "hep-ex")])
    theory_papers = [
        b.build_theory_paper(f"{n}2", f"strings on w{n % 3}") for n in range(1, 9)
    ]
    other_papers = [
        b.marc(f"{n}3", ("245", [("a", f"beams on w{n % 2}")]), other_subject)
        for n in range(1, 5)
    ]
    page = b.build_oai_page(*map(b.record, theory_papers + other_papers))
    payloads = parse_page_payloads(
        b.create_df(spark, "page_id bigint, body string", [(1, page)])
    )
    coarse, fine, finest = (
        texts.predict_subject(payloads, n_features=64, tolerance=tolerance)
        .orderBy("id")
        .toPandas()["score"]
        for tolerance in (0.3, 1e-6, 1e-12)
    )
    assert (fine - finest).abs().max() < 1e-3 < (coarse - finest).abs().max()


def test_topic_model_iterates_until_tolerance_is_met(spark, data_root):
    papers = read_table(spark, str(data_root / "sf0.001"), "arxiv_papers")
    coarse, fine, finest = (
        to_multiset(
            texts.abstract_topics(
                papers, n_topics=3, n_features=64, tolerance=tolerance
            ).select("id", "topic")
        )
        for tolerance in (1.0, 1e-8, 1e-12)
    )
    assert coarse != fine == finest


def test_papers_after_cutoff_do_not_affect_forecast(spark, data_root):
    papers, references = read_tables(
        spark, str(data_root / "sf0.001"), "inspire_papers", "inspire_references"
    )
    earlier_papers = papers.join(
        paper_years(papers).where("pub_year <= 2009"), "id", "left_semi"
    )
    assert_same_rows(
        *(
            citations.forecast_citations(df, references, 2009).select("id", "predicted")
            for df in (papers, earlier_papers)
        )
    )


def test_recommendations_span_merged_community(spark):
    # Each field has two closely linked cliques. Moving a single paper yields no gain, but merging the cliques does.
    fields = range(10)
    cliques = [
        [f"{field}{side}{n}" for n in range(6)] for field in fields for side in "ab"
    ]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    edges += [(f"{field}a{n}", f"{field}b{n}") for field in fields for n in range(4)]
    papers = b.create_df(
        spark, "id string", [(paper_id,) for clique in cliques for paper_id in clique]
    )
    recommendations = citations.recommend_references(
        papers,
        b.create_df(spark, "inspire_references", edges),
        papers.where("id LIKE '%a5'"),
        n=6,
    )
    expected = [(f"{field}a5", f"{field}b{n}") for field in fields for n in range(6)]
    assert_same_rows(recommendations.select("id", "ref_id"), expected)


def test_models_handle_single_class_identical_texts_and_no_citations(spark):
    papers = b.create_df(
        spark,
        "inspire_papers",
        [
            {
                "id": n,
                "title": "same",
                "arxiv_category": "x",
                "publication_date": f"200{n}",
            }
            for n in "129"
        ],
    )
    assert {row.predicted for row in texts.predict_category(papers).collect()} == {"x"}
    assert {
        (row.topic, *row.top_words) for row in texts.abstract_topics(papers).collect()
    } == {(0, "same")}
    forecast = citations.forecast_citations(
        papers, b.create_df(spark, "inspire_references", []), 2009
    )
    assert {row.predicted for row in forecast.collect()} == {0}
    pages = b.create_df(
        spark,
        "page_id bigint, body string",
        [
            (
                1,
                b.build_oai_page(
                    b.record(b.build_theory_paper("2")), b.record(b.marc("3"))
                ),
            )
        ],
    )
    assert {
        row.score for row in texts.predict_subject(parse_page_payloads(pages)).collect()
    } == {1}
