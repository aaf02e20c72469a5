"""Text classification and topic clustering on titles and abstracts.

Vector-based models hash words into `n_features` dimensions, so model size does not grow with the corpus.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions import marc
from citeloom.functions.text import words
from citeloom.learning.labels import predict_labels
from citeloom.learning.linear import with_margin
from citeloom.operators.inspire import THEORY_SUBJECTS, Subjects, filter_live_records
from citeloom.operators.versions import get_first_records
from citeloom.runtime.ordering import top_n_per_group
from citeloom.runtime.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
    tidy,
)
from citeloom.runtime.skew import spread_join, ensure_parallelism

# Effectively disable the iteration limit, so training stops only at the convergence tolerance.
_UNLIMITED_STEPS = 2**31 - 1

# Hold out about 20% of the labelled papers as a test set, based on the last digit of the id.
_SPLIT_SQL = """CASE WHEN label IS NULL THEN 'unlabelled'
                 WHEN right(id, 1) IN ('0', '1') THEN 'test'
                 ELSE 'train' END AS split"""


def _with_words(papers: DataFrame) -> DataFrame:
    """Replace `title` and `abstract` with an array of their distinct `words`."""
    distinct_words = F.array_distinct(words(F.concat_ws(" ", "title", "abstract")))
    return (
        ensure_parallelism(papers, "id")
        .withColumn("words", distinct_words)
        .drop("title", "abstract")
    )


def _with_hashed_terms(papers: DataFrame, n_features: int) -> DataFrame:
    """Add a binary `terms` vector by feature hashing `words`."""
    return HashingTF(
        inputCol="words", outputCol="terms", numFeatures=n_features, binary=True
    ).transform(papers)


def _prepare_examples(papers: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized examples (`id`, `split`, `label`, `words`) and the training row count."""
    examples_df = _with_words(
        papers.selectExpr("id", _SPLIT_SQL, "label", "title", "abstract")
    )
    return materialize_counting(examples_df, "split = 'train'")


def predict_subject(
    payloads: DataFrame,
    subjects: Subjects = THEORY_SUBJECTS,
    n_features: int = 1 << 16,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Predict the probability (`score`) that the first version of each record belongs to `subjects`.

    Loading drops records that have no subject field. A logistic regression trained on the labelled
    records identifies which of the dropped ones are worth reviewing.
    """
    records_df = filter_live_records(payloads).selectExpr(
        "id",
        "page_id",
        "pos",
        f"IF(size({marc.fields('650')}) > 0, {marc.has_subject(subjects)}, NULL) AS label",
        f"{marc.first_value('245$a')} AS title",
        f"{marc.first_value('520$a')} AS abstract",
    )
    examples_df, n_train = _prepare_examples(get_first_records(records_df))
    if not n_train:
        return examples_df.selectExpr("id", "split", "label", "0.5D AS score")
    regression = LogisticRegression(
        labelCol="target",
        family="binomial",
        regParam=0.1 / n_train,
        standardization=False,
    )
    regression.setParams(maxIter=_UNLIMITED_STEPS, tol=tolerance)
    examples_df = Normalizer(inputCol="terms", outputCol="features").transform(
        _with_hashed_terms(examples_df, n_features)
    )
    model = regression.fit(
        examples_df.filter("split = 'train'").selectExpr(
            "features", "double(label) AS target"
        )
    )
    return with_margin(examples_df, model).selectExpr(
        "id", "split", "label", "1 / (1 + exp(-margin)) AS score"
    )


@tidy
def predict_category(inspire_papers: DataFrame, smoothing: float = 0.03) -> DataFrame:
    """Return the `predicted` e-print category of every catalogue paper, including unlabelled ones.

    Uses complement naive Bayes (Rennie et al., 2003) to handle class imbalance: a word's weight for
    a label depends on how rare it is under all other labels. The model is a sparse table of
    label-word co-occurrences, so it scales to any number of labels and words. Scoring is done
    between blocks of papers and blocks of labels.
    """
    examples_df, n_train = _prepare_examples(
        inspire_papers.selectExpr("*", "nullif(arxiv_category, '') AS label")
    )
    if not n_train:
        return examples_df.selectExpr(
            "id", "split", "label", "string(NULL) AS predicted"
        )
    # Append an empty token as a bias term, so a paper with no known words still favours the most frequent label.
    tokens_df = examples_df.selectExpr(
        "id", "split", "label", "explode(array_append(words, '')) AS word"
    )
    counts_df = materialize(
        tokens_df.filter("split = 'train'").groupBy("label", "word").count()
    )
    word_totals_df, metrics = materialize_with_metrics(
        counts_df.groupBy("word").agg(F.expr(f"sum(count) + {smoothing}D AS overall")),
        n="sum(overall)",
    )
    weight_sql = "ln(overall / (overall - count)) AS weight"
    weights_df = materialize(
        spread_join(counts_df, word_totals_df, "word").selectExpr(
            "word", "label", weight_sql
        )
    )
    labels_df = materialize(
        counts_df.groupBy("label").agg(
            F.expr(f"ln({metrics['n']}D - sum(count)) AS per_word")
        )
    )
    predictions_df = predict_labels(
        examples_df.selectExpr("id", "array_append(words, '') AS words"),
        weights_df,
        labels_df,
    )
    return examples_df.select("id", "split", "label").join(
        predictions_df.toDF("id", "predicted"), "id"
    )


@tidy
def abstract_topics(
    papers: DataFrame,
    n_topics: int = 20,
    n_words: int = 10,
    seed: int = 1,
    n_features: int = 1 << 14,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each paper's `topic` and that topic's `top_words`. Both are null for papers with no words.

    Topics are clusters found by spherical k-means on TF-IDF vectors.
    """
    texts_df = _with_hashed_terms(
        _with_words(papers.select("id", "title", "abstract")), n_features
    )
    texts_df, n_non_empty = materialize_counting(texts_df, "size(words) > 0")
    if not n_non_empty:
        return texts_df.selectExpr(
            "id", "int(NULL) AS topic", "CAST(NULL AS array<string>) AS top_words"
        )

    # Add an epsilon to avoid a zero vector when each of a paper's words occurs in all papers or in no other.
    non_empty_df = texts_df.filter("size(words) > 0")
    idf_weights = IDF(inputCol="terms", minDocFreq=2).fit(non_empty_df).idf + 1e-6
    tfidf_df = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="terms", outputCol="features"
    ).transform(non_empty_df)
    kmeans = KMeans(k=n_topics, distanceMeasure="cosine", initMode="random", seed=seed)
    kmeans.setParams(maxIter=_UNLIMITED_STEPS, tol=tolerance)
    assignments_df = materialize(
        kmeans.fit(tfidf_df)
        .transform(tfidf_df)
        .selectExpr("id", "prediction AS topic", "words")
    )
    # The top words are small enough to broadcast: one row per topic.
    topics_df = assignments_df.join(
        F.broadcast(_top_words_per_topic(assignments_df, n_words)), "topic"
    )
    empty_texts_df = texts_df.filter("size(words) = 0").select("id")
    return topics_df.select("id", "topic", "top_words").unionByName(
        empty_texts_df, allowMissingColumns=True
    )


def _top_words_per_topic(assignments_df: DataFrame, n: int) -> DataFrame:
    """Return the top `n` words per topic, favouring words that are frequent in it and rare outside it."""
    counts_df = (
        assignments_df.selectExpr("topic", "explode(words) AS word")
        .groupBy("topic", "word")
        .count()
    )
    scored_df = counts_df.selectExpr(
        "topic",
        "word",
        "count * (count / sum(count) OVER (PARTITION BY word)) AS score",
    )
    top_words_df = top_n_per_group(scored_df, "topic", "score DESC, word", n)
    return top_words_df.groupBy("topic").agg(
        F.expr("sort_array(collect_list(struct(place, word))).word AS top_words")
    )
