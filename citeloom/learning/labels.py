"""Label prediction with a sparse linear model that scales to any number of words and labels.

Documents and labels are hash-partitioned into blocks. Each tile pairs a document block with a label block and
receives only the weights of the words in its documents. It emits one row per document, so the full score
matrix is never expanded into rows.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citeloom.runtime.session import get_task_count
from citeloom.runtime.skew import repartition_across_tasks, spread_join

DOCUMENTS_PER_BLOCK = 20_000
LABELS_PER_BLOCK = 64

_PREDICTION_SCHEMA = pa.schema(
    {"id": pa.string(), "label": pa.string(), "score": pa.float64()}
)


def predict_labels(
    documents: DataFrame, weights: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each document's `id` and top-scoring `label`, given its distinct `words`. Ties go to the smallest label.

    `weights` holds a sparse `weight` per (`word`, `label`) pair. `labels` holds each label's `per_word` weight,
    which is added to its score for every document word present in `weights`. All three inputs must be materialized.
    """
    n_doc_blocks = max(
        ceil(documents.count() / DOCUMENTS_PER_BLOCK),
        get_task_count(documents.sparkSession),
    )
    n_label_blocks = max(ceil(labels.count() / LABELS_PER_BLOCK), 1)
    explode_label_blocks_sql = f"explode(sequence(0L, {n_label_blocks - 1})) AS column"
    documents = documents.selectExpr(
        "id", "words", f"pmod(xxhash64(id), {n_doc_blocks}) AS row"
    )
    label_block = F.expr(f"pmod(xxhash64(label), {n_label_blocks})")

    # Model rows with a null label list the vocabulary. Rows with a null word carry a label's `per_word` weight.
    vocabulary_df = (
        weights.select("word").distinct().selectExpr("word", explode_label_blocks_sql)
    )
    word_weights_df = weights.withColumn("column", label_block).unionByName(
        vocabulary_df, allowMissingColumns=True
    )
    block_words_df = documents.selectExpr(
        "row AS row", "explode(words) AS word"
    ).distinct()
    label_weights_df = labels.selectExpr(
        "label",
        "per_word AS weight",
        f"explode(sequence(0L, {n_doc_blocks - 1})) AS row",
    )
    model = spread_join(block_words_df, word_weights_df, "word").unionByName(
        label_weights_df.withColumn("column", label_block), allowMissingColumns=True
    )
    documents, model = (
        repartition_across_tasks(df, "row", "column").groupBy("row", "column")
        for df in (documents.selectExpr("*", explode_label_blocks_sql), model)
    )
    tile_predictions_df = documents.cogroup(model).applyInArrow(
        _predict_tile, from_arrow_schema(_PREDICTION_SCHEMA)
    )
    return tile_predictions_df.groupBy("id").agg(
        F.expr("min_by(label, struct(-score, label)) AS label")
    )


def _predict_tile(documents: pa.Table, model: pa.Table) -> pa.Table:
    labels = model.filter(pc.field("word").is_null()).sort_by("label")
    if not len(documents) or not len(labels):
        return _PREDICTION_SCHEMA.empty_table()
    vocabulary = model.filter(pc.field("label").is_null())["word"]
    entries = model.drop_null()
    weights = np.tile(labels["weight"].to_numpy()[:, None], len(vocabulary))
    indices = pc.index_in(entries["label"], labels["label"]), pc.index_in(
        entries["word"], vocabulary
    )
    weights[tuple(index.to_numpy() for index in indices)] += entries[
        "weight"
    ].to_numpy()

    words = documents["words"].combine_chunks()
    word_ids = pc.index_in(words.flatten(), vocabulary)
    doc_indices, word_ids = (
        pc.list_parent_indices(words).filter(word_ids.is_valid()).to_numpy(),
        word_ids.drop_null().to_numpy(),
    )
    # Round so that scores differing only by floating-point summation order are treated as ties.
    scores = np.round(
        [
            np.bincount(doc_indices, label_weights[word_ids], len(documents))
            for label_weights in weights
        ],
        8,
    )
    return pa.table(
        [
            documents["id"],
            labels["label"].take(scores.argmax(axis=0)),
            scores.max(axis=0),
        ],
        schema=_PREDICTION_SCHEMA,
    )
