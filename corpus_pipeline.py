"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where `sf_dir` is the folder of input tables, and processes
the full output of the previous stage. All stages but the last preserve their input columns, even
those whose names collide with an operator's output columns. Texts are never truncated, and empty
input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm import lines, mixing, packing, quality, simhash
from citeloom.llm.documents import WORD_PATTERN
from citeloom.llm.queries import SOURCE_WEIGHT_CYCLE, read_table
from citeloom.llm.tokens import read_tokenizer
from citeloom.runtime import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules and the tree model trained on `labels`.

    Null and empty texts are dropped too. The decision depends only on the text, so duplicates are kept
    or dropped together regardless of id.
    """
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _unpack_columns(
        quality.assess_quality(_pack_columns(docs), model).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans, drop documents this leaves without words, and update `n_chars`.

    Null and empty texts are unchanged. Null ids sort last, and rows with the same id and text count as one.
    """
    deduped_df = lines.remove_repeated_lines(_pack_columns(docs))
    filtered_df = _unpack_columns(
        deduped_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(WORD_PATTERN))
    )
    return (
        filtered_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else filtered_df
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3).

    Null ids sort last. Texts without words form one cluster, and at most one of any duplicate rows is kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 5, 2, 1.

    Each document is sampled at most twice and keeps its id. The null source sorts last. Texts without
    words are excluded, and duplicate rows are sampled equally often.
    """
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    return _unpack_columns(mixing.mix_sources(_pack_columns(docs, "source"), weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token sequences and return each piece with its token ids and their checksum.

    A null or empty text yields only the end token. `row_id` distinguishes rows with duplicate or null ids.
    """
    return packing.pack_documents(docs, read_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table.

    Each stage's output is materialized as Parquet in the shared folder and deleted once the next is
    written, so the folder does not accumulate a copy of the corpus per stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch.Tables() as scratch_tables:
        for _, stage in STAGES:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
            scratch_tables.keep_only(docs)
    return docs


def _pack_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Nest the input columns in a struct so that an operator's output columns cannot overwrite them."""
    row_struct = F.struct("*").withField("text", F.lit("")).alias("whole")
    return docs.select("doc_id", "text", *extra_columns, row_struct)


def _unpack_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("whole").withField("text", F.col("text")).alias("whole")
    ).select("whole.*")
