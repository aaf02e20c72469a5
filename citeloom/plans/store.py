"""Read-only jobs that scan the project's entire file store: integrity checks and text mining."""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from citeloom.functions.filenames import (
    DEFAULT_CATEGORY,
    contains_category,
    extract_stamp_line,
)
from citeloom.functions.identifiers import extract_eprint_ids
from citeloom.functions.text import squeeze
from citeloom.operators import linking
from citeloom.runtime.scratch import observe_metrics, tidy, write_and_read_parquet
from citeloom.runtime.skew import spread_join
from citeloom.sources.corpus import Corpus
from citeloom.sources.pdf import extract_positioned_strings
from citeloom.sources.store import read_store

log = logging.getLogger(__name__)

# A struct makes the join key null-safe, since `member_path` is null for files outside a bundle.
_FILE_STRUCT_EXPR = "struct(object_path, member_path) AS file"

_FILE_PATH_EXPR = "coalesce(member_path, object_path)"
_IS_PDF_EXPR = f"endswith({_FILE_PATH_EXPR}, '.pdf')"
_PDFS_PER_BATCH = 64

_PAGES_ARROW_TYPE = pa.list_(
    pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64(), "text": pa.string()}))
)

# Sort each page's strings top to bottom and left to right, inserting a newline before each new baseline.
_READING_ORDER_EXPR = r"""
    flatten(transform(
        transform(pages, page ->
            sort_array(transform(page, (s, nth) -> struct(-round(s.y, 2) AS down, s.x, nth, s.text AS text)))),
        page -> transform(page, (s, nth) ->
            concat(IF(s.down <=> get(page, nth - 1).down, '', '\n'), replace(s.text, '\n', ' ')))))"""


def check_integrity(
    spark: SparkSession, folder: str, recorded_checksums: DataFrame, report_folder: str
) -> DataFrame:
    """Validate each stored file's size and checksum against its latest entry in `recorded_checksums`.

    Returns one row per stored or recorded file, with its actual size and checksum and a `status`: `unreadable`
    (its bundle cannot be read), `missing`, `unrecorded`, `ok` or `changed`. Unreadable bundles are listed in a new
    `report_folder`.
    """
    files, unreadable = read_store(spark, folder)
    _report_unreadable(unreadable, report_folder)
    latest_entry = F.expr(
        "max_by(struct(n_bytes, lower(sha256) AS sha256), entry_id) AS noted"
    )
    actual = files.selectExpr(_FILE_STRUCT_EXPR, "struct(n_bytes, sha256) AS found")
    joined = actual.join(
        recorded_checksums.groupBy(F.expr(_FILE_STRUCT_EXPR)).agg(latest_entry),
        "file",
        "full",
    ).select("file.*", "found", "noted")
    status_expr = """CASE WHEN problem IS NOT NULL THEN 'unreadable'
                     WHEN found IS NULL THEN 'missing'
                     WHEN noted IS NULL THEN 'unrecorded'
                     WHEN found = noted THEN 'ok'
                     ELSE 'changed' END AS status"""
    with_read_errors = spread_join(joined, unreadable, "object_path", "left")
    return with_read_errors.selectExpr(
        "object_path", "member_path", "found.*", status_expr
    )


@tidy
def extract_texts(
    spark: SparkSession, folder: str, destination: str, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Write `n_pages`, `full_text` and `in_category` for every stored PDF to `<destination>/texts` and read it back.

    The text consists of the non-empty lines in reading order with whitespace collapsed, and its first arXiv stamp
    determines the category. Unreadable files have null text and are listed in `<destination>/unreadable`,
    along with unreadable bundles.
    """
    files, unreadable = read_store(spark, folder, _with_pdf_text)
    in_category = contains_category(extract_stamp_line("full_text"), category).alias(
        "in_category"
    )
    texts = files.where(_IS_PDF_EXPR).select(
        "object_path", "member_path", "n_pages", "full_text", in_category
    )
    written_texts = write_and_read_parquet(texts, f"{destination}/texts")
    _report_unreadable(
        _union_pageless_pdfs(unreadable, written_texts), f"{destination}/unreadable"
    )
    return written_texts


@tidy
def mine_citations(
    spark: SparkSession, folder: str, corpus_folder: str, destination: str
) -> DataFrame:
    """Extract citations from the stored e-print PDFs, write them to `<destination>/citations`, and return them.

    There is one row per e-print `id` and `cited_id` mentioned in its files, excluding self-citations, with the
    citation's `status` in the citation catalogue. Unreadable files and bundles are listed in
    `<destination>/unreadable`. Each text is reduced to its mentioned ids in the same task that extracts it.
    """

    def with_mentions(files: DataFrame) -> DataFrame:
        return (
            _with_pdf_text(files)
            .withColumn("mentions", extract_eprint_ids("full_text"))
            .drop("full_text")
        )

    corpus = Corpus(spark, corpus_folder).require()
    files, unreadable = read_store(spark, folder, with_mentions)
    _report_unreadable(
        _union_pageless_pdfs(unreadable, files.where(_IS_PDF_EXPR)),
        f"{destination}/unreadable",
    )
    mentions = files.selectExpr(f"{_FILE_PATH_EXPR} AS file_path", "mentions")
    citations = linking.eprint_citations(mentions, corpus.table("arxiv_papers"))
    with_status = linking.with_catalog_status(
        citations, corpus.table("inspire_papers"), corpus.table("inspire_references")
    )
    return write_and_read_parquet(with_status, f"{destination}/citations")


def _with_pdf_text(files: DataFrame) -> DataFrame:
    """Add `n_pages` and `full_text`, which are null unless the file is a readable PDF with a `.pdf` extension."""

    def parse_pdfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _PDFS_PER_BATCH):
                sub_batch = batch.slice(offset, _PDFS_PER_BATCH)
                pages = [
                    extract_positioned_strings(content or b"")
                    for content in sub_batch["content"].to_pylist()
                ]
                yield sub_batch.drop_columns("content").append_column(
                    "pages", pa.array(pages, _PAGES_ARROW_TYPE)
                )

    schema = StructType(
        [
            *files.drop("content").schema,
            StructField("pages", from_arrow_type(_PAGES_ARROW_TYPE)),
        ]
    )
    parsed = files.withColumn(
        "content", F.expr(f"IF({_IS_PDF_EXPR}, content, NULL)")
    ).mapInArrow(parse_pdfs, schema)
    lines = F.transform(
        F.split(F.array_join(F.expr(_READING_ORDER_EXPR), ""), "\n"), squeeze
    )
    text = F.array_join(F.array_remove(lines, ""), "\n")
    return parsed.withColumns(
        {"n_pages": F.array_size("pages"), "full_text": text}
    ).drop("pages")


def _union_pageless_pdfs(unreadable: DataFrame, pdfs: DataFrame) -> DataFrame:
    pageless_pdfs = pdfs.where("n_pages IS NULL").selectExpr(
        "object_path", "member_path", "'no PDF pages' AS problem"
    )
    return pageless_pdfs.unionByName(unreadable, allowMissingColumns=True)


def _report_unreadable(unreadable: DataFrame, folder: str) -> None:
    unreadable, observation = observe_metrics(unreadable, n="count(*)")
    unreadable.write.parquet(folder)
    if observation.get["n"]:
        log.warning(
            "%d files or bundles are unreadable; %s lists them.",
            observation.get["n"],
            folder,
        )
