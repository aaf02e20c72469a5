"""Classify and route PDF files by filename or arXiv stamp, and find completed months in the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions import filenames
from citeloom.functions.filenames import DEFAULT_CATEGORY
from citeloom.runtime.ordering import with_lag
from citeloom.runtime.skew import spread_join


def classify_files(
    files: DataFrame, papers: DataFrame, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Add an `in_category` flag for each `file_path`, and the classification method as `decided_by`.

    Old-style filenames include the category and are classified by `name`. New-style filenames are only
    numeric and are looked up in the `catalog`, so `papers` must contain the e-prints of the category.
    """
    parsed_files = files.withColumns(
        {
            "_by_name": filenames.filename_matches_category("file_path", category),
            "_paper": filenames.paper_id_from_path("file_path"),
        }
    )
    return spread_join(
        parsed_files,
        papers.selectExpr("id AS _paper", "true AS _listed"),
        "_paper",
        "left",
    ).selectExpr(
        *files.columns,
        "IF(_by_name IS NULL, 'catalog', 'name') AS decided_by",
        "coalesce(_by_name, _listed, false) AS in_category",
    )


def classify_by_stamp(texts: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Add the `stamp_line` extracted from `page_text` and an `in_category` flag, without a catalog lookup.

    Only the first stamp is used, because later ones belong to cited papers.
    """
    with_stamp = texts.withColumn(
        "stamp_line", filenames.extract_stamp_line("page_text")
    )
    return with_stamp.withColumn(
        "in_category", filenames.contains_category("stamp_line", category)
    )


def route_files(
    members: DataFrame, papers: DataFrame, category: str, keep_folders: bool
) -> DataFrame:
    """Classify archive members and add their `target` path, which is null for members to skip.

    The target is the base name or, with `keep_folders`, the member's path unless it escapes the output directory.
    """
    target_path = filenames.safe_relative_path(
        "file_path" if keep_folders else filenames.base_name("file_path")
    )
    return classify_files(members, papers, category).withColumn(
        "target", F.when(F.col("in_category"), target_path)
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each `target`, ordered by `chunk_url` and then `member_no`."""
    latest = F.expr(
        "max_by(struct(* EXCEPT (target)), struct(chunk_url, member_no)) AS latest"
    )
    return (
        files.filter("target IS NOT NULL")
        .groupBy("target")
        .agg(latest)
        .select("target", "latest.*")
    )


def select_members_to_extract(
    routed_files: DataFrame, published_files: DataFrame
) -> DataFrame:
    """List the members to extract per `chunk_url`: each target's latest version, if newer than any published one."""
    latest_published = get_latest_files(published_files).selectExpr(
        "target", "struct(chunk_url, member_no) AS standing"
    )
    return (
        get_latest_files(
            routed_files.select("target", "chunk_url", "member_no", "header_at")
        )
        .join(latest_published, "target", "left")
        .filter("standing IS NULL OR standing < struct(chunk_url, member_no)")
        .groupBy("chunk_url")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(member_no, header_at, target))) AS wanted"
            )
        )
    )


def parse_ledger_months(ledger: DataFrame) -> DataFrame:
    """Return the `seq` and `month` of each ledger line. Fails the job if a line is not a valid chunk URL."""
    parse_error = F.expr(
        "raise_error(concat('The ledger line ', seq, ' names no chunk: ', chunk_url))"
    )
    return ledger.select(
        "seq",
        F.coalesce(filenames.chunk_month("chunk_url"), parse_error).alias("month"),
    )


def find_completed_months(ledger: DataFrame) -> DataFrame:
    """Return the fully downloaded months, with the ledger line that marks each as complete in `closed_seq`.

    Chunks are processed month by month, so a month is complete once the ledger moves on to a
    different one. Months are compared as numbers, not as calendar dates.
    """
    return (
        with_lag(parse_ledger_months(ledger), "seq", "month", "previous")
        .filter("TRIM(LEADING '0' FROM previous) <> TRIM(LEADING '0' FROM month)")
        .groupBy(F.expr("previous AS month"))
        .agg(F.expr("min(seq) AS closed_seq"))
    )
