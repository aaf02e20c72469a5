"""Bundle the PDFs of each completed month into one compressed archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.files import find_completed_months, parse_ledger_months
from citeloom.operators.listings import listed_bundles
from citeloom.runtime.scratch import materialize, materialize_with_metrics, tidy
from citeloom.runtime.skew import repartition_across_tasks
from citeloom.sources.bundles import list_bundled_months, read_bundles, write_bundles
from citeloom.sources.folders import list_folders
from citeloom.sources.ledger import Ledger


@tidy
def bundle_months(
    spark: SparkSession,
    ledger: str | DataFrame,
    working_folder: str,
    destination: str,
    all_months: bool = False,
    store_listing: DataFrame | None = None,
) -> DataFrame:
    """Write `<destination>/<month>.tbz` from `<working_folder>/<month>/*.pdf` for each completed month.

    `ledger` is the ledger's folder or its lines; a malformed line fails the job before anything is
    written. Set `all_months` at the end of a download to treat the last month as completed too.
    Months that already have a bundle in the destination or in `store_listing` are skipped, so a rerun
    rewrites nothing. Input files are left in place.

    Returns each month's `outcome`: `bundled`, `already_bundled` or `no_files`.
    """
    lines = ledger if isinstance(ledger, DataFrame) else Ledger(spark, ledger).lines()
    completed = (
        (parse_ledger_months(lines) if all_months else find_completed_months(lines))
        .select("month")
        .distinct()
    )
    bundled = list_bundled_months(spark, destination)
    if store_listing is not None:
        bundled = bundled.union(listed_bundles(store_listing)).distinct()
    months = materialize(
        completed.join(bundled.selectExpr("month", "true AS done"), "month", "left")
    )

    folders = repartition_across_tasks(
        months.filter("done IS NULL").selectExpr("month AS file_path"), "file_path"
    )
    pdfs = list_folders(folders, working_folder).filter(
        r"NOT is_folder AND file_path RLIKE r'(?s)/[^.].*\.pdf\z'"
    )
    pdfs, metrics = materialize_with_metrics(
        pdfs.selectExpr(
            "substring_index(file_path, '/', 1) AS month", "file_path", "n_bytes"
        ),
        n_bytes="sum(n_bytes)",
    )
    if metrics["n_bytes"] is not None:
        write_bundles(pdfs, metrics["n_bytes"], working_folder, destination)

    months_with_files = pdfs.selectExpr("month", "true AS filled").distinct()
    outcome = "CASE WHEN done THEN 'already_bundled' WHEN filled THEN 'bundled' ELSE 'no_files' END AS outcome"
    return months.join(months_with_files, "month", "left").selectExpr("month", outcome)


def read_bundle_members(spark: SparkSession, destination: str) -> DataFrame:
    """Read the members of every archive in `destination`."""
    return read_bundles(list_bundled_months(spark, destination), destination)


def bundle_sizes(spark: SparkSession, destination: str) -> DataFrame:
    """Return the member count and total uncompressed size for each archived `month`."""
    members = read_bundle_members(spark, destination)
    return members.groupBy("month").agg(
        F.expr("count(*) AS n_files"), F.expr("sum(n_bytes) AS n_bytes")
    )
