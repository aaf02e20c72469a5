"""Diff and edit string-typed tables as multisets of rows. Comparisons are null-safe, and null is distinct from ''."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.scratch import materialize_counting
from citeloom.runtime.skew import spread_join


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    key_col: str,
    candidate_keys: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct row whose count differs between the two tables, with `n_before` and `n_after`.

    To avoid shuffling the unchanged majority, only rows whose `key_col` value appears in `candidate_keys`
    (a DataFrame of that column) are compared. If it is omitted, row hashes are summed into a checksum per key,
    and keys with mismatched checksums become the candidates. A changed key is missed with probability 1 in 2^64.
    """
    columns = before.columns
    combined = before.selectExpr("*", "-1 AS _side").union(after.selectExpr("*", "1"))
    if candidate_keys is None:
        row_hash = (
            f"CAST(xxhash64(to_json(struct({', '.join(columns)}))) AS decimal(20, 0))"
        )
        checksum_diffs = combined.groupBy(key_col).agg(
            F.expr(f"sum({row_hash} * _side) AS _balance")
        )
        candidate_keys = checksum_diffs.filter("_balance <> 0").select(key_col)
    candidate_keys, n_null_keys = materialize_counting(
        candidate_keys.distinct(), f"{key_col} IS NULL"
    )
    combined = (
        combined
        if n_null_keys
        else prefilter_by_keys(combined, key_col, candidate_keys)
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = f"struct({key_col}) AS _owner"
    return (
        spread_join(
            combined.selectExpr("*", join_key),
            candidate_keys.selectExpr(join_key),
            "_owner",
        )
        .groupBy(columns)
        .agg(
            F.expr("count_if(_side < 0) AS n_before"),
            F.expr("count_if(_side > 0) AS n_after"),
        )
        .filter("n_before <> n_after")
    )


def remove_rows(df: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Remove every occurrence of `rows_to_remove`, which must have the columns of `df`."""
    row_keys = _with_row_key(rows_to_remove, df.columns).select("_row").distinct()
    return spread_join(
        _with_row_key(df, df.columns), row_keys, "_row", "left_anti"
    ).select(df.columns)


def replicate_rows(df: DataFrame, count_col: str, at_once: int = 10_000) -> DataFrame:
    """Repeat each row `count_col` times, exploding in batches of `at_once` to keep intermediate arrays small."""
    batches = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {at_once})) AS _done"
    )
    copies = batches.selectExpr(
        "*",
        f"explode(array_repeat(true, int(least({count_col} - _done, {at_once})))) AS _copy",
    )
    return copies.drop("_done", "_copy")


def _with_row_key(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumn("_row", F.array(*columns).cast("array<string>"))
