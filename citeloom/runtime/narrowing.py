"""Prefilter a large table by join key so that join cost scales with the matching rows, not the table size.

Spark cannot broadcast the left side of an anti join or a left join, so it would shuffle the whole
table for just a few keys. Prefiltering reduces the table to the rows that may match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import sql_literal
from citeloom.runtime.scratch import materialize_with_metrics
from citeloom.runtime.skew import is_small

# Limits on the key count and total size of an IN list, and on the number of keys broadcast as 8-byte hashes.
MAX_LISTED_KEYS = 2_000
MAX_LISTED_BYTES = 1 << 20
MAX_HASHED_KEYS = 1_000_000


def prefilter_by_keys(rows: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Return a superset of the rows whose `key` is in `keys_df`, a single column of strings or integers.

    The rows are not shuffled. A small key set becomes an IN predicate, which lets the scan skip row
    groups and pages using min/max statistics and Bloom filters. A larger set pushes down a range
    filter and broadcasts the key hashes. Above `MAX_HASHED_KEYS` only the range filter applies, but
    the join is large at that point anyway.
    """
    if is_small(rows):
        return rows
    keys_df, key_stats = materialize_with_metrics(
        keys_df.toDF("key").dropna().distinct(),
        n="count(*)",
        n_bytes="sum(octet_length(string(key)))",
        least="min(key)",
        greatest="max(key)",
    )
    if not key_stats["n"]:
        return rows.limit(0)
    if key_stats["n"] <= MAX_LISTED_KEYS and key_stats["n_bytes"] <= MAX_LISTED_BYTES:
        return rows.filter(
            _build_in_predicate(key, [value for (value,) in keys_df.collect()])
        )
    rows = rows.filter(F.expr(key).between(key_stats["least"], key_stats["greatest"]))
    if key_stats["n"] > MAX_HASHED_KEYS:
        return rows
    # Unlike a semi join, a filter also propagates to every table that the rows were joined with on this key.
    return rows.filter(
        F.expr(f"xxhash64({key})").isin(F.broadcast(keys_df.select(F.xxhash64("key"))))
    )


def _build_in_predicate(key: str, values: list[str] | list[int]) -> Column:
    return F.expr(
        f"{key} IN ({', '.join(sql_literal(v) if isinstance(v, str) else f'{v}L' for v in values)})"
    )
