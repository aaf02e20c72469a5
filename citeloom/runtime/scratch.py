"""Scratch tables stored in the shared folder configured by `spark.checkpoint.dir`.

Materializing a table truncates its lineage and makes it survive executor loss. It also gives Spark
accurate size statistics, so the table is broadcast only when it is actually small.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from citeloom.runtime.paths import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_current_tables: ContextVar["Tables | None"] = ContextVar(
    "scratch_tables", default=None
)


@cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="citeloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder if it is unset."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{_current_scope.get() or get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Redirect the block's scratch output to a temporary folder that is deleted on exit."""
    with SharedPath(spark, get_shared_folder(spark)).temporary_folder() as folder:
        token = _current_scope.set(folder)
        try:
            yield
        finally:
            _current_scope.reset(token)


def write_and_read_parquet(
    rows: DataFrame, folder: str, large_values: bool = False
) -> DataFrame:
    """Write rows as Parquet to a new folder and read them back.

    Spark reads a row group in batches of thousands of rows, so `large_values` keeps row groups small.
    """
    rows.write.options(**(_SMALL_ROW_GROUP_OPTIONS if large_values else {})).parquet(
        folder
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def new_table_folder(spark: SparkSession) -> str:
    """Return a new scratch table path. A `tidy` job deletes it unless the job's result depends on it."""
    folder = new_scratch_folder(spark, "table")
    if tables := _current_tables.get():
        tables.written[folder] = spark
    return folder


def materialize(rows: DataFrame, large_values: bool = False) -> DataFrame:
    """Compute the DataFrame once, write it to a scratch table and return that table."""
    return write_and_read_parquet(
        rows, new_table_folder(rows.sparkSession), large_values
    )


class Tables:
    """Context manager that tracks the scratch tables written by `materialize` within its block."""

    def __init__(self) -> None:
        self.written: dict[str, SparkSession] = {}

    def __enter__(self) -> "Tables":
        self._token = _current_tables.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _current_tables.reset(self._token)
        if outer := _current_tables.get():
            outer.written |= self.written

    def keep_only(self, *dfs: DataFrame) -> None:
        """Delete the tracked tables that none of the given DataFrames depend on."""
        referenced_names = {
            path.rpartition("/")[2] for df in dfs for path in _iter_scanned_paths(df)
        }
        for folder in [
            folder
            for folder in self.written
            if folder.rpartition("/")[2] not in referenced_names
        ]:
            SharedPath(self.written.pop(folder), folder).remove_scratch()


def tidy[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job so that, on completion, it deletes its scratch tables unless its result depends on them."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        with Tables() as tables:
            result = job(*args, **kwargs)
            outputs = result if isinstance(result, tuple) else [result]
            tables.keep_only(
                *(output for output in outputs if isinstance(output, DataFrame))
            )
        return result

    return wrapper


def _iter_scanned_paths(rows: DataFrame) -> Iterator[str]:
    plan = rows._jdf.queryExecution().analyzed()
    for leaf in (
        leaf
        for subplan in (plan, *_iter_scala_seq(plan.subqueriesAll()))
        for leaf in _iter_scala_seq(subplan.collectLeaves())
    ):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            yield from leaf.relation().location().rootPaths().mkString("\n").split("\n")
        elif leaf.nodeName() == "DataSourceV2Relation":
            yield leaf.table().name()


def _iter_scala_seq(scala_sequence: Any) -> Iterator[Any]:
    return map(scala_sequence.apply, range(scala_sequence.size()))


def observe_metrics(rows: DataFrame, **metrics: str) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates that are computed during the next action on the DataFrame."""
    observation = Observation()
    columns = [F.expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()]
    return rows.observe(observation, *columns), observation


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return named SQL aggregates computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


def materialize_counting(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the number of rows that match a SQL condition."""
    table, metrics = materialize_with_metrics(
        rows, n=f"count(CASE WHEN {condition} THEN 1 END)"
    )
    return table, metrics["n"]
