"""Feed a stored table through a streaming query to backfill it or replay history."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.runtime.scratch import new_scratch_folder
from citeloom.streaming.batches import StreamConfig


def backfill(
    df: DataFrame,
    order_expr: str,
    start_stream: Callable[[StreamConfig], StreamingQuery],
    n_batches: int = 3,
    write: Callable[[DataFrame, str], None] = lambda df, folder: df.write.mode(
        "append"
    ).parquet(folder),
) -> None:
    """Write all rows unchanged to a landing folder, in roughly equal batches ordered by `order_expr`.

    `order_expr` is a numeric SQL expression. After each batch, the stream resumes from its checkpoint
    and runs until it has caught up.
    """
    folder = new_scratch_folder(df.sparkSession, "backfill")
    stream_config = StreamConfig(f"{folder}/landing", f"{folder}/checkpoint", once=True)
    quantiles = [n / n_batches for n in range(1, n_batches)]
    boundaries = (
        df.agg(F.percentile_approx(F.expr(order_expr), quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining_df = df
    for upper_bound in [*sorted(set(boundaries or ())), None]:
        batch_filter = (
            "true"
            if upper_bound is None
            else f"coalesce({order_expr} <= {upper_bound}, true)"
        )
        write(remaining_df.filter(batch_filter), stream_config.folder)
        start_stream(stream_config).awaitTermination()
        remaining_df = df.filter(f"NOT {batch_filter}")
