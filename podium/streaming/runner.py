"""Helpers for starting and awaiting streaming queries, and the sinks shared by the jobs.

Every job takes a trigger `interval`. Without one, it processes the available data and returns,
which suits a scheduler. With one, such as `"30 seconds"`, it runs until its query is stopped.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from podium.operators.joins import skew_join
from podium.session import is_local
from podium.sources.stored import KeyedTable, RowFilter
from podium.sources.tables import empty_table

BatchHandler = Callable[[DataFrame, int], None]

# Totals are all-time and there is no watermark, so state is unbounded and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STARTING = Lock()
_BATCHES_BETWEEN_REWRITES = 16
_BUCKETS = 4096
_POLL_SECONDS = 0.2


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset configs while queries start; each query keeps its own copy."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, so one machine would commit 200 stores per batch.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with _STARTING:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _stop_after_batch(query: StreamingQuery) -> None:
    """Stop the query after any running batch completes. Interrupting is safe but wastes work."""

    def get_progress_timestamp() -> str | None:
        return (progress := query.lastProgress) and progress.timestamp

    initial_timestamp = get_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(0.01):
            break
    query.stop()


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    output: str,
    interval: str | None = None,
    until: Callable[[], bool] | None = None,
) -> None:
    """Run the named writers concurrently, checkpointed under `<output>/checkpoints`.

    If one query fails, all are stopped and the error is raised. `until` is an optional stop
    condition for runs with a trigger `interval`.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = []
    try:
        with _apply_state_defaults(spark):
            for name, writer in writers.items():
                writer = writer.option(
                    "checkpointLocation", f"{output}/checkpoints/{name}"
                )
                queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            if interval and until and until():
                for query in queries:
                    _stop_after_batch(query)
                break
    finally:
        for query in queries:
            query.stop()


def batch_writer(stream_df: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Build a `foreachBatch` writer that passes each batch's new or updated rows to `handler`."""
    # The first such writer starts the Py4J callback server, which is not thread-safe.
    with _STARTING:
        return stream_df.writeStream.outputMode("update").foreachBatch(handler)


def run_batches(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None = None,
    until: Callable[[], bool] | None = None,
    beside: Mapping[str, DataStreamWriter] | None = None,
    name: str = "main",
) -> None:
    """Pass each batch's new or updated rows to `handler`, which must be idempotent on replay.

    If no data arrives, the handler gets an empty batch with ID -1 so that its tables are created.
    """
    handler_called = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal handler_called
        handler(batch_df, batch_id)
        handler_called = True

    spark = stream_df.sparkSession
    writers = {name: batch_writer(stream_df, process_batch), **(beside or {})}
    run_streams(spark, writers, output, interval, until)
    if not handler_called:
        handler(empty_table(spark, stream_df.schema), -1)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the context and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def finish_replay(batch: DataFrame) -> None:
    """Evaluate a replayed batch without writing it, since Spark must still update its state."""
    batch.write.format("noop").mode("append").save()


def build_bucket_exprs(keys: Sequence[str]) -> dict[str, str]:
    """Return the name and SQL expression of each key's hash bucket column, used for lookups."""
    return {f"{key}_bucket": f"int(pmod(xxhash64({key}), {_BUCKETS}))" for key in keys}


def open_live_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    folds: Mapping[str, str],
    sorted_by: Sequence[str] = (),
    found_by: Sequence[str] = (),
) -> KeyedTable:
    """Open a merge-on-read `KeyedTable` to which most batches write only their changed keys.

    `folds` holds the merge expressions. Files are also sorted by the hash buckets of the
    `found_by` lookup keys, for reads that use `build_key_filter`.
    """
    bucket_exprs = build_bucket_exprs(found_by)
    folds = {**folds, **bucket_exprs}
    sort_cols = [*sorted_by, *bucket_exprs]
    return KeyedTable(
        spark,
        path,
        keys,
        folds,
        sort_cols,
        _BATCHES_BETWEEN_REWRITES,
        keep_history=False,
    )


def build_key_filter(batch: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a filter for stored rows matching the batch's keys. The scan skips other buckets."""
    bucket_exprs = build_bucket_exprs(keys)
    batch_buckets = batch.selectExpr(
        *(f"collect_set({expr})" for expr in bucket_exprs.values())
    ).first()
    bucket_predicate = " AND ".join(
        (
            f"{name} IN ({', '.join(map(str, bucket_ids or [-1]))})"
            if len(bucket_ids) < _BUCKETS
            else "true"
        )
        for name, bucket_ids in zip(bucket_exprs, batch_buckets)
    )
    batch_keys_df = batch.select(*keys).distinct()
    return lambda df: skew_join(
        df.filter(bucket_predicate), batch_keys_df, keys, "left_semi"
    )


def latest_batch_aggregates(*columns: str) -> dict[str, str]:
    """Build merge expressions that keep the values from the row with the highest `batch_id`."""
    return {
        **{name: f"max_by({name}, batch_id)" for name in columns},
        "batch_id": "max(batch_id)",
    }


def upsert_streaming_aggregate(
    agg_df: DataFrame,
    keys: Sequence[str],
    output: str,
    name: str,
    interval: str | None = None,
    beside: Mapping[str, DataStreamWriter] | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into `<output>/<name>` after each batch; return the table."""
    value_cols = [column for column in agg_df.columns if column not in keys]
    table = open_live_table(
        agg_df.sparkSession,
        f"{output}/{name}",
        keys,
        latest_batch_aggregates(*value_cols),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(
            str(batch_id), batch_df.withColumn("batch_id", lit(batch_id))
        ):
            finish_replay(batch_df)

    run_batches(agg_df, upsert_batch, output, interval, beside=beside)
    return table.read().drop("batch_id")
