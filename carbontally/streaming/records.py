"""Helpers for reading feed records as a stream and writing micro-batches to stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carbontally.feeds import Feed
from carbontally.session import with_default_conf, with_settings
from carbontally.sources.scratch import scratch_scope

# By default, the file source skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

# State can exceed the executor heap, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_record_stream(
    spark: SparkSession, feed: Feed, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream raw records from the Parquet files that arrive in ``folder``, regardless of file age."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": MAX_FILE_AGE,
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(feed.raw_schema).options(**options).parquet(folder)


def start_batches(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    progress_dir: str,
    every: str | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch(batch_df, batch_name)`` for each micro-batch.

    ``every`` is a trigger interval such as '1 minute'. Without it, the query processes the available input
    and stops. ``progress_dir`` is the checkpoint location. An interrupted batch is replayed under the same
    name, so ``write_batch`` must be idempotent.

    The number of state partitions is fixed when the query first starts, so size ``state_partitions``
    for the state's eventual volume. It defaults to the session's number of shuffle partitions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            write_batch(batch_df, f"{query_id}-{batch_id}")

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", progress_dir)
    )
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with with_default_conf(
        stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF
    ), with_settings(stream_df.sparkSession, shuffle_conf):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
