"""Sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap.

    A checkpoint remembers the provider it was created with, so this only
    affects queries started for the first time.
    """
    spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def keyed_batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's changed keys to ``batch_id=N``.

    A batch replayed after a failure adds the same rows to its folder again,
    which :func:`latest_per_key` reads as one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, target: str, keys: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Newest row per key across the ``batch_id=N`` folders of ``target``."""
    changes = spark.read.parquet(target)
    newest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("latest"))
    return newest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def start_keyed(aggregated: DataFrame, target: str, checkpoint: str, name: str | None = None,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start an update-mode aggregation writing changed keys to ``target``."""
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(keyed_batch_writer(target)))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def start_append(rows: DataFrame, target: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start an append-mode query into the exactly-once Parquet file sink."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has drained its source."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
