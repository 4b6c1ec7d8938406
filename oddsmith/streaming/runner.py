"""Run a streaming query with a `foreachBatch` sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> None:
    """Call `sink` with each micro-batch of new or updated rows and its batch ID.

    The query stops after processing all available data, unless a trigger `interval` such as
    "1 minute" is set. On restart, an unfinished batch is replayed with the same ID, so `sink` must
    be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = df.writeStream.outputMode("update").foreachBatch(sink).trigger(**trigger)
    conf = df.sparkSession.conf
    unset_keys = [key for key in STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    # A query copies the session config on start, so the original config can be restored right away.
    for key in unset_keys:
        conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        query = writer.start(checkpointLocation=checkpoint)
    finally:
        for key in unset_keys:
            conf.unset(key)
    query.awaitTermination()
