"""Start, stop and resume streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starledger.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_settings,
    get_shuffle_partitions,
)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# State is unbounded, so keep it on disk. These defaults apply unless the session sets a state store provider.
STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config at startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    state_settings = (
        STATE_SETTINGS if spark.conf.get(STATE_STORE_SETTING, None) is None else {}
    )
    return {
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
        **state_settings,
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch and read the output.

    `store` receives a micro-batch and its 1-based step number. After a failure, Spark replays the
    same batch with the same number, so idempotent writes per step give exactly-once semantics.
    Checkpoints are stored under `folder`; a job recreated with the same folder resumes from them.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering every `interval` until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        spark = self.stream.sparkSession
        writer = self.stream.writeStream.foreachBatch(self._store_batch).outputMode(
            self.output_mode
        )
        with _QUERY_START_LOCK, session_settings(spark, _stream_settings(spark)):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams, but the downstream joins need it.
        with session_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.store(batch, batch_id + 1)
