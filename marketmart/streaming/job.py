"""Base class and shared settings for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Without a watermark, state grows with the number of keys. RocksDB keeps it on disk instead of on the heap, and
# changelog checkpointing writes only each batch's changes. Row count tracking is off as it costs a read per write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one folder and resumes from it on restart.

    Spark replays the uncommitted micro-batch after a failure, so ``store`` must be idempotent. The number of state
    store partitions is fixed by the session's shuffle partition count when the stream first starts.
    """

    # Names of the exports whose feeds are passed to ``transform``, in argument order.
    exports: tuple[str, ...]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *feeds: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input feeds."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a query that processes available data and stops, or triggers at interval ``every`` (``1 minute``)."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*feeds)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _apply_default_settings(self.spark, STATE_STORE_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self.store)
                .start()
            )

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*feeds).awaitTermination()
        return self.result()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A streaming query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
