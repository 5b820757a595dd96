"""Base class for streaming jobs that read a directory and publish each micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ebbline.errors import SetupError
from ebbline.sources.files import Location
from ebbline.sources.versions import Version, VersionStore

# Process a backlog in bounded batches, and never skip a file because of its age.
SOURCE_OPTIONS = {"maxBytesPerTrigger": 16 * 2**30, "maxFileAge": "36500d"}

# State can outgrow the heap, so keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Maintains a versioned table from a stream of Parquet files.

    Each micro-batch is published as one version that records its batch ID. On restart, Spark
    replays the last batch; if it was already published, it isn't published again. ``folder``
    holds both the table versions and the streaming checkpoint, and must be on shared storage.
    """

    feed_schema: StructType
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.versions = VersionStore(spark, f"{folder}/table")

    @abstractmethod
    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows to publish."""

    @abstractmethod
    def publish(self, batch_df: DataFrame, version: Version) -> None:
        """Write one micro-batch of `updates` to ``version``, evaluating the batch only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the table as of the last published batch."""

    def start(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Poll ``input_dir`` every ``interval``; if omitted, process available files and stop."""
        Location(self.spark, input_dir).require("Inbox")
        stream_df = (
            self.spark.readStream.schema(self.feed_schema)
            .options(**SOURCE_OPTIONS)
            .parquet(input_dir)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.updates(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _apply_state_store_defaults(self.spark):
            checkpoint_dir = f"{self.folder}/progress/table"
            return writer.foreachBatch(self._publish_once).start(
                checkpointLocation=checkpoint_dir
            )

    def run(self, input_dir: str, interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        query = self.start(input_dir, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, history_df: DataFrame, num_splits: int = 2) -> DataFrame:
        """Replay ``history_df`` in splits, restarting the job for each, and return `result`.

        Rows are split randomly because jobs must not depend on arrival order.
        """
        input_dir = f"{self.folder}/inbox"
        for split_df in history_df.randomSplit([1.0] * num_splits, seed=0):
            split_df.write.mode("append").parquet(input_dir)
            self.run(input_dir)
        return self.result()

    def _publish_once(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_version = self.versions.latest()
        last_batch_id = latest_version.notes["batch"] if latest_version else -1
        if batch_id == last_batch_id + 1:
            with self.versions.publishing(batch=batch_id) as version:
                self.publish(batch_df, version)
        elif batch_id == last_batch_id:
            # The state store only advances if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise SetupError(
                f"The progress in {self.folder} doesn't belong to its table."
            )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_STORE_DEFAULTS`; queries copy the config on start."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
