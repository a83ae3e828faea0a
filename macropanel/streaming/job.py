"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from macropanel.session import STATE_OPTIONS, with_defaults
from macropanel.sinks.batches import AtomicBatchStore


class StreamJob(ABC):
    """Base class for jobs that transform a stream, commit each micro-batch and expose the result."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.output = AtomicBatchStore(spark, f"{folder}/output")

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply the job's transformation to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one transformed micro-batch to ``self.output`` under its batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job runs."""

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.is_committed(batch_id):
            # Spark replays a batch if the job stopped between our commit and its own. The batch
            # must still be evaluated so that the state store advances.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background with any trigger, such as ``processingTime="1 minute"``.

        State is kept in RocksDB unless the session already configures a state store provider.
        """
        writer = self.plan(stream).writeStream.foreachBatch(self._store_once)
        if trigger:
            writer = writer.trigger(**trigger)
        checkpoint_dir = f"{self.folder}/checkpoint"
        with with_defaults(stream.sparkSession, STATE_OPTIONS):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=checkpoint_dir
            )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()


class SummaryJob(StreamJob):
    """Base class for jobs whose result is small enough to rewrite in full after every batch."""

    output_mode = "complete"
    schema: str

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.output.commit(batch_id, {"result": batch_df})

    def result(self) -> DataFrame:
        return self.output.read_last("result", self.schema)
