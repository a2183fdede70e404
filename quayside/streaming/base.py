"""File source, checkpointing and micro-batch handling shared by all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside import storage
from quayside.sources.readers import date_from_file_name
from quayside.sources.schemas import SOURCE_COLUMNS, to_ddl
from quayside.sources.sinks import DraftVersion


def read_stream(
    spark: SparkSession, folder: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` with the declared schema. Files may arrive in any order."""
    columns = SOURCE_COLUMNS[source]
    reader = spark.readStream.schema(to_ddl(columns)).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = reader.parquet(folder)
    if "file_date" in columns:
        return stream_df.withColumn(
            "file_date", F.coalesce("file_date", date_from_file_name())
        )
    return stream_df


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in ``folder``.

    Restarting a job with the same folder resumes from its checkpoint.
    """

    output_mode = "append"
    keeps_state = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream. Spark may replay the last batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self.path("_checkpoint")).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return storage.join_path(self.folder, name)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.keeps_state:
            self.process(batch_df, batch_id)
            return
        # Spark only commits state if the batch is fully consumed, so materialize it even on replay.
        staged_batch = DraftVersion(batch_df, self.path("_batch"))
        try:
            self.process(staged_batch.read(self.spark), batch_id)
        finally:
            staged_batch.discard()
