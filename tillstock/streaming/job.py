"""Shared streaming job setup: file sources with explicit schemas, checkpointing and a sink."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstock.schemas import INVENTORY_SCHEMA, SALES_SCHEMA, to_ddl
from tillstock.session import STATE_STORE_SETTINGS, default_settings
from tillstock.sources.stored_table import StoredTable

FEED_SCHEMAS = {"sales": SALES_SCHEMA, "inventory": INVENTORY_SCHEMA}


def read_feed(
    spark: SparkSession, feed: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream of ``sales`` or ``inventory`` rows."""
    # By default Spark would ignore a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(to_ddl(FEED_SCHEMAS[feed])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for resumable streaming jobs with a checkpoint and tables under ``folder``."""

    feeds: tuple[str, ...]
    tables: Sequence[StoredTable]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per entry in ``feeds``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables idempotently."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(
        self,
        feed_folders: Mapping[str, str],
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
        vacuum: bool = False,
    ) -> StreamingQuery:
        """Process the available files and stop, or keep polling at ``trigger_interval`` if set.

        With ``vacuum``, each batch first deletes superseded files written by this job.
        Readers then have the interval between two batches to finish reading those files.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for table in self.tables if vacuum else ():
                table.retire()
            self.store(batch_df, batch_id)

        streams = [
            read_feed(self.spark, feed, feed_folders[feed], files_per_batch)
            for feed in self.feeds
        ]
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            return (
                self.changes(*streams)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(process_batch)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )
