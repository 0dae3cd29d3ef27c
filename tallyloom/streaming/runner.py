"""Run a streaming query whose output tables and checkpoint share one directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.streaming.tables import StreamTable


@dataclass(frozen=True)
class StreamSettings:
    """Settings loaded from ``streaming.yml``."""

    max_files_per_batch: int = 1000
    interval: str | None = None
    """Trigger interval, such as '5 minutes'. If unset, the job processes all available data and stops."""


@dataclass(frozen=True)
class StreamRun:
    """A streaming job's output tables and checkpoint. Reuse the same ``folder`` to resume from the checkpoint."""

    spark: SparkSession
    folder: str
    settings: StreamSettings = StreamSettings()

    def files(self, path: str, schema: StructType | str) -> DataFrame:
        """Read a directory of Parquet files as a stream, regardless of file age."""
        options = {
            "maxFilesPerTrigger": self.settings.max_files_per_batch,
            "maxFileAge": "36500d",
        }
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def table(
        self, name: str, schema: StructType, keys: Sequence[str] = ()
    ) -> StreamTable:
        """Return the job's output table with the given name."""
        return StreamTable(self.spark, f"{self.folder}/{name}.parquet", schema, keys)

    def upsert(self, updates: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Upsert a stateful stream's updates into a keyed table, and return the table once the query terminates."""
        table = self.table(name, updates.schema, keys)
        self.process(updates, table.write, output_mode="update")
        return table.read()

    def process(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``batch_fn`` with each micro-batch and its batch ID, blocking until the query terminates."""
        interval = self.settings.interval
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        writer.foreachBatch(batch_fn).start().awaitTermination()
