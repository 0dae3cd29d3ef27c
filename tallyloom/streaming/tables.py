"""Parquet sink tables written per micro-batch. Streams never read them back; state lives in Spark's state store.

Each batch is written to its own partition directory, so replaying it after a restart overwrites only that partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyloom.operators.cleaning import deduplicate_by_key
from tallyloom.sources import filesystem
from tallyloom.sources.formats import read_table, write_table
from tallyloom.sources.local import local_table

BATCH_COL = "stream_batch"


@dataclass(frozen=True)
class StreamTable:
    """A sink table that each micro-batch appends to. If ``keys`` is set, rows are upserted by key."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's new and updated rows. They become visible only once the write is complete."""
        write_table(batch_df, f"{self.path}/{BATCH_COL}={batch_id}")
        filesystem.write_json(self.spark, self._marker, {"last_batch": batch_id})

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        if not filesystem.exists(self.spark, self._marker):
            return local_table(self.spark, [], self.schema.toDDL())
        schema = StructType([*self.schema.fields, StructField(BATCH_COL, LongType())])
        df = read_table(self.spark, filesystem.escape_glob(self.path), schema)
        df = df.filter(
            F.col(BATCH_COL)
            <= filesystem.read_json(self.spark, self._marker)["last_batch"]
        )
        return (
            deduplicate_by_key(df, self.keys, BATCH_COL, keep="last")
            if self.keys
            else df
        ).drop(BATCH_COL)

    @property
    def _marker(self) -> str:
        return f"{self.path}/_last_batch.json"
