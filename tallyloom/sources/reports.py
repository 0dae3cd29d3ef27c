"""Read and write reports, which are collections of named tables stored in one directory."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.session import run_concurrently
from tallyloom.sources import filesystem
from tallyloom.sources.formats import read_table, write_table

Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]

MANIFEST_FILE = "report.json"


class Report:
    """A stored report. ``report["name"]`` reads one of its tables."""

    def __init__(self, spark: SparkSession, folder: str):
        manifest = filesystem.read_json(spark, f"{folder}/{MANIFEST_FILE}")
        if not manifest["complete"]:
            raise FileNotFoundError(
                f"The report in {folder} is incomplete; run its job again"
            )
        self._spark = spark
        self._schemas = manifest["tables"]
        self.folder = folder
        self.notes = manifest["notes"]

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Tables,
        notes: Mapping[str, Any] | None = None,
    ) -> "Report":
        """Write all tables concurrently, then write a manifest that stores ``notes`` and marks the report complete.

        Tables are written as Parquet unless their name ends in ``.csv``. If building a table triggers Spark
        actions, pass it as a callable so that those actions also run concurrently.
        """

        def save_table(name: str) -> dict:
            table = tables[name]
            df = table if isinstance(table, DataFrame) else table()
            write_table(df, _table_path(folder, name))
            return df.schema.jsonValue()

        manifest_path = f"{folder}/{MANIFEST_FILE}"
        filesystem.write_json(spark, manifest_path, {"complete": False})
        schemas = dict(
            zip(
                tables,
                run_concurrently(spark, [partial(save_table, name) for name in tables]),
            )
        )
        filesystem.write_json(
            spark,
            manifest_path,
            {"complete": True, "tables": schemas, "notes": notes or {}},
        )
        return cls(spark, folder)

    @property
    def names(self) -> list[str]:
        return list(self._schemas)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._schemas:
            raise KeyError(f"The report has no table {name!r}; it has {self.names}")
        schema = StructType.fromJson(self._schemas[name])
        return read_table(
            self._spark, filesystem.escape_glob(_table_path(self.folder, name)), schema
        )


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}" if name.endswith(".csv") else f"{folder}/{name}.parquet"
