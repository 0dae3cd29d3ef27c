"""Data catalog: jobs reference datasets by key, and the catalog resolves their storage location and format."""

import re
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.choices import require_choice
from tallyloom.session import run_concurrently, get_shuffle_partitions, with_settings
from tallyloom.sources import filesystem
from tallyloom.sources.deliveries import read_input_files
from tallyloom.sources.formats import (
    Options,
    infer_format,
    read_table,
    write_partitions,
    write_table,
)
from tallyloom.sources.tables import (
    BucketSpec,
    read_bucketed,
    register_table,
    read_bucket_spec,
    write_bucketed,
)

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w*)\}")
_PARTITION_DIRS_PATTERN = re.compile(r"(/(\w+)=\{\2\})+$")
# Only the V2 Parquet source pushes counts down to the footers. It doesn't support bucketing, so use it only for counts.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class Dataset:
    """A data catalog entry."""

    uri: str
    """Path or glob pattern, with optional ``{name}`` placeholders. The extension determines the format."""
    schema: str | None = None
    """Schema as a DDL string. Avoids a schema inference pass and pins the types."""
    delivered: bool = False
    """True for read-only files produced by an external system."""
    table: str | None = None
    """The ``namespace.table`` under which the dataset is registered."""
    bucket_by: Sequence[str] = ()
    """Columns to bucket and sort a Parquet dataset by, so that joins on them avoid shuffling it."""
    n_buckets: int | None = None
    """Bucket count. Defaults to the count requested by the saving job, then to its session's shuffle partitions."""
    packed_shuffle: bool = False
    """True to shuffle rows into buckets as compressed columnar batches, which is more efficient for wide rows."""
    drop: Sequence[str] = ()
    """Columns to drop on load, such as the index column written by pandas."""
    credential_id: str | None = None
    """An entry in ``credentials.yml`` with the ``access_key`` and ``secret_key`` for an S3 bucket."""
    load: Options = field(default_factory=dict)
    save: Options = field(default_factory=dict)
    """Options for Spark's reader and writer."""

    def __post_init__(self) -> None:
        if self.bucket_by and (
            self.delivered
            or self.partition_columns
            or infer_format(self.uri) != "parquet"
        ):
            raise ValueError(
                f"Only a saved Parquet dataset without partition folders has buckets, unlike {self.uri}"
            )

    @property
    def root(self) -> str:
        """The URI without its trailing ``name={name}`` partition directories."""
        return _PARTITION_DIRS_PATTERN.sub("", self.uri)

    @property
    def partition_columns(self) -> list[str]:
        return _PLACEHOLDER_PATTERN.findall(self.uri.removeprefix(self.root))

    @property
    def struct(self) -> StructType | None:
        return StructType.fromDDL(self.schema) if self.schema else None


def fill_template(template: str, arguments: Mapping[str, Any]) -> str:
    """Substitute the ``{name}`` placeholders in a path. Raise on missing arguments and warn about unused ones."""
    placeholders = set(_PLACEHOLDER_PATTERN.findall(template))
    if "" in placeholders:
        raise ValueError(f"A placeholder in {template} has no name")
    if missing := sorted(placeholders - set(arguments)):
        raise ValueError(f"{template} needs the arguments {missing}")
    if extra := sorted(set(arguments) - placeholders):
        warnings.warn(
            f"Ignoring the arguments {extra}, which {template} doesn't use",
            stacklevel=2,
        )
    return _PLACEHOLDER_PATTERN.sub(lambda match: str(arguments[match[1]]), template)


def _flatten_datasets(
    tree: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, Dataset]]:
    for name, node in tree.items():
        if "uri" in node:
            yield prefix + name, Dataset(**node)
        else:
            yield from _flatten_datasets(node, f"{prefix}{name}/")


class Catalog:
    """Loads and saves the datasets in a data catalog. Nested entries get keys such as ``raw/orders``."""

    def __init__(
        self,
        spark: SparkSession,
        config: Mapping[str, Any],
        credentials: Mapping[str, Any] | None = None,
    ):
        self._spark = spark
        self._datasets = dict(_flatten_datasets(config["datasets"]))
        self._warehouse = config.get("warehouse") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        self._credentials = credentials or {}

    def keys(self, containing: str = "") -> list[str]:
        """Return the dataset keys that contain the given substring, in catalog order."""
        return [key for key in self._datasets if containing in key]

    def dataset(self, key: str) -> Dataset:
        """Return the entry for ``key``. An unknown key raises an error listing the valid keys."""
        require_choice("dataset", key, self._datasets)
        return self._datasets[key]

    def load(self, key: str, skip: bool = False, **arguments: Any) -> DataFrame:
        """Read a dataset. ``arguments`` fill its path template and may be glob patterns such as ``*``.

        External files matched by a glob are read with ``read_input_files``, which receives ``skip``.
        Raises ``FileNotFoundError`` if the dataset is missing or its last write did not complete.
        """
        dataset = self.dataset(key)
        path = self._locate(dataset, dataset.uri, arguments)
        if not dataset.delivered:
            self._require_complete(key, path)
        elif not filesystem.count_glob_matches(self._spark, path):
            raise FileNotFoundError(f"No file of the dataset {key!r} matches {path}")
        elif any(wildcard in path for wildcard in "*?[{"):
            return read_input_files(
                self._spark, path, dataset.struct, dataset.load, skip
            ).drop(*dataset.drop)
        if dataset.bucket_by:
            return read_bucketed(self._spark, path, self._warehouse).drop(*dataset.drop)
        options = dict(dataset.load)
        if dataset.partition_columns:
            options["basePath"] = dataset.root.format(**arguments)
        if dataset.delivered and infer_format(path) == "csv":
            # Disable multiline records so that Spark can split a large file across tasks.
            options = {"multiLine": False, "lineSep": None, "nullValue": None} | options
        return read_table(self._spark, path, dataset.schema, options).drop(
            *dataset.drop
        )

    def save(
        self, df: DataFrame, key: str, n_buckets: int | None = None, **arguments: Any
    ) -> DataFrame:
        """Write ``df`` to the path resolved from ``arguments``, overwriting only that path, and read it back.

        ``n_buckets`` applies to bucketed datasets whose catalog entry doesn't set a bucket count.
        """
        dataset = self._writable(key)
        path = self._locate(dataset, dataset.uri, arguments)
        if dataset.bucket_by:
            bucket_spec = BucketSpec(
                dataset.bucket_by,
                dataset.n_buckets or n_buckets or get_shuffle_partitions(self._spark),
            )
            write_bucketed(
                df,
                path,
                bucket_spec,
                self._warehouse,
                dataset.save,
                dataset.packed_shuffle,
            )
            return read_bucketed(self._spark, path, self._warehouse)
        output_df = df.drop(*dataset.partition_columns)
        write_table(output_df, path, dataset.save)
        return read_table(
            self._spark, filesystem.escape_glob(path), output_df.schema, dataset.load
        )

    def n_rows(self, key: str, **arguments: Any) -> int:
        """Return a dataset's row count. Saved Parquet datasets are counted from footer metadata, without a scan."""
        dataset = self.dataset(key)
        if dataset.delivered or infer_format(dataset.uri) != "parquet":
            return self.load(key, **arguments).count()
        path = self._locate(dataset, dataset.uri, arguments)
        self._require_complete(key, path)
        return read_table(
            self._counting_session, path, StructType(), dataset.load
        ).count()

    def n_buckets(self, key: str, **arguments: Any) -> int | None:
        """Return a stored dataset's bucket count, or None if it isn't bucketed."""
        dataset = self.dataset(key)
        path = self._locate(dataset, dataset.uri, arguments)
        return (
            read_bucket_spec(self._spark, path).n_buckets if dataset.bucket_by else None
        )

    def save_all(
        self, tables: Mapping[str, DataFrame], n_buckets: int | None = None
    ) -> dict[str, DataFrame]:
        """Save multiple datasets concurrently."""
        save_tasks = [
            partial(self.save, df, key, n_buckets) for key, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self._spark, save_tasks)))

    def save_partitions(self, df: DataFrame, key: str, **arguments: Any) -> None:
        """Write ``df`` in a single job, partitioned by the ``name={name}`` columns in the dataset's path."""
        dataset = self._writable(key)
        if not dataset.partition_columns:
            raise ValueError(
                f"The path of {key!r} doesn't end in name={{name}} folders"
            )
        root = self._locate(dataset, dataset.root, arguments)
        write_partitions(df, root, dataset.partition_columns, dataset.save)

    def table(self, key: str) -> DataFrame:
        """Register a Parquet dataset in the session catalog and read it by table name."""
        dataset = self.dataset(key)
        path = self._locate(dataset, dataset.uri, {})
        if not dataset.table or infer_format(path) != "parquet":
            raise ValueError(
                f"The dataset {key!r} is not a Parquet dataset with a table name"
            )
        if not dataset.delivered:
            self._require_complete(key, path)
        return register_table(
            self._spark, dataset.table, path, dataset.struct, self._warehouse
        )

    @cached_property
    def _counting_session(self) -> SparkSession:
        return with_settings(self._spark, _AGGREGATE_PUSHDOWN_SETTINGS)

    def _writable(self, key: str) -> Dataset:
        dataset = self.dataset(key)
        if dataset.delivered:
            raise ValueError(
                f"The dataset {key!r} is delivered by another system and can't be saved"
            )
        return dataset

    def _locate(
        self, dataset: Dataset, template: str, arguments: Mapping[str, Any]
    ) -> str:
        path = fill_template(template, arguments)
        infer_format(path)
        if dataset.credential_id:
            self._sign_in(path, dataset.credential_id)
        return path

    def _sign_in(self, path: str, credential_id: str) -> None:
        parsed_uri = urlparse(path)
        if parsed_uri.scheme != "s3a":
            raise ValueError(f"Credentials apply to s3a:// paths only, not to {path}")
        require_choice("credential", credential_id, self._credentials)
        secret = self._credentials[credential_id]
        prefix = f"fs.s3a.bucket.{parsed_uri.netloc}"
        s3_settings = {
            f"{prefix}.access.key": secret["access_key"],
            f"{prefix}.secret.key": secret["secret_key"],
        }
        filesystem.configure(self._spark, s3_settings)

    def _require_complete(self, key: str, path: str) -> None:
        def count_matches(suffix: str) -> int:
            return filesystem.count_glob_matches(self._spark, path + suffix)

        n_dirs = count_matches("")
        if not n_dirs:
            raise FileNotFoundError(
                f"The dataset {key!r} is not stored at {path}; run its job first"
            )
        # Partition directories are committed by a directory rename and have no success marker of their own.
        if self.dataset(key).partition_columns:
            is_complete = not count_matches("/_temporary")
        else:
            is_complete = count_matches(f"/{filesystem.SUCCESS_MARKER}") == n_dirs
        if not is_complete:
            raise FileNotFoundError(
                f"The dataset {key!r} at {path} is incomplete; run its job again"
            )
