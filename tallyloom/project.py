"""Project context shared by all jobs: configuration, data catalog and output locations."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache, cached_property
from importlib import resources
from pathlib import Path
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.artifacts import Artifact
from tallyloom.sources.catalog import Catalog
from tallyloom.sources.reports import Report, Tables
from tallyloom.sources.scratch import new_scratch_path

_VARIABLE_PATTERN = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Config:
    """A project's data locations and its overrides of the packaged defaults in ``conf/``."""

    data_dir: str
    """Directory of the raw input tables; ``${data_dir}`` in the settings."""
    work_dir: str | None = None
    """Directory for all job output; ``${work_dir}``. Defaults to a new path in the shared scratch directory."""
    config_dir: str | None = None
    """Local directory of YAML files that are merged over the packaged files of the same name."""
    overrides: Mapping[str, Any] = field(default_factory=dict)
    """Settings keyed by section name that take precedence over both packaged and local files."""

    def section(self, name: str) -> dict[str, Any]:
        """Return the merged settings for ``<name>.yml``, with variables interpolated."""
        config_dirs = [
            resources.files("tallyloom") / "conf",
            *([Path(self.config_dir)] if self.config_dir else []),
        ]
        settings: dict[str, Any] = {}
        for file in (directory / f"{name}.yml" for directory in config_dirs):
            if file.is_file():
                settings = _deep_merge(
                    settings, _parse_yaml(file.read_text(encoding="utf-8"))
                )
        variables = {"data_dir": self.data_dir, "work_dir": self.work_dir}
        return _interpolate(
            _deep_merge(settings, self.overrides.get(name, {})), variables
        )


Source = str | Config
"""A job's input: a directory of raw tables or a full configuration."""


class Project:
    """A configuration bound to a Spark session."""

    def __init__(self, spark: SparkSession, source: Source):
        config = source if isinstance(source, Config) else Config(str(source))
        if config.config_dir and not Path(config.config_dir).is_dir():
            raise FileNotFoundError(
                f"There is no configuration folder {config.config_dir}"
            )
        self.spark = spark
        self.config = (
            config
            if config.work_dir
            else replace(config, work_dir=new_scratch_path(spark, "run"))
        )

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(
            self.spark,
            self.config.section("data_catalog"),
            self.config.section("credentials"),
        )

    def artifact(self, name: str) -> Artifact:
        """Return a handle for saving and loading a fitted transformer or model."""
        return Artifact(self.spark, f"{self.config.work_dir}/artifacts/{name}")

    def write_report(
        self, name: str, tables: Tables, notes: Mapping[str, Any] | None = None
    ) -> Report:
        """Write a set of named tables as the report ``name``."""
        return Report.write(self.spark, self._report_folder(name), tables, notes)

    def report(self, name: str) -> Report:
        """Open a report written by an earlier job."""
        return Report(self.spark, self._report_folder(name))

    def _report_folder(self, name: str) -> str:
        return f"{self.config.work_dir}/reports/{name}"


def load(spark: SparkSession, source: Source, key: str) -> DataFrame:
    """Load a project dataset by its catalog key."""
    return Project(spark, source).catalog.load(key)


@cache
def _parse_yaml(text: str) -> Mapping[str, Any]:
    return yaml.safe_load(text) or {}


def _deep_merge(base: Any, overrides: Any) -> Any:
    """Merge two mappings recursively. If either value is not a mapping, return ``overrides``."""
    if not (isinstance(base, Mapping) and isinstance(overrides, Mapping)):
        return overrides
    return {
        **base,
        **{key: _deep_merge(base.get(key), value) for key, value in overrides.items()},
    }


def _interpolate(node: Any, variables: Mapping[str, str | None]) -> Any:
    def resolve_variable(match: re.Match) -> str:
        if not variables.get(match[1]):
            raise ValueError(
                f"The setting {node!r} uses the unknown variable {match[1]!r}"
            )
        return variables[match[1]].rstrip("/")

    if isinstance(node, Mapping):
        return {key: _interpolate(value, variables) for key, value in node.items()}
    if isinstance(node, list):
        return [_interpolate(value, variables) for value in node]
    return (
        _VARIABLE_PATTERN.sub(resolve_variable, node) if isinstance(node, str) else node
    )
