"""Base class and adapters for using fitted steps as ``pyspark.ml.Pipeline`` stages."""

from collections.abc import Callable
from dataclasses import dataclass, fields
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.formats import read_table, write_table

# ``PipelineModel.load`` reads a stage's class name from this path.
_METADATA_PATH = "metadata/part-00000"


@dataclass(eq=False)
class FittedStep(Transformer, MLWritable, MLReadable):
    """A transformer that stores its fitted state in dataclass fields.

    ``save`` writes DataFrame fields as Parquet and all other fields as JSON; ``load`` restores the step.
    """

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader(cls)


class FunctionEstimator(Estimator):
    """A pipeline stage that wraps a fit function, e.g. ``FunctionEstimator(Scaling.standard, columns)``."""

    def __init__(self, function: Callable[..., Transformer], *args: Any, **kwargs: Any):
        super().__init__()
        self._function = function
        self._args = args
        self._kwargs = kwargs

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self._function(dataset, *self._args, **self._kwargs)


class FunctionTransformer(Transformer):
    """A pipeline stage that applies a stateless function to a DataFrame."""

    def __init__(self, function: Callable[[DataFrame], DataFrame]):
        super().__init__()
        self._function = function

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._function(dataset)


class _StepWriter(MLWriter):
    def __init__(self, step: FittedStep):
        super().__init__()
        self._step = step

    def saveImpl(self, path: str) -> None:
        state, schemas = {}, {}
        for field in fields(self._step):
            value = getattr(self._step, field.name)
            if isinstance(value, DataFrame):
                write_table(value, f"{path}/{field.name}.parquet")
                schemas[field.name] = value.schema.jsonValue()
            else:
                state[field.name] = value
        step_cls = type(self._step)
        # Write the metadata last so that a partially written step can't be loaded.
        metadata = {
            "class": f"{step_cls.__module__}.{step_cls.__name__}",
            "state": state,
            "tables": schemas,
        }
        filesystem.write_json(self.sparkSession, f"{path}/{_METADATA_PATH}", metadata)


class _StepReader(MLReader):
    def __init__(self, kind: type[FittedStep]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> FittedStep:
        metadata = filesystem.read_json(self.sparkSession, f"{path}/{_METADATA_PATH}")
        tables = {
            name: read_table(
                self.sparkSession, f"{path}/{name}.parquet", StructType.fromJson(schema)
            )
            for name, schema in metadata["tables"].items()
        }
        return self._kind(**metadata["state"], **tables)
