"""Base classes for defining ``pyspark.ml.Pipeline`` stages as dataclasses."""

import json
from dataclasses import fields

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dialworth.operators.joins import LookupTable
from dialworth.sources.filesystem import write_text


class LearningStage(Estimator):
    """An estimator whose parameters are its dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class FittedStage(Model, MLWritable, MLReadable):
    """A transformer that stores all of its state in dataclass fields.

    Fields are saved as JSON, except for tables, which may be large and are saved as Parquet. A
    saved stage does not depend on its training data.
    """

    def __post_init__(self) -> None:
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage) -> None:
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        values, tables = {}, {}
        for field in fields(self._stage):
            value = getattr(self._stage, field.name)
            if isinstance(value, DataFrame | LookupTable):
                df = value.rows if isinstance(value, LookupTable) else value
                df.write.parquet(f"{path}/{field.name}")
                tables[field.name] = {
                    "schema": df.schema.jsonValue(),
                    "n_bytes": None if df is value else value.n_bytes,
                }
            else:
                values[field.name] = value
        # A pipeline resolves each stage's reader from the "class" entry of its metadata.
        stage_class = type(self._stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "values": values,
            "tables": tables,
        }
        write_text(
            self.sparkSession, f"{path}/metadata/stage.json", json.dumps(metadata)
        )


class _StageReader(MLReader):
    def __init__(self, stage_class: type[FittedStage]) -> None:
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> FittedStage:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = {}
        for name, table in metadata["tables"].items():
            reader = self.sparkSession.read.schema(StructType.fromJson(table["schema"]))
            df = reader.parquet(f"{path}/{name}")
            tables[name] = (
                df if table["n_bytes"] is None else LookupTable(df, table["n_bytes"])
            )
        return self._stage_class(**metadata["values"], **tables)
