"""A fake warehouse connector: a data source that locates its tables using the `site` and `table` options."""

from __future__ import annotations

import json
import sys
import uuid
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TableWriter(DataSourceReader, DataSourceWriter):
    def __init__(self, options: dict) -> None:
        self.folder = Path(options["site"], options["table"])
        # If `keep` is set, each task writes at most that many rows and silently drops the rest.
        self.keep = int(options["keep"]) if "keep" in options else None

    def read(self, partition):
        return (
            tuple(row)
            for part in self.folder.glob("*.rows")
            for row in json.loads(part.read_text())
        )

    def write(self, iterator):
        (self.folder / f"{uuid.uuid4().hex}.rows").write_text(
            json.dumps(list(iterator)[: self.keep])
        )
        return WriterCommitMessage()


class FakeWarehouse(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warehouse"

    def schema(self) -> StructType:
        return StructType.fromJson(
            json.loads((_TableWriter(self.options).folder / "schema").read_text())
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        return _TableWriter(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        assert not overwrite
        table_writer = _TableWriter(self.options)
        table_writer.folder.mkdir(exist_ok=True)
        (table_writer.folder / "schema").write_text(schema.json())
        return table_writer
