"""Additive schema evolution: new columns are allowed, type changes are not."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from sheetmill.errors import SchemaChangeError
from sheetmill.filesystem import Folder
from sheetmill.functions.cells import quoted

# Metadata-only Parquet file that defines a folder's schema, so every reader sees a column even if no data file
# contains it. Spark reads its own schema representation from the metadata key below.
SCHEMA_METADATA_FILE = "_common_metadata"
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

# Partition column for append-only tables.
LOAD_COLUMN = "_load"


def widened(existing: StructType, incoming: StructType) -> StructType:
    """Append new `incoming` columns to the `existing` schema. Raises `SchemaChangeError` if a column's type differs."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    type_changes = [
        f"{quoted(column.name)} from {existing_types[column.name.lower()]} to {column.dataType.simpleString()}"
        for column in incoming
        if existing_types.get(column.name.lower())
        not in (None, column.dataType.simpleString())
    ]
    if type_changes:
        raise SchemaChangeError("The load would change " + ", ".join(type_changes))
    return StructType(
        [
            *existing,
            *(
                column
                for column in incoming
                if column.name.lower() not in existing_types
            ),
        ]
    ).toNullable()


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of `schema`, in order, filling missing ones with null."""
    return df if df.columns == schema.names else df.to(schema)


def serialize_schema_metadata(schema: StructType) -> bytes:
    """Serialize `schema` to the contents of a `SCHEMA_METADATA_FILE`."""
    buffer = pa.BufferOutputStream()
    pq.write_metadata(
        to_arrow_schema(schema).with_metadata({_SPARK_SCHEMA_KEY: schema.json()}),
        buffer,
    )
    return buffer.getvalue().to_pybytes()


def read_schema_metadata(folder: Folder) -> StructType:
    """Read the schema from the folder's `SCHEMA_METADATA_FILE`, or return an empty schema if the file is missing."""
    if not folder.holds(SCHEMA_METADATA_FILE):
        return StructType()
    arrow_schema = pq.read_schema(pa.BufferReader(folder.read(SCHEMA_METADATA_FILE)))
    schema_json = (arrow_schema.metadata or {}).get(_SPARK_SCHEMA_KEY)
    return (
        StructType.fromJson(json.loads(schema_json))
        if schema_json
        else from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    )
