"""Bucketed Parquet folders, registered as external tables because Spark only tracks bucketing in its catalog."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from sheetmill.filesystem import Folder
from sheetmill.operators.partitioning import is_small


def _table_name(folder: Folder) -> str:
    return f"spark_catalog.default.sheetmill_{hashlib.sha256(folder.qualified().encode()).hexdigest()[:24]}"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing layout: each `partition` has `count` buckets, with rows hashed and sorted by `columns`."""

    partition: str
    columns: tuple[str, ...]
    count: int

    def write(
        self, rows: DataFrame, folder: Folder, options: Mapping[str, str]
    ) -> None:
        """Write a new folder with one file per partition and bucket, so large partitions are written in parallel."""
        file_keys = self.partition, pmod(F.hash(*self.columns), lit(self.count))
        # Spark would otherwise write a small table's many files in only a few tasks, where file-open overhead dominates.
        repartitioned_df = (
            rows.repartition(self.count, *self.columns)
            if is_small(rows)
            else rows.repartition(*file_keys)
        )
        writer = (
            repartitioned_df.write.partitionBy(self.partition)
            .bucketBy(self.count, *self.columns)
            .sortBy(*self.columns)
        )
        writer.saveAsTable(_table_name(folder), "parquet", path=folder.uri(), **options)
        # Dropping an external table does not delete its data files.
        rows.sparkSession.sql(f"DROP TABLE {_table_name(folder)}")

    def read(self, spark: SparkSession, folder: Folder, schema: str) -> DataFrame:
        """Read the folder as a bucketed table, so joins on `columns` do not need to shuffle it."""
        table_name = f"{_table_name(folder)}_{self.count}"
        columns = ", ".join(self.columns)
        location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema}) USING parquet PARTITIONED BY ({self.partition}) "
            f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {self.count} BUCKETS LOCATION '{location}'"
        )
        spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
        return spark.table(table_name)
