"""Run streaming jobs and backfill them from stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from sheetmill.filesystem import Folder
from sheetmill.operators.partitioning import open_partition_files
from sheetmill.scratch import new_scratch_path, short_lived_scratch
from sheetmill.session import is_local

# Process all available data, then stop. Use `{"processingTime": "1 minute"}` to keep a job running instead.
AVAILABLE_NOW = {"availableNow": True}

REPLAY_BATCHES = 3


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, use one state partition per core for streams started within this context.

    The state store has one partition per shuffle partition, and each writes files in every micro-batch. Spark's
    default of 200 is far too many for one machine. An explicitly configured value is left unchanged.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not is_local(spark) or spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


class StreamJob:
    """Base class for jobs that store their output and checkpoint under `root` and resume from it on restart."""

    output_mode = "append"

    def __init__(self, root: str) -> None:
        self.root = str(root).rstrip("/")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with any state managed by Spark."""
        return stream_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write the results of one micro-batch. After a crash, the batch is replayed with the same `label`."""
        raise NotImplementedError

    def start(
        self, stream_df: DataFrame, trigger: Mapping[str, object] = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the job on `stream_df`, resuming from its last checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Batch IDs reset with a new checkpoint, so include the query ID in the label.
            query_id = (
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                )
                or ""
            )
            with short_lived_scratch(batch_df.sparkSession):
                self.apply(batch_df, f"batch_{query_id[:8]}_{batch_id}")

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        with _local_state_partitions(stream_df.sparkSession):
            return (
                writer.option("checkpointLocation", f"{self.root}/_progress")
                .trigger(**trigger)
                .start()
            )


def replay(
    source_df: DataFrame,
    job_factory: Callable[[], StreamJob],
    num_batches: int = REPLAY_BATCHES,
) -> StreamJob:
    """Backfill a streaming job with all rows of a stored table, unchanged, and return the finished job.

    Rows are split randomly into `num_batches` batches and moved into an input directory one batch at a time.
    For each batch, a new job instance runs until it has caught up, as it would under a scheduler.
    """
    spark = source_df.sparkSession
    staging_dir = Folder(spark, new_scratch_path(spark, "feed"))
    batched_df = source_df.withColumn("replay_batch", floor(rand(seed=0) * num_batches))
    with open_partition_files(spark):
        batched_df.write.partitionBy("replay_batch").parquet(staging_dir / "waiting")
    input_path = staging_dir.make("inbox")
    for name in Folder(spark, staging_dir / "waiting").names():
        if name.startswith("replay_batch="):
            staging_dir.move(f"waiting/{name}", f"inbox/{name.replace('=', '-')}")
            stream_df = (
                spark.readStream.schema(source_df.schema)
                .option("recursiveFileLookup", True)
                .parquet(input_path)
            )
            job_factory().start(stream_df).awaitTermination()
    return job_factory()
