"""Streaming sources and sinks that restart without losing or duplicating data."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from musterkit.storage import VersionPublisher, latest_version

POLL_SECONDS = 1


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger, batch size and retention settings for a streaming job.

    Without an ``interval``, the job processes all available input and returns, which suits
    scheduled runs. With one, such as ``"1 minute"``, it runs until stopped. A job that publishes a
    version per micro-batch retains the latest ``keep_versions`` versions from the current run.
    """

    interval: str | None = None
    files_per_batch: int = 1_000
    keep_versions: int = 10


def read_stream(
    spark: SparkSession, path: str, schema: StructType, settings: TriggerSettings
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    parent, _, name = path.rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", settings.files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    # The file source only accepts a single file when the path is a glob pattern.
    return reader.parquet(f"{parent or '.'}/{{{name}}}")


def deduplicate_stream(
    stream_df: DataFrame, key: str, pre_deduplicate: bool = True
) -> DataFrame:
    """Deduplicate a stream by key. There is no watermark, so every key stays in state.

    Streaming deduplication has no map-side step, so all rows for a hot key would be shuffled to
    one task. ``pre_deduplicate`` drops duplicates within each Arrow batch before the shuffle. If
    there are no hot keys, disable it to keep the rows in the JVM.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    input_df = (
        stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
        if pre_deduplicate
        else stream_df
    )
    return input_df.dropDuplicates([key])


def _run_streaming_queries(
    writers: Mapping[str, DataStreamWriter], output_dir: str, settings: TriggerSettings
) -> None:
    """Run the queries concurrently with separate checkpoints. If one fails, stop them all."""
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            checkpoint_dir = f"{output_dir}/checkpoints/{name}"
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
            )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]


def append_to_tables(
    streams: Mapping[str, DataFrame], output_dir: str, settings: TriggerSettings
) -> dict[str, DataFrame]:
    """Append each stream to the Parquet table of the same name and return the written tables.

    The file sink commits each batch's files to its metadata log, so Spark reads each row
    exactly once.
    """
    writers = {
        name: stream_df.writeStream.format("parquet").option(
            "path", f"{output_dir}/{name}"
        )
        for name, stream_df in streams.items()
    }
    _run_streaming_queries(writers, output_dir, settings)
    return {
        name: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
            f"{output_dir}/{name}"
        )
        for name, stream_df in streams.items()
    }


def publish_snapshots(
    agg_df: DataFrame,
    name: str,
    output_dir: str,
    settings: TriggerSettings,
    filter_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Publish a snapshot of a streaming aggregate after each micro-batch and return the latest.

    There is no watermark, so late data is always counted. A batch replayed after a restart starts
    from the checkpointed state and publishes the same totals. ``filter_rows`` selects which rows
    of the aggregate to publish.
    """
    spark = agg_df.sparkSession
    table_dir = f"{output_dir}/{name}"
    publisher = VersionPublisher(spark, table_dir, settings.keep_versions)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        publisher.publish(filter_rows(batch_df).write.parquet)

    _run_streaming_queries(
        {name: agg_df.writeStream.outputMode("complete").foreachBatch(publish_batch)},
        output_dir,
        settings,
    )
    latest_path = latest_version(spark, table_dir)
    if latest_path is None:
        return spark.createDataFrame([], agg_df.schema)
    return spark.read.schema(agg_df.schema).parquet(latest_path)
