"""Parsing registry lines as they arrive, with Structured Streaming.

New registry line tables (``file, line_no, line``) land as Parquet files in a
folder. Each micro-batch is parsed with the batch parser, because the parser
joins every record to its file's header, which is a join within one batch and
needs no streaming state. Every landed Parquet file must therefore hold whole
registry files (header and records together).

Output is exactly-once without deleting anything: each batch is written to its
own folder, ``batch_id=<n>/attempt=<uuid>``, and a batch whose earlier attempt
finished (its ``_SUCCESS`` marker exists) is skipped when the stream retries it.
``read_parsed_registry`` reads one finished attempt per batch, so the files of
an attempt that failed half-way are never read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regiostat.config import REGISTRY_COLUMNS, ModelConfig
from regiostat.sources.registry import parse_registry
from regiostat.sources.schemas import LEVEL_FLAGS, REGISTRY_LINES


def registry_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of the registry line tables landing under ``source``."""
    reader = spark.readStream.schema(REGISTRY_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _finished_attempts(spark: SparkSession, folder: str) -> list[str]:
    """The attempt folders under ``folder`` whose write finished, by name; lists names only."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        status.getPath().toString()
        for status in fs.listStatus(path)
        if status.isDirectory()
        and status.getPath().getName().startswith("attempt=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    )


def _finished(spark: SparkSession, folder: str) -> bool:
    return bool(_finished_attempts(spark, folder))


def parsed_registry_schema(config: ModelConfig = ModelConfig()) -> T.StructType:
    """Columns the registry parser writes: the line's file and number, then every field as text."""
    names = [name for _, name in REGISTRY_COLUMNS] + list(LEVEL_FLAGS[: len(config.levels)])
    return T.StructType(
        [REGISTRY_LINES["file"], REGISTRY_LINES["line_no"]] + [T.StructField(n, T.StringType()) for n in names]
    )


def read_parsed_registry(spark: SparkSession, target: str, config: ModelConfig = ModelConfig()) -> DataFrame:
    """The records a registry stream wrote under ``target``: one finished attempt per batch.

    Only folder names are listed on the driver (one per batch); the records
    themselves are read by the executors.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = (
        [s.getPath().toString() for s in fs.listStatus(root) if s.getPath().getName().startswith("batch_id=")]
        if fs.exists(root)
        else []
    )
    paths = [attempts[0] for attempts in (_finished_attempts(spark, b) for b in sorted(batches)) if attempts]
    schema = parsed_registry_schema(config)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def parse_registry_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_location: str,
    config: ModelConfig = ModelConfig(),
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts a stream that parses landing registry lines into Parquet records under ``target``.

    With ``available_now`` the stream processes what has landed and stops;
    ``max_files_per_trigger`` bounds the landed files one micro-batch takes.
    ``checkpoint_location`` must be a folder shared by the cluster.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_folder = f"{target.rstrip('/')}/batch_id={batch_id}"
        if _finished(spark, batch_folder):
            return
        parse_registry(batch, config).write.mode("errorifexists").parquet(f"{batch_folder}/attempt={uuid.uuid4().hex}")

    writer = (
        registry_line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
