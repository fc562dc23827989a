"""Reading tables as streams, and a Parquet table that grows by a summary of every micro-batch."""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path


def append_batches(source: DataFrame, summarise: Callable[[DataFrame], DataFrame], table: str, checkpoint: str) -> None:
    """Append ``summarise(batch)`` of every available micro-batch of ``source`` to the Parquet table ``table``.

    A batch touches only its own folder, whatever the size of the table. After a stop the
    unfinished batch writes its folder again, so nothing is lost or counted twice. Readers
    merge the summaries of all batches with an aggregate.
    """
    # An empty part makes the table readable before its first batch.
    summarise(source.sparkSession.createDataFrame([], source.schema)).write.mode("overwrite").parquet(f"{table}/batch=-1")

    def sink(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    run_available(source.writeStream.foreachBatch(sink), checkpoint)


def file_stream(spark: SparkSession, folder: str, name_glob: str, schema, max_files: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` matching ``name_glob``, read as a stream."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """A table of a data folder as a stream, whether it is one file or a folder of part files."""
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if files and all(f.rstrip("/").endswith(f"/{name}.parquet") for f in files):
        return file_stream(spark, data_dir.rstrip("/"), f"{name}.parquet", schema, max_files)
    return file_stream(spark, path, "*.parquet", schema, max_files)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
