"""Streaming reads of extracts."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shipshape.sources.schemas import EXTRACT_SCHEMAS


def stream_extract(spark: SparkSession, table: str, location: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an extract's files with its declared schema.

    ``location`` is a folder that files land in, or a single ``.parquet``
    file (read through a one-file pattern, since a file stream watches a
    folder).  Files are taken in arrival order; ``max_files_per_trigger``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if location.endswith(".parquet"):
        folder, name = os.path.split(location.rstrip("/"))
        pattern = os.path.join(folder, name[:-1] + "[" + name[-1] + "]")
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(location)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored Parquet table can be read at ``path`` (any file
    system Spark can reach)."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def run(writer, every: str | None = None):
    """Start a configured stream writer.  Without ``every`` it processes the
    files available now and returns when done (``None``); with ``every``
    (a processing-time interval such as '1 minute') it keeps running and the
    ``StreamingQuery`` is returned for the caller to manage."""
    if every:
        return writer.trigger(processingTime=every).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None
