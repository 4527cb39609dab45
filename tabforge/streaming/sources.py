"""Streaming reads of stored tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tabforge.storage import is_folder, path_exists
from tabforge.sources.tables import SCHEMAS, nan_to_null, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` in arrival (modification) order.

    A table stored as one Parquet file is streamed from its folder with a
    file-name filter; a folder of part files is streamed as a whole. Each
    file's rows keep their stored order, which for the sales feed is load
    order.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_exists(spark, path) and not is_folder(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return nan_to_null(reader.parquet(path))
