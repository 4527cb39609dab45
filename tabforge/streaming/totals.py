"""Running totals of a stream as plain Parquet, one folder per micro-batch.

A streaming aggregate in update mode gives every micro-batch the new totals of the
keys that changed in it. Each batch is written to a folder named by its id, which a
replay overwrites, and the current total of a key is the one of its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.storage import path_exists


def write_totals(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for changed totals."""
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_totals(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current row of every key, NULL keys included; no rows before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())])).parquet(path)
    values = F.struct(*[f.name for f in schema.fields if f.name not in keys])
    return stored.groupBy(*keys).agg(F.max_by(values, "batch").alias("latest")).select(*keys, "latest.*").select(*schema.names)
