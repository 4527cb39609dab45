"""Helpers shared by the operators on documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows per Arrow table returned to Spark, so that long texts never pile up.
SLICE_ROWS = 1024
#: A key with more than one in so many rows is joined without a shuffle.
FREQUENT = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``, by Spark's own reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def column_ddl(df: DataFrame, name: str) -> str:
    """Name and type of a column, as a schema string has them."""
    return f"`{name}` {df.schema[name].dataType.simpleString()}"


def column_values(batch: pa.RecordBatch, name: str) -> list:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def with_plain_names(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with all columns but ``needed`` named c0, c1, ... by their place, so
    that none can clash with a column that an operator adds for itself."""
    return docs.toDF(*[c if c in needed else f"c{i}" for i, c in enumerate(docs.columns)])


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``. Memory that earlier batches used
    goes back to the system, as Spark's Python workers live on for later stages."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def with_text(docs: DataFrame, rewrite: Callable[[list], list]) -> DataFrame:
    """``docs`` with every text replaced; all other columns pass through.

    ``rewrite`` takes the texts of a few rows (None for a null) and returns as
    many new ones.
    """
    def rewritten(batches):
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            kind = batch.schema.field(at).type
            new = pa.array(rewrite(batch.column(at).to_pylist()), type=kind)
            yield pa.RecordBatch.from_arrays(
                [new if i == at else batch.column(i) for i in range(batch.num_columns)], schema=batch.schema
            )

    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema.fields])
    return docs.mapInArrow(rewritten, schema)


def with_values_per_key(rows: DataFrame, values: DataFrame, key: str, copies: str) -> DataFrame:
    """``rows`` with the other columns of ``values``, which holds one row for each
    value of ``key``, null included, and the number of its rows in ``copies``.

    A key may hold most of the rows. Those with more than one row in ``FREQUENT``
    are fewer than ``FREQUENT``, so their values are broadcast and their rows stay
    in place; only the rows of rare keys are shuffled. ``rows`` is read twice.
    """
    total = values.agg(F.sum(copies)).first()[0] or 0
    values = values.select(F.col(key).alias("_key"), *[c for c in values.columns if c != key])
    often = F.col(copies) * FREQUENT > total
    frequent, rare = F.broadcast(values.where(often)), values.where(~often)
    same = rows[key].eqNullSafe(F.col("_key"))
    joined = rows.join(frequent, same).unionByName(
        rows.join(frequent.select("_key"), same, "left_anti").join(rare, same)
    )
    return joined.drop("_key", copies)
