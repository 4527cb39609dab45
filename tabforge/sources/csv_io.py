"""Headed CSV reader and writer that keep text exactly.

Quotes inside fields are doubled (the RFC 4180 convention, not backslash
escapes), blanks are never trimmed on write, an empty unquoted field is NULL
and an empty quoted field is the empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.storage import cut_lineage

_COMMON = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}
# An unquoted empty field carries no value; with the NUL character as the NULL
# marker, only such fields read as NULL and a quoted "" stays the empty string.
_EXACT_TEXT = {"nullValue": "\u0000", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema (no inference).

    ``multiline=True`` allows line breaks inside quoted fields at the cost of
    reading each file in one task.
    """
    return (
        spark.read.options(**_COMMON)
        .option("mode", "FAILFAST")
        .option("multiLine", str(multiline).lower())
        .options(**_EXACT_TEXT)
        .schema(schema)
        .csv(path)
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType, quarantine_dir: str,
             strict: bool = False, multiline: bool = False) -> DataFrame:
    """Load a headed CSV delivery of which some records may be damaged.

    A record is damaged if it has not exactly the fields of ``schema``, or one that
    its type can't hold. The result has all records: sound ones with their fields and
    ``raw`` NULL, damaged ones with their text in ``raw`` and no fields. Damaged
    records are also written to ``quarantine_dir``, replacing those of an earlier
    load. ``strict=True`` fails on the first damaged record instead.
    """
    if strict:
        return read_csv(spark, path, schema, multiline).withColumn("raw", F.lit(None).cast("string"))
    with_raw = T.StructType([*(T.StructField(f.name, f.dataType) for f in schema.fields), T.StructField("raw", T.StringType())])
    records = (
        spark.read.options(**_COMMON, **_EXACT_TEXT, mode="PERMISSIVE", columnNameOfCorruptRecord="raw")
        .option("multiLine", str(multiline).lower()).schema(with_raw).csv(path)
    )
    # Damage is only noticed while all columns are parsed, so the records are parsed once and kept.
    records = cut_lineage(records, "csv-records")
    records.where(F.col("raw").isNotNull()).select("raw").write.mode("overwrite").parquet(quarantine_dir)
    return records.select(*[F.when(F.col("raw").isNull(), F.col(f.name)).alias(f.name) for f in schema.fields], "raw")


def write_csv(df: DataFrame, path: str, inputs: tuple[str, ...] = ()) -> None:
    """Write headed CSV to ``path``, replacing an earlier output there.

    Refuses a target that is one of ``inputs`` or lies above one of them, so
    an output can never overwrite the data it was computed from.
    """
    target = path.rstrip("/")
    for src in inputs:
        s = src.rstrip("/")
        if s == target or s.startswith(target + "/"):
            raise ValueError(f"output {path} would overwrite input {src}")
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
