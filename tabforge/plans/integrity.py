"""References between tables: rows whose outlet, item, category, request or
passenger is unknown, which inner joins would drop unseen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.operators.joins import unknown_references
from tabforge.sources.tables import read_table

#: Per table, the columns that refer to the column of the same name in another table.
REFERENCES = {
    "daily_sales": {"shop_id": "outlets", "item_id": "products"},
    "forecast_requests": {"shop_id": "outlets", "item_id": "products"},
    "products": {"item_category_id": "product_categories"},
    "blend_scores": {"ID": "forecast_requests"},
    "baseline_submission": {"PassengerId": "passengers_test"},
}


def _report(table: str, column: str, parent: str, measures: Sequence, source: DataFrame) -> DataFrame:
    """One row for a reference, also if ``source`` is empty."""
    names = [F.lit(v).alias(n) for n, v in
             (("table_name", table), ("column_name", column), ("parent_table", parent))]
    counted = source.agg(*[m.cast("bigint").alias(n) for n, m in
                           zip(("row_count", "orphan_rows", "orphan_keys"), measures)])
    return counted.select(*names, "*")


def key_integrity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows and unknown keys per reference.

    Every row with an unknown key is written below ``out_dir`` in the quarantine
    of its table, once per reference that it fails, with ``failed_column`` and
    ``parent_table``. A missing key counts as unknown, but not as a distinct key.
    """
    out = out_dir or storage.job_dir(spark, "key_integrity_report")
    none, parts = F.lit(0), []
    for table, references in REFERENCES.items():
        rows = read_table(spark, data_dir, table, nan_as_null=False)
        parents = {c: read_table(spark, data_dir, parent) for c, parent in references.items()}
        path = f"{out}/quarantine/{table}"
        parent_of = F.create_map(*[F.lit(x) for pair in references.items() for x in pair])
        unknown_references(rows, parents, "failed_column").withColumn(
            "parent_table", parent_of[F.col("failed_column")]
        ).write.mode("overwrite").parquet(path)
        orphans = spark.read.parquet(path)
        for column, parent in references.items():
            failed = orphans.where(F.col("failed_column") == column)
            parts.append(_report(table, column, parent, (F.count(F.lit(1)), none, none), rows))
            parts.append(_report(table, column, parent, (none, F.count(F.lit(1)), F.count_distinct(column)), failed))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.groupBy("table_name", "column_name", "parent_table").agg(
        *[F.sum(c).alias(c) for c in ("row_count", "orphan_rows", "orphan_keys")]
    )


KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{parent}' AS parent_table, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, COUNT(DISTINCT t.{column}) FILTER (WHERE p.k IS NULL) AS orphan_keys "
    f"FROM {table} t LEFT JOIN (SELECT DISTINCT {column} AS k FROM {parent}) p ON t.{column} = p.k"
    for table, references in REFERENCES.items()
    for column, parent in references.items()
)
