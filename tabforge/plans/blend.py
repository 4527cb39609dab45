"""Blending stored model forecasts: correlation tiers, nested weights, submission.

The stored forecasts are one row per request with one column per model. The
correlation analysis informs which models to weight; the weights themselves
are fixed parameters (``tabforge.functions.forecast.BLEND_WEIGHTS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge import storage
from tabforge.functions.forecast import clip, column_weights, weighted_blend
from tabforge.operators.correlation import correlation_matrix, correlation_tiers, mean_correlation
from tabforge.sources.csv_io import read_csv, write_csv
from tabforge.sources.tables import read_table, table_path

FORECAST_COLUMNS = [f"p{k}" for k in range(10)]
SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("ID", T.LongType()), T.StructField("item_cnt_month", T.DoubleType())]
)


def blend(scores: DataFrame) -> DataFrame:
    """One blended, non-negative forecast per scored request (NULL if any input is)."""
    return scores.select("ID", weighted_blend().alias("item_cnt_month"))


def tiers(scores: DataFrame) -> DataFrame:
    return correlation_tiers(mean_correlation(correlation_matrix(scores, FORECAST_COLUMNS)))


def coverage(submission: DataFrame, requests: DataFrame, key: str = "ID", value: str = "item_cnt_month") -> DataFrame:
    """Missing, unknown, repeated, NULL-valued and negative forecasts of a submission.

    One full outer join of the submission's per-id counts with the request
    ids, then one aggregate.
    """
    per_id = submission.groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col(value).isNull()).alias("nulls"),
        F.count_if(F.col(value) < 0).alias("negatives"),
    )
    req = requests.groupBy(key).agg(F.count(F.lit(1)).alias("requested"))
    both = per_id.join(req, key, "full_outer")
    report = both.agg(
        F.coalesce(F.sum("requested"), F.lit(0)).alias("requests"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("submitted"),
        F.count_if(F.col("copies").isNull() & F.col("requested").isNotNull()).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("requested").isNull(), F.col("copies"))), F.lit(0)).alias("unknown"),
        F.count_if(F.col("copies") > 1).alias("repeated"),
        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_values"),
        F.coalesce(F.sum("negatives"), F.lit(0)).alias("negative_values"),
    )
    return report.select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ["requests", "submitted", "missing", "unknown", "repeated", "null_values", "negative_values"]],
        ((F.col("missing") == 0) & (F.col("unknown") == 0) & (F.col("repeated") == 0) & (F.col("null_values") == 0)).alias(
            "valid"
        ),
    )


# ---------------------------------------------------------------- queries


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "blend_scores")


def score_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of the ten stored forecasts."""
    return correlation_matrix(_scores(spark, data_dir), FORECAST_COLUMNS)


def mean_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored forecast's mean correlation with all ten, itself included."""
    return mean_correlation(score_correlation_matrix(spark, data_dir))


def correlation_tiers_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts ranked by mean correlation and cut into tiers 4, 2, 2, rest."""
    return tiers(_scores(spark, data_dir))


def blend_tier_weights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast column's tier next to its share of the fixed blend."""
    weights = spark.createDataFrame(list(column_weights().items()), "column_name string, weight double")
    return tiers(_scores(spark, data_dir)).join(F.broadcast(weights), "column_name", "left").select(
        "column_name", "tier", "mean_corr", "weight"
    )


def clip_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts bounded to [0, 20], NULL kept."""
    scores = _scores(spark, data_dir)
    return scores.select("ID", *[clip(c, 0.0, 20.0).alias(c) for c in FORECAST_COLUMNS])


def forecast_blend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend the ten stored forecasts per request and write the submission.

    Side outputs: the correlation tiers (Parquet) and the submission (CSV)
    below ``out_dir`` (default: this job's folder under the checkpoint root).
    """
    scores = _scores(spark, data_dir)
    base = out_dir or storage.job_dir(spark, "forecast_blend")
    tiers(scores).write.mode("overwrite").parquet(f"{base}/tiers")
    result = blend(scores)
    write_csv(result, f"{base}/submission", inputs=(table_path(data_dir, "blend_scores"),))
    return result


def submission_csv_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the blended forecasts as headed CSV and return them as read back."""
    base = out_dir or storage.job_dir(spark, "submission_csv_write")
    write_csv(blend(_scores(spark, data_dir)), f"{base}/submission", inputs=(data_dir,))
    return read_csv(spark, f"{base}/submission", SUBMISSION_SCHEMA)


def submission_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the blended submission against the forecast requests."""
    return coverage(blend(_scores(spark, data_dir)), read_table(spark, data_dir, "forecast_requests"))


# ------------------------------------------------- reference SQL (DuckDB)

BLEND_SQL = """
SELECT ID, abs((10 * (5 * p2 + 5 * p3 + 2 * p6 + p9) / 13 + 25 * (p4 + p5) / 2
               + 2 * (2 * p7 + p8) / 3 + 100 * (5 * p0 + p1) / 6) / 137) AS item_cnt_month
FROM blend_scores
"""

CLIP_FORECASTS_SQL = "SELECT ID, " + ", ".join(
    f"CASE WHEN {c} < 0 THEN 0.0 WHEN {c} > 20 THEN 20.0 ELSE {c} END AS {c}" for c in FORECAST_COLUMNS
) + " FROM blend_scores"


def _corr_sql() -> str:
    parts = []
    for a in FORECAST_COLUMNS:
        for b in FORECAST_COLUMNS:
            if a == b:
                r = f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END"
            else:
                r = (
                    f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
                    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
                )
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM blend_scores")
    return "\nUNION ALL\n".join(parts)


SCORE_CORRELATION_MATRIX_SQL = _corr_sql()
MEAN_CORRELATION_SQL = (
    "WITH m AS (" + SCORE_CORRELATION_MATRIX_SQL + ")\nSELECT col_a AS column_name, AVG(r) AS mean_corr FROM m GROUP BY col_a"
)
CORRELATION_TIERS_SQL = (
    "WITH m AS (" + SCORE_CORRELATION_MATRIX_SQL + "),\n"
    "mc AS (SELECT col_a AS column_name, AVG(r) AS mean_corr FROM m GROUP BY col_a),\n"
    "rk AS (SELECT column_name, mean_corr, CAST(row_number() OVER (ORDER BY mean_corr DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM mc)\n"
    "SELECT column_name, mean_corr, rank, CAST(CASE WHEN rank <= 4 THEN 1 WHEN rank <= 6 THEN 2 WHEN rank <= 8 THEN 3 ELSE 4 END AS INTEGER) AS tier FROM rk"
)
SUBMISSION_COVERAGE_CHECK_SQL = (
    "WITH s AS (" + BLEND_SQL + "),\n"
    "per AS (SELECT ID, COUNT(*) AS copies FROM s GROUP BY ID),\n"
    "c AS (SELECT (SELECT COUNT(*) FROM forecast_requests) AS requests, (SELECT COUNT(*) FROM s) AS submitted,\n"
    "  (SELECT COUNT(*) FROM forecast_requests r WHERE r.ID NOT IN (SELECT ID FROM s)) AS missing,\n"
    "  (SELECT COUNT(*) FROM s WHERE ID NOT IN (SELECT ID FROM forecast_requests)) AS unknown,\n"
    "  (SELECT COUNT(*) FROM per WHERE copies > 1) AS repeated,\n"
    "  (SELECT COUNT(*) FROM s WHERE item_cnt_month IS NULL) AS null_values,\n"
    "  (SELECT COUNT(*) FROM s WHERE item_cnt_month < 0) AS negative_values)\n"
    "SELECT *, (missing = 0 AND unknown = 0 AND repeated = 0 AND null_values = 0) AS valid FROM c"
)
