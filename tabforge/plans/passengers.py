"""Passenger manifest jobs: ingest, impute, band, encode and profile.

Statistics that are fitted (medians, ranges, levels) are small tables or a
few scalars, so they can be fitted on one set of rows and applied to another.
Group medians are exact by default, whatever the size of a group;
``approx_median_impute`` uses a bounded-memory sketch instead.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge import storage
from tabforge.functions.binning import threshold_bins
from tabforge.functions.encoding import indicator_columns, map_values
from tabforge.operators import distributions as dist
from tabforge.operators import profile as prof
from tabforge.operators.joins import union_by_name
from tabforge.operators.quantiles import exact_quantiles
from tabforge.operators.running import exact_group_medians
from tabforge.operators.sizing import broadcast_if_small
from tabforge.sources.tables import PASSENGERS_TRAIN, read_table

GROUP_KEYS = ["Pclass", "SibSp", "Parch", "Embarked", "Sex"]
AGE_EDGES = [16.0, 32.0, 48.0, 64.0]
FARE_EDGES = [102.0, 204.0, 307.0, 409.0]
SEX_CODES = {"male": 1, "female": 0}
RATE_COLUMNS = ["Pclass", "Sex", "SibSp", "Parch", "Embarked"]
DENSITY_COLUMNS = ["Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
NUMERIC_COLUMNS = ["PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare"]
TEXT_COLUMNS = ["Name", "Sex", "Ticket", "Cabin", "Embarked"]
ONE_HOT_LEVELS = {
    "Pclass": [1, 2, 3],
    "SibSp": list(range(9)),
    "fare_band": list(range(5)),
    "Embarked": ["C", "Q", "S"],
    "age_band": list(range(5)),
}
ONE_HOT_PREFIX = {"fare_band": "Fare", "age_band": "Age"}
PASSENGER_COLUMNS = [f.name for f in PASSENGERS_TRAIN.fields] + ["is_train"]


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "passengers_train"), read_table(spark, data_dir, "passengers_test")


def stack(train: DataFrame, test: DataFrame) -> DataFrame:
    """Both manifests by column name; test rows have NULL Survived."""
    return union_by_name(
        [train.withColumn("is_train", F.lit(True)), test.withColumn("is_train", F.lit(False))]
    ).select(*PASSENGER_COLUMNS)


def validate(stacked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stacked passengers into accepted rows and quarantined rows with a reason.

    Every copy of a PassengerId that occurs more than once is rejected. The
    repeated ids are found by a partially aggregated count, so one id held by
    many rows cannot overload a single task; only the (few) repeated ids are
    joined back.
    """
    repeated = (
        stacked.groupBy("PassengerId")
        .agg(F.count(F.lit(1)).alias("__copies"))
        .where(F.col("__copies") > 1)
        .select("PassengerId", F.lit(True).alias("__repeated"))
    )
    tagged = stacked.join(repeated, "PassengerId", "left")
    reason = (
        F.when(F.col("PassengerId").isNull(), F.lit("null_id"))
        .when(F.col("__repeated"), F.lit("repeated_id"))
        .when(~F.coalesce(F.col("Sex").isin("male", "female"), F.lit(False)), F.lit("bad_sex"))
        .when(~F.coalesce(F.col("Pclass").isin(1, 2, 3), F.lit(False)), F.lit("bad_class"))
        .when(F.col("is_train") & ~F.coalesce(F.col("Survived").isin(0, 1), F.lit(False)), F.lit("bad_label"))
    )
    with_reason = tagged.withColumn("reason", reason)
    accepted = with_reason.where(F.col("reason").isNull()).select(*PASSENGER_COLUMNS)
    rejected = with_reason.where(F.col("reason").isNotNull()).select(*PASSENGER_COLUMNS, "reason")
    return accepted, rejected


def group_aggregates(df: DataFrame, value: str, keys: Sequence[str],
                     aggregates: Mapping[str, Callable[[str], Column]]) -> DataFrame:
    """Named aggregates of the present ``value`` per group, over rows with every key present."""
    present = df.dropna(subset=[value, *keys])
    return present.groupBy(*keys).agg(*[f(value).cast("double").alias(name) for name, f in aggregates.items()])


def impute_by_aggregates(df: DataFrame, value: str, keys: Sequence[str],
                         aggregates: Mapping[str, Callable[[str], Column]],
                         fitted_on: DataFrame | None = None) -> DataFrame:
    """Add one column per named aggregate: ``value``, its NULLs filled with that
    aggregate of their ``keys`` group.

    An aggregate is any function from a column name to an aggregate expression,
    such as ``F.mean``. Rows with a NULL key or an empty group stay NULL. Groups
    are fitted on ``fitted_on`` (default ``df``) and form a small table, so the
    rows themselves stay in place.
    """
    fitted = {f"__{name}": f for name, f in aggregates.items()}
    groups = group_aggregates(fitted_on if fitted_on is not None else df, value, keys, fitted)
    joined = df.join(broadcast_if_small(storage.cut_lineage(groups, "group-aggregates")), list(keys), "left")
    return joined.select(*df.columns, *[F.coalesce(value, f"__{name}").alias(name) for name in aggregates])


def impute_by_group(df: DataFrame, value: str, keys: Sequence[str], exact: bool = True,
                    accuracy: int = 10000) -> DataFrame:
    """Fill NULL ``value`` with its group's median; adds boolean ``imputed``."""
    if exact:
        medians = storage.cut_lineage(exact_group_medians(df, value, keys), "group-medians")
    else:
        medians = group_aggregates(df, value, keys, {"median": lambda c: F.percentile_approx(c, 0.5, accuracy)})
    filled = df.join(medians.withColumnRenamed("median", "__median"), list(keys), "left")
    return filled.select(
        *[F.coalesce(value, "__median").alias(value) if c == value else F.col(c) for c in df.columns],
        (F.col(value).isNull() & F.col("__median").isNotNull()).alias("imputed"),
    )


def median_of(df: DataFrame, column: str) -> float | None:
    found = exact_quantiles(df, [column], [0.5])[column]
    return None if found is None else found[0]


def feature_table(stacked: DataFrame) -> DataFrame:
    """Impute, band and code all passengers as the classification job does.

    Age: group median (W1), then the median of the resulting column over all
    rows (F2); Embarked defaults to 'S'; Fare to its median; sex_male is 1 for
    'male'; ages and fares get right-closed band codes 0-4.
    """
    grouped = impute_by_group(stacked, "Age", GROUP_KEYS)
    age_median = median_of(grouped, "Age")
    fare_median = median_of(stacked, "Fare")
    age = F.coalesce(F.col("Age"), F.lit(age_median).cast("double"))
    fare = F.coalesce(F.col("Fare"), F.lit(fare_median).cast("double"))
    return grouped.select(
        "PassengerId",
        "Survived",
        "is_train",
        "Pclass",
        F.when(F.col("Sex") == "male", 1).otherwise(0).alias("sex_male"),
        "SibSp",
        "Parch",
        F.coalesce(F.col("Embarked"), F.lit("S")).alias("Embarked"),
        age.alias("Age"),
        fare.alias("Fare"),
        threshold_bins(age, AGE_EDGES).alias("age_band"),
        threshold_bins(fare, FARE_EDGES).alias("fare_band"),
    )


def one_hot(features: DataFrame) -> DataFrame:
    """Indicators for the fixed levels of class, siblings, fare band, port and
    age band, each column's lowest level dropped."""
    indicators: list[Column] = []
    for column, levels in ONE_HOT_LEVELS.items():
        indicators += indicator_columns(F.col(column), levels, ONE_HOT_PREFIX.get(column, column), drop_first=True)
    return features.select("PassengerId", "Survived", "is_train", "sex_male", "Parch", *indicators)


def assemble(stacked: DataFrame, fare_median: float | None) -> DataFrame:
    """Six raw classifier features as an array, plus the label.

    Order: Pclass, sex code (male 1, female 0, else NULL), Age (NULL as -1),
    SibSp, Parch, Fare (NULL as the given median).
    """
    sex = map_values(F.col("Sex"), SEX_CODES)
    feats = F.array(
        F.col("Pclass").cast("double"),
        sex.cast("double"),
        F.coalesce(F.col("Age"), F.lit(-1.0)),
        F.col("SibSp").cast("double"),
        F.col("Parch").cast("double"),
        F.coalesce(F.col("Fare"), F.lit(fare_median).cast("double")),
    )
    return stacked.select(
        "PassengerId", "is_train", feats.alias("features"), F.col("Survived").cast("double").alias("label")
    )


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load(spark, data_dir)
    return assemble(stack(train, test), median_of(train, "Fare"))


def equal_width_bins(df: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """Right-closed equal-width bin of ``column`` per row, with its edges."""
    lo, hi = dist.column_range(df, column)
    spark = df.sparkSession
    if lo is None:
        return df.select("PassengerId", F.lit(None).cast("int").alias("bin"),
                         F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"))
    edges = [lo] * (bins + 1) if lo == hi else dist.right_closed_edges(lo, hi, bins)
    b = F.lit(bins // 2) if lo == hi else dist.right_closed_bin(F.col(column), edges)
    bounds = spark.createDataFrame(
        [(k, edges[k], edges[k + 1]) for k in range(bins)], "bin int, bin_lo double, bin_hi double"
    )
    return df.select("PassengerId", b.alias("bin")).join(F.broadcast(bounds), "bin", "left").select(
        "PassengerId", "bin", "bin_lo", "bin_hi"
    )


def rate_by_bin(df: DataFrame, target: str, column: str, bins: int = 5) -> DataFrame:
    """Target mean per right-closed equal-width bin of ``column``; all bins shown."""
    spark = df.sparkSession
    lo, hi = dist.column_range(df, column)
    schema = "column_name string, bin int, bin_lo double, bin_hi double, n bigint, rate double"
    if lo is None:
        return spark.createDataFrame([(column, k, None, None, 0, None) for k in range(bins)], schema)
    edges = dist.right_closed_edges(lo, hi, bins)
    b = dist.right_closed_bin(F.col(column), edges)
    counts = df.where(F.col(column).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(target).alias("rate")
    )
    bounds = spark.createDataFrame(
        [(column, k, edges[k], edges[k + 1]) for k in range(bins)], "column_name string, bin int, bin_lo double, bin_hi double"
    )
    return bounds.join(counts, "bin", "left").select(
        "column_name", "bin", "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "rate"
    )


# ---------------------------------------------------------------- queries


def passenger_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stack and validate both manifests; quarantine and the stacked table are written.

    Returns the accepted rows as read back from the written table.
    """
    train, test = load(spark, data_dir)
    accepted, rejected = validate(stack(train, test))
    base = out_dir or storage.job_dir(spark, "passenger_ingest")
    rejected.write.mode("overwrite").parquet(f"{base}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{base}/passengers")
    return spark.read.parquet(f"{base}/passengers")


def impute_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-median age imputation over both manifests, exact medians."""
    train, test = load(spark, data_dir)
    return impute_by_group(stack(train, test), "Age", GROUP_KEYS).select("PassengerId", "Age", "imputed")


def impute_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the mean, lowest and highest age of their group."""
    train, test = load(spark, data_dir)
    aggregates = {"age_mean": F.mean, "age_min": F.min, "age_max": F.max}
    return impute_by_aggregates(stack(train, test), "Age", GROUP_KEYS, aggregates).select("PassengerId", *aggregates)


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-median age imputation with sketch medians (rank error 1/10000)."""
    train, test = load(spark, data_dir)
    return impute_by_group(stack(train, test), "Age", GROUP_KEYS, exact=False).select("PassengerId", "Age", "imputed")


def passenger_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Imputed, banded and coded passengers, written as a table and read back."""
    train, test = load(spark, data_dir)
    path = out_dir or storage.job_dir(spark, "passenger_feature_table")
    feature_table(stack(train, test)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = load(spark, data_dir)
    return feature_table(stack(train, test))


def age_equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five right-closed equal-width bins of the imputed age."""
    return equal_width_bins(_features(spark, data_dir), "Age")


def one_hot_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns of the coded passengers, lowest levels dropped."""
    return one_hot(_features(spark, data_dir))


def assemble_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's six raw features and label per passenger."""
    return assembled_features(spark, data_dir)


def passenger_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` training passengers by id (a top-k, merged across tasks)."""
    train = read_table(spark, data_dir, "passengers_train")
    first = train.orderBy("PassengerId").limit(n)
    return first.select(F.row_number().over(Window.orderBy("PassengerId")).alias("rank"), *train.columns)


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per value of class, sex, siblings, parents and port."""
    train = read_table(spark, data_dir, "passengers_train")
    return prof.target_rate(train, "Survived", RATE_COLUMNS).select(
        "column_name", "value", "n", "rate", F.col("rank").cast("int").alias("rank")
    )


def target_rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per equal-width age bin and fare bin, empty bins shown."""
    train = read_table(spark, data_dir, "passengers_train")
    return rate_by_bin(train, "Survived", "Age").unionByName(rate_by_bin(train, "Survived", "Fare"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each port over both manifests, largest first."""
    train, test = load(spark, data_dir)
    ports = train.select("Embarked").unionByName(test.select("Embarked"))
    return prof.value_shares(ports, "Embarked").select("Embarked", "n", "share", F.col("rank").cast("int").alias("rank"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of the numeric training columns."""
    return prof.describe_numeric(read_table(spark, data_dir, "passengers_train"), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled count, distinct values, top value and its count per text column."""
    return prof.describe_categorical(read_table(spark, data_dir, "passengers_train"), TEXT_COLUMNS)


def attach_baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline guess and stored prediction attached to each test passenger by id."""
    test = read_table(spark, data_dir, "passengers_test")
    base = read_table(spark, data_dir, "baseline_submission")
    return test.select("PassengerId", "Sex", "Pclass").join(base, "PassengerId", "left").select(
        "PassengerId",
        "Sex",
        "Pclass",
        F.col("Survived").cast("int").alias("baseline"),
        F.col("Survived_pre").cast("int").alias("stored_prediction"),
    )


def prediction_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real matches between stored predictions and baseline guesses."""
    from tabforge.ml.metrics import agreement

    base = read_table(spark, data_dir, "baseline_submission")
    return agreement(base, "Survived_pre", "Survived")


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic-width age histograms before ('raw') and after ('imputed') imputation."""
    train, test = load(spark, data_dir)
    stacked = stack(train, test)
    raw = dist.auto_histogram(stacked, "Age").select(F.lit("raw").alias("stage"), "*")
    imputed = dist.auto_histogram(feature_table(stacked), "Age").select(F.lit("imputed").alias("stage"), "*")
    return raw.unionByName(imputed)


def outcome_facets() -> list[Column]:
    """Facet names of a passenger: its outcome, alone and with its class or sex."""
    outcome = F.concat(F.lit("Survived="), F.col("Survived").cast("string"))
    return [
        outcome,
        F.concat(F.lit("Pclass="), F.col("Pclass").cast("string"), F.lit(","), outcome),
        F.concat(F.lit("Sex="), F.col("Sex"), F.lit(","), outcome),
    ]


def faceted_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Twenty-bin age histograms per outcome, and per outcome by class and by sex."""
    return dist.faceted_histogram(read_table(spark, data_dir, "passengers_train"), "Age", outcome_facets(), bins)


def age_density_by_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curves of age per outcome, and per outcome by class and by sex."""
    return dist.faceted_density(read_table(spark, data_dir, "passengers_train"), "Age", outcome_facets())


def age_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age on a 200-point grid."""
    train, test = load(spark, data_dir)
    ages = train.select("Age").unionByName(test.select("Age"))
    return dist.kernel_density(ages, "Age")


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D bin counts of every pair of six passenger columns."""
    return dist.pairwise_density(read_table(spark, data_dir, "passengers_train"), DENSITY_COLUMNS, 10)


# ------------------------------------------------- reference SQL (DuckDB)

_STACK = """
stacked AS (
  SELECT PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
         TRUE AS is_train FROM passengers_train
  UNION ALL
  SELECT PassengerId, NULL, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked, FALSE
  FROM passengers_test
)"""

_GROUP_MEDIAN = _STACK + """,
med AS (
  SELECT Pclass, SibSp, Parch, Embarked, Sex, quantile_cont(Age, 0.5) AS gm FROM stacked
  WHERE Age IS NOT NULL AND Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL
    AND Embarked IS NOT NULL AND Sex IS NOT NULL
  GROUP BY ALL
),
imp AS (
  SELECT s.*, COALESCE(s.Age, m.gm) AS age1, (s.Age IS NULL AND m.gm IS NOT NULL) AS imputed
  FROM stacked s LEFT JOIN med m
    ON s.Pclass = m.Pclass AND s.SibSp = m.SibSp AND s.Parch = m.Parch
   AND s.Embarked = m.Embarked AND s.Sex = m.Sex
)"""

IMPUTE_AGE_BY_GROUP_SQL = "WITH" + _GROUP_MEDIAN + "\nSELECT PassengerId, age1 AS Age, imputed FROM imp"

_FEATURES = "WITH" + _GROUP_MEDIAN + """,
feat AS (
  SELECT PassengerId, Survived, is_train, Pclass, CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS sex_male,
         SibSp, Parch, COALESCE(Embarked, 'S') AS Embarked,
         COALESCE(age1, (SELECT quantile_cont(age1, 0.5) FROM imp)) AS Age,
         COALESCE(Fare, (SELECT quantile_cont(Fare, 0.5) FROM stacked)) AS Fare
  FROM imp
),
banded AS (
  SELECT *,
    CASE WHEN Age <= 16 THEN 0 WHEN Age <= 32 THEN 1 WHEN Age <= 48 THEN 2 WHEN Age <= 64 THEN 3
         WHEN Age IS NOT NULL THEN 4 END AS age_band,
    CASE WHEN Fare <= 102 THEN 0 WHEN Fare <= 204 THEN 1 WHEN Fare <= 307 THEN 2 WHEN Fare <= 409 THEN 3
         WHEN Fare IS NOT NULL THEN 4 END AS fare_band
  FROM feat
)"""

PASSENGER_FEATURE_TABLE_SQL = _FEATURES + "\nSELECT * FROM banded"


def _one_hot_sql() -> str:
    cols = []
    for column, levels in ONE_HOT_LEVELS.items():
        prefix = ONE_HOT_PREFIX.get(column, column)
        for lv in levels[1:]:
            lit = f"'{lv}'" if isinstance(lv, str) else str(lv)
            cols.append(f"CASE WHEN {column} = {lit} THEN 1 ELSE 0 END AS {prefix}_{lv}")
    return _FEATURES + "\nSELECT PassengerId, Survived, is_train, sex_male, Parch, " + ", ".join(cols) + " FROM banded"


ONE_HOT_PASSENGERS_SQL = _one_hot_sql()

ASSEMBLE_PASSENGER_FEATURES_SQL = "WITH" + _STACK + """
SELECT PassengerId, is_train,
       [CAST(Pclass AS DOUBLE),
        CASE WHEN Sex = 'male' THEN 1.0 WHEN Sex = 'female' THEN 0.0 END,
        COALESCE(Age, -1.0), CAST(SibSp AS DOUBLE), CAST(Parch AS DOUBLE),
        COALESCE(Fare, (SELECT quantile_cont(Fare, 0.5) FROM passengers_train))] AS features,
       CAST(Survived AS DOUBLE) AS label
FROM stacked
"""

PASSENGER_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PassengerId) AS INTEGER) AS rank, *
FROM (SELECT * FROM passengers_train ORDER BY PassengerId LIMIT 5)
"""

TARGET_RATE_SQL = """
WITH v AS (
  SELECT 'Pclass' AS column_name, CAST(Pclass AS VARCHAR) AS value, Survived FROM passengers_train
  UNION ALL SELECT 'Sex', Sex, Survived FROM passengers_train
  UNION ALL SELECT 'SibSp', CAST(SibSp AS VARCHAR), Survived FROM passengers_train
  UNION ALL SELECT 'Parch', CAST(Parch AS VARCHAR), Survived FROM passengers_train
  UNION ALL SELECT 'Embarked', Embarked, Survived FROM passengers_train
),
g AS (SELECT column_name, value, COUNT(*) AS n, AVG(Survived) AS rate FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, rate,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rate DESC, value) AS INTEGER) AS rank
FROM g
"""

VALUE_SHARES_SQL = """
WITH p AS (SELECT Embarked FROM passengers_train UNION ALL SELECT Embarked FROM passengers_test),
g AS (SELECT Embarked, COUNT(*) AS n FROM p WHERE Embarked IS NOT NULL GROUP BY Embarked)
SELECT Embarked, n, n / SUM(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, Embarked) AS INTEGER) AS rank
FROM g
"""


def _describe_numeric_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({x}) AS mean, STDDEV_SAMP({x}) AS std, "
            f"MIN({x}) AS min, quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, "
            f"quantile_cont({x}, 0.75) AS q75, MAX({x}) AS max FROM passengers_train"
        )
    return "\nUNION ALL\n".join(parts)


def _describe_categorical_sql() -> str:
    parts = []
    for c in TEXT_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, (SELECT COUNT({c}) FROM passengers_train) AS count, "
            f"(SELECT COUNT(DISTINCT {c}) FROM passengers_train) AS distinct, "
            f"(SELECT {c} FROM passengers_train WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS top, "
            f"COALESCE((SELECT COUNT(*) FROM passengers_train WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY COUNT(*) DESC LIMIT 1), 0) AS freq"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_numeric_sql()
DESCRIBE_CATEGORICAL_SQL = _describe_categorical_sql()

ATTACH_BASELINE_PREDICTIONS_SQL = """
SELECT t.PassengerId, t.Sex, t.Pclass, CAST(trunc(b.Survived) AS INTEGER) AS baseline,
       CAST(trunc(b.Survived_pre) AS INTEGER) AS stored_prediction
FROM passengers_test t LEFT JOIN baseline_submission b ON t.PassengerId = b.PassengerId
"""

PREDICTION_AGREEMENT_SQL = """
SELECT COUNT(Survived_pre) AS scored, COUNT(*) - COUNT(Survived_pre) AS unscored,
       COUNT(*) FILTER (WHERE Survived_pre = Survived) AS matches,
       CAST(COUNT(*) FILTER (WHERE Survived_pre = Survived) AS DOUBLE) / NULLIF(COUNT(Survived_pre), 0) AS agreement
FROM baseline_submission
"""

PAIRWISE_DENSITY_SQL = None


def _pairwise_sql() -> str:
    cols = DENSITY_COLUMNS
    rng = ", ".join(
        f"MIN(CAST({c} AS DOUBLE)) AS {c}_lo, MAX(CAST({c} AS DOUBLE)) AS {c}_hi" for c in cols
    )

    def b(c):
        x = f"CAST(t.{c} AS DOUBLE)"
        return (
            f"CASE WHEN r.{c}_hi = r.{c}_lo THEN 0 ELSE "
            f"LEAST(GREATEST(CAST(floor(({x} - r.{c}_lo) * 10 / (r.{c}_hi - r.{c}_lo)) AS INTEGER), 0), 9) END"
        )

    binned = ", ".join(f"CASE WHEN t.{c} IS NOT NULL THEN {b(c)} END AS {c}" for c in cols)
    parts = []
    for i, x in enumerate(cols):
        for y in cols[i + 1 :]:
            parts.append(
                f"SELECT '{x}' AS col_x, '{y}' AS col_y, {x} AS bin_x, {y} AS bin_y, COUNT(*) AS n FROM binned "
                f"WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY {x}, {y}"
            )
    return (
        f"WITH r AS (SELECT {rng} FROM passengers_train), "
        f"binned AS (SELECT {binned} FROM passengers_train t, r)\n" + "\nUNION ALL\n".join(parts)
    )


PAIRWISE_DENSITY_SQL = _pairwise_sql()

IMPUTE_BY_AGGREGATE_SQL = (
    "WITH"
    + _STACK
    + """,
groups AS (
  SELECT Pclass, SibSp, Parch, Embarked, Sex, AVG(Age) AS a, MIN(Age) AS lo, MAX(Age) AS hi FROM stacked GROUP BY ALL
)
SELECT s.PassengerId, COALESCE(s.Age, g.a) AS age_mean, COALESCE(s.Age, g.lo) AS age_min,
       COALESCE(s.Age, g.hi) AS age_max
FROM stacked s LEFT JOIN groups g USING (Pclass, SibSp, Parch, Embarked, Sex)
"""
)

AGE_DENSITY_BY_FACET_SQL = """
WITH v AS (
  SELECT 'Survived=' || Survived AS facet, Age FROM passengers_train
  UNION ALL SELECT 'Pclass=' || Pclass || ',Survived=' || Survived, Age FROM passengers_train
  UNION ALL SELECT 'Sex=' || Sex || ',Survived=' || Survived, Age FROM passengers_train
),
s AS (
  SELECT facet, COUNT(*) AS n, MIN(Age) AS lo, MAX(Age) AS hi, stddev_samp(Age) * power(COUNT(*), -0.2) AS h
  FROM v WHERE Age IS NOT NULL AND facet IS NOT NULL GROUP BY facet HAVING MIN(Age) < MAX(Age)
),
g AS (SELECT s.*, CAST(k AS INT) AS k, lo + k * (hi - lo) / 199 AS x FROM s CROSS JOIN range(200) r(k))
SELECT g.facet, g.k, g.x, SUM(exp(-power((g.x - v.Age) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.facet = g.facet AND v.Age IS NOT NULL GROUP BY g.facet, g.k, g.x, g.n, g.h
"""
