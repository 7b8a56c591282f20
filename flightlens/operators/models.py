"""Learned models over flights, trained and scored with Spark ML.

Training, scoring and evaluation are distributed Spark ML jobs; only the
fitted coefficients and summary numbers reach the driver.  Categorical codes
are indexed (the index is as large as the number of distinct codes, not the
number of lines) and one-hot encoded into sparse vectors; codes first seen
at scoring time fall into a shared "unknown" slot.

Years before the test year train the model and the test year scores it, so
the held-out quality is a forecast of a year the model never saw.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.operators.traffic import clock_hour

TRAIN_LAST_YEAR = 2007
TEST_YEAR = 2008
# Training lines that one task keeps and reads in each iteration, about.
TASK_LINES = 500_000

# Facts known before departure that the cancellation model may use.
CANCELLATION_CATEGORIES = ["unique_carrier", "origin", "dest"]
CANCELLATION_SLOTS = ["month", "day_of_week", "dep_hour", "arr_hour"]


def _one_hot(columns: list[str], numeric_slots: list[str]) -> list:
    """One indexer for all code columns, and a one-hot encoder for them and small-integer slot columns."""
    indexed = [f"{c}_ix" for c in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc")
    ]
    encoded = columns + numeric_slots
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_ix" if c in columns else f"{c}_slot" for c in encoded],
            outputCols=[f"{c}_vec" for c in encoded],
            handleInvalid="keep",
        )
    )
    return stages


def code_value(column: str) -> F.Column:
    """A code as a category value: the text prefixed with ``=`` (so an empty code is a value too), NULL as ``missing``."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("missing")).alias(column)


def cancellation_features(flights: DataFrame) -> DataFrame:
    """Pre-departure facts of labelled lines (cancelled number 0 or 1) with ``label``."""
    labelled = flights.where(F.col("cancelled").isin(0, 1))
    return labelled.select(
        "src_file",
        "src_line",
        "year",
        F.col("cancelled").cast("double").alias("label"),
        *[code_value(c) for c in CANCELLATION_CATEGORIES],
        F.coalesce(F.col("month"), F.lit(0)).alias("month_slot"),
        F.coalesce(F.col("day_of_week"), F.lit(0)).alias("day_of_week_slot"),
        F.coalesce(clock_hour("crs_dep_time"), F.lit(24)).alias("dep_hour_slot"),
        F.coalesce(clock_hour("crs_arr_time"), F.lit(24)).alias("arr_hour_slot"),
        F.log1p(F.greatest(F.coalesce(F.col("distance"), F.lit(0)), F.lit(0)).cast("double")).alias("log_distance"),
    )


def in_even_parts(train: DataFrame, lines: int | None = None) -> DataFrame:
    """``train`` dealt out in parts of about ``lines`` (``TASK_LINES``) rows; as it is if one part holds all.

    Without this, a part is as large as a split of the files, which may hold
    many millions of lines once they are compressed.  Rows are dealt by their
    place, not their values, so a line repeated many times fills no part.
    """
    parts = train.count() // (lines or TASK_LINES) + 1
    return train.repartition(parts, F.monotonically_increasing_id()) if parts > 1 else train


def fit_with_cached_features(feature_stages: list, estimator: Estimator, train: DataFrame) -> PipelineModel:
    """Fit the feature stages, keep the assembled training vectors, then fit ``estimator``.

    Iterative estimators pass over the training set once per iteration; with
    the vectors kept they read them from memory (spilling to disk) instead
    of re-reading and re-typing the flight lines each time.
    """
    features = Pipeline(stages=feature_stages).fit(train)
    vectors = features.transform(in_even_parts(train)).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    if isinstance(estimator, TrainValidationSplit):
        fitted = fitted.bestModel
    return PipelineModel(stages=[*features.stages, fitted])


# Regularisation strengths tried for the cancellation classifier.
CANCELLATION_REG_GRID = [1e-3, 1e-2, 3e-2]


def tuned_cancellation_classifier(seed: int = 11) -> TrainValidationSplit:
    """Logistic regression whose regularisation is chosen on a validation part of the training years.

    The test year never takes part in the choice; the candidates are fitted
    in parallel on the same kept training vectors.
    """
    lr = LogisticRegression(maxIter=100, tol=1e-4, elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(lr.regParam, CANCELLATION_REG_GRID).build()
    return TrainValidationSplit(
        estimator=lr,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
        trainRatio=0.8,
        parallelism=len(CANCELLATION_REG_GRID),
        seed=seed,
    )


def cancellation_feature_stages() -> list:
    stages = _one_hot(CANCELLATION_CATEGORIES, CANCELLATION_SLOTS)
    inputs = [f"{c}_vec" for c in CANCELLATION_CATEGORIES + CANCELLATION_SLOTS] + ["log_distance"]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def train_cancellation_model(flights: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """(fitted model, test-year feature rows)."""
    feats = cancellation_features(flights)
    train = feats.where(F.col("year") <= TRAIN_LAST_YEAR)
    test = feats.where(F.col("year") == TEST_YEAR)
    return fit_with_cached_features(cancellation_feature_stages(), tuned_cancellation_classifier(), train), test


def score_cancellations(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """(src_file, src_line, label, cancel_chance) for each row."""
    scored = model.transform(rows)
    return scored.select(
        "src_file", "src_line", "label", vector_to_array("probability")[1].alias("cancel_chance")
    )


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``cancel_chance`` against ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="cancel_chance", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


# Departure-time facts the delay model may use (never arrival-side measurements).
DELAY_NUMERIC = ["dep_delay", "taxi_out", "crs_elapsed_time", "distance"]
DELAY_CATEGORIES = ["unique_carrier", "origin", "dest"]
DELAY_SLOTS = ["month", "dep_hour"]


def delay_features(flights: DataFrame) -> DataFrame:
    """Usable lines (arr_delay and dep_delay known) with departure-side features and ``label``."""
    usable = flights.where(F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull())
    return usable.select(
        "year",
        F.col("arr_delay").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in DELAY_NUMERIC],
        F.col("taxi_out").isNull().cast("double").alias("taxi_out_missing"),
        *[code_value(c) for c in DELAY_CATEGORIES],
        F.coalesce(F.col("month"), F.lit(0)).alias("month_slot"),
        F.coalesce(clock_hour("crs_dep_time"), F.lit(24)).alias("dep_hour_slot"),
    )


def delay_feature_stages() -> list:
    stages = _one_hot(DELAY_CATEGORIES, DELAY_SLOTS)
    inputs = DELAY_NUMERIC + ["taxi_out_missing"] + [f"{c}_vec" for c in DELAY_CATEGORIES + DELAY_SLOTS]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return stages


def lower_median(df: DataFrame, column: str) -> float | None:
    """Exact lower median: the smallest value whose cumulative share reaches one half."""
    median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")
    row = df.agg(median.alias("m")).first()
    return None if row is None else row["m"]


def delay_model_report(flights: DataFrame) -> tuple[PipelineModel, int, float, float]:
    """(model, test_lines, baseline_mae, mae) for the arrival-delay model.

    The baseline always predicts the lower median of training arrival delays.
    """
    feats = delay_features(flights)
    train = feats.where(F.col("year") <= TRAIN_LAST_YEAR)
    test = feats.where(F.col("year") == TEST_YEAR)
    regression = LinearRegression(maxIter=100, tol=1e-4, regParam=1e-3, elasticNetParam=0.0, loss="huber")
    model = fit_with_cached_features(delay_feature_stages(), regression, train)
    median = lower_median(train, "label")
    scored = model.transform(test)
    summary = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("label") - F.lit(median))).alias("baseline_mae"),
    ).first()
    mae = RegressionEvaluator(metricName="mae", labelCol="label", predictionCol="prediction").evaluate(scored)
    return model, int(summary["n"]), float(summary["baseline_mae"] or 0.0), float(mae)


def airport_month_profiles(flights: DataFrame) -> DataFrame:
    """Per origin airport: flights, mean departure delay and cancellation share in each month.

    The monthly values are pivoted into columns ``delay_<m>`` and
    ``cancel_<m>`` (months with no flights are 0), one row per airport.
    """
    monthly = (
        flights.where(F.col("origin").isNotNull() & F.col("month").between(1, 12))
        .groupBy("origin", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("dep_delay").alias("delay"),
            F.avg(F.when(F.col("cancelled").isin(0, 1), F.col("cancelled"))).alias("cancel"),
        )
    )
    months = list(range(1, 13))
    pivoted = monthly.groupBy("origin").pivot("month", months).agg(
        F.first("delay").alias("delay"), F.first("cancel").alias("cancel"), F.first("n").alias("n")
    )
    cols = []
    for m in months:
        cols.append(F.coalesce(F.col(f"{m}_delay"), F.lit(0.0)).alias(f"delay_{m}"))
        cols.append(F.coalesce(F.col(f"{m}_cancel"), F.lit(0.0)).alias(f"cancel_{m}"))
    flights_total = sum((F.coalesce(F.col(f"{m}_n"), F.lit(0)) for m in months), F.lit(0))
    return pivoted.select(F.col("origin").alias("airport"), flights_total.cast("long").alias("flights"), *cols)


def airport_delay_clusters(flights: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """(airport, cluster, flights, mean_dep_delay, cancel_rate): airports grouped by monthly profile.

    Profiles are standardised, then clustered with k-means; each airport row
    carries its overall mean delay and cancellation share for reading the
    clusters.
    """
    profiles = airport_month_profiles(flights)
    feature_cols = [c for c in profiles.columns if c.startswith(("delay_", "cancel_"))]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    overall = (
        flights.where(F.col("origin").isNotNull())
        .groupBy(F.col("origin").alias("airport"))
        .agg(
            F.avg("dep_delay").alias("mean_dep_delay"),
            F.avg(F.when(F.col("cancelled").isin(0, 1), F.col("cancelled"))).alias("cancel_rate"),
        )
    )
    clustered = model.transform(profiles).select("airport", F.col("cluster").cast("int"), "flights")
    return clustered.join(overall, on="airport", how="left")
