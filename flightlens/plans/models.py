"""Model jobs: cancellation risk, arrival delay and airport delay clusters.

Fitted models and per-line predictions are written under a new run folder
of the shared output root; the returned rows summarise held-out quality.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import models
from flightlens.plans.common import flights, run_dir


def cancellation_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn the chance that a flight is cancelled; report test-year lines and ROC AUC.

    Saves the fitted pipeline and writes the predicted chance of every
    test-year line.
    """
    out = run_dir(spark, "cancellation_risk_model")
    model, test = models.train_cancellation_model(flights(spark, tables_dir))
    model.write().save(f"{out}/model")
    scored = models.score_cancellations(model, test)
    scored.write.parquet(f"{out}/test_predictions")
    written = spark.read.parquet(f"{out}/test_predictions")
    auc = models.area_under_roc(written)
    return spark.createDataFrame([(written.count(), auc)], "test_lines bigint, auc double")


def arrival_delay_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn arrival delay from departure-time facts; report test error against a constant guess."""
    out = run_dir(spark, "arrival_delay_model")
    model, n, baseline, mae = models.delay_model_report(flights(spark, tables_dir))
    model.write().save(f"{out}/model")
    return spark.createDataFrame([(n, baseline, mae)], "test_lines bigint, baseline_mae double, mae double")


def airport_delay_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports grouped into clusters by their monthly delay and cancellation profiles."""
    return models.airport_delay_clusters(flights(spark, tables_dir))
