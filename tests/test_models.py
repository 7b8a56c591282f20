"""Held-out quality of the learned models and the clustering shape."""

import os

from pyspark.sql import functions as F

from flightlens.operators.models import in_even_parts
from flightlens.plans import models


def test_cancellation_model_beats_chance(spark, data_dir):
    row = models.cancellation_risk_model(spark, f"{data_dir}/sf0.01").first()
    assert row["test_lines"] > 0
    assert row["auc"] >= 0.6


def test_delay_model_halves_constant_error(spark, data_dir):
    row = models.arrival_delay_model(spark, f"{data_dir}/sf0.01").first()
    assert row["test_lines"] > 0
    assert row["mae"] <= row["baseline_mae"] / 2


def test_model_outputs_are_written(spark, data_dir):
    root = spark.conf.get("spark.flightlens.output.dir")
    runs = os.path.join(root, "flightlens", "runs", "cancellation_risk_model")
    if not os.path.isdir(runs):
        models.cancellation_risk_model(spark, f"{data_dir}/sf0.001")
    run = sorted(os.listdir(runs))[-1]
    assert os.path.isdir(os.path.join(runs, run, "model"))
    assert os.path.isdir(os.path.join(runs, run, "test_predictions"))


def test_clusters_cover_every_origin(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    rows = models.airport_delay_clusters(spark, tables).collect()
    assert rows and len({r["airport"] for r in rows}) == len(rows)
    assert {r["cluster"] for r in rows} <= set(range(4))


def test_models_handle_odd_codes(spark, data_dir):
    # The odd tables carry NULL and empty codes, which must still encode as categories.
    tables = f"{data_dir}/odd"
    assert models.cancellation_risk_model(spark, tables).first()["auc"] >= 0.6
    row = models.arrival_delay_model(spark, tables).first()
    assert row["mae"] <= row["baseline_mae"] / 2


def test_training_lines_are_dealt_in_even_parts(spark):
    train = spark.range(0, 1000, 1, 1)
    dealt = in_even_parts(train, 100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 11 and max(sizes) < 200
    assert in_even_parts(train, 1001).rdd.getNumPartitions() == 1


def test_repeated_lines_are_dealt_in_even_parts(spark):
    train = spark.range(0, 1000, 1, 4).select(F.lit("=AA").alias("unique_carrier"), F.lit(5.0).alias("label"))
    dealt = in_even_parts(train, 100)
    assert dealt.columns == train.columns
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) == 11 and max(sizes) < 200
