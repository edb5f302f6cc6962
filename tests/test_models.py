"""Models: survival meets its held-out quality bar; hotspots cover every position."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions.cleaning import usable_position
from blotter.plans.models import case_outcome_classifier
from blotter.schemas import CURATED_SCHEMA
from conftest import data_root


def test_survival_classifier_quality(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    scored = jobs.survival_classifier(spark, data_dir)
    truth = (spark.read.parquet(os.path.join(data_dir, "passengers.parquet"))
             .where("Survived IS NOT NULL").dropDuplicates(["PassengerId"])
             .select("PassengerId", F.col("Survived").cast("double").alias("label")))
    joined = scored.join(truth, "PassengerId")
    held_out = truth.where(F.pmod("PassengerId", F.lit(5)) == 0).count()
    assert scored.count() == held_out >= 200
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(joined)
    accuracy = joined.where(F.col("predicted") == F.col("label")).count() / held_out
    assert auc >= 0.72 and accuracy >= 0.70
    assert joined.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_hotspots_account_for_every_usable_position(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    clusters = jobs.hotspot_clusters(spark, data_dir).collect()
    main = spark.read.parquet(os.path.join(data_dir, "incident_main.parquet"))
    usable = main.where(usable_position("LOCATION_LATITUDE", "LOCATION_LONGITUDE")).count()
    assert len(clusters) == 10
    assert sum(r["incidents"] for r in clusters) == usable


def test_case_outcome_follows_the_crime_type(spark):
    # Made-up reports: 19 in 20 of type 110 end in an arrest, and 1 in 20 of type 330.
    rows = []
    for k in range(1000):
        row = dict.fromkeys(CURATED_SCHEMA.fieldNames())
        arrest = (k % 2 == 1) == (k // 2 % 20 != 0)
        row.update(CRIME_ID=str(k), CRIME_TYPE_ID=110 if k % 2 else 330, CRIME_STATUS_ID="AR" if arrest else "IC")
        rows.append(tuple(row.values()))
    scored = case_outcome_classifier(spark.createDataFrame(rows, CURATED_SCHEMA)).collect()
    assert 150 <= len(scored) <= 250
    assert sum(r["predicted"] == r["label"] for r in scored) >= 0.9 * len(scored)
    assert scored[0]["held_out_auc"] >= 0.88
