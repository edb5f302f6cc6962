"""Models trained with Spark MLlib: map hotspots, case outcomes, passenger survival.

Training and scoring run as distributed MLlib jobs over DataFrames; features
are built with MLlib transformers (indexers, one-hot encoders, assemblers),
so no row passes through Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.missing import drop_missing
from blotter.functions.cleaning import hour_of_time, usable_position
from blotter.operators.aggregates import upper_medians

LAT, LON = "LOCATION_LATITUDE", "LOCATION_LONGITUDE"


def hotspot_clusters(main: DataFrame, k: int = 10, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Group usable incident positions into ``k`` hotspots (k-means on
    latitude and longitude): each cluster's centre and incident count.

    k-means|| initialisation and every iteration are distributed passes; only
    the ``k`` centres travel to the driver.
    """
    points = (main.where(usable_position(LAT, LON))
              .select(F.col(LAT).cast("double").alias("lat"), F.col(LON).cast("double").alias("lon")))
    features = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    sizes = model.transform(features).groupBy("cluster").agg(F.count(F.lit(1)).alias("incidents"))
    spark = main.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_lat double, centre_lon double")
    return centre_rows.join(sizes, "cluster").orderBy("cluster")


def _held_out(key: Column, folds: int = 5) -> Column:
    """A stable one-in-``folds`` split of rows by a hash of their key."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == 0


def _probability_of_one(scored: DataFrame) -> Column:
    return vector_to_array(scored["probability"])[1]


def case_outcome_classifier(main: DataFrame, folds: int = 5) -> DataFrame:
    """Predict whether a report ends in an arrest or closure (status AR or CL).

    Features: crime type, area, premises, weapon, hour of occurrence, victim
    age, sex and descent. Reports are split by a hash of the report number;
    one fold in ``folds`` is held out and scored. Returns one row per held-out
    report with the probability, the prediction and the label, plus the
    held-out area under the ROC curve as a column.
    """
    rows = main.where(F.col("CRIME_STATUS_ID").isNotNull()).select(
        "CRIME_ID",
        F.col("CRIME_STATUS_ID").isin("AR", "CL").cast("double").alias("label"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c)
          for c in ("CRIME_TYPE_ID", "AREA_ID", "PREMIS_ID", "WEAPON_ID", "VICTIM_SEX", "VICTIM_DESCENT")],
        F.coalesce(hour_of_time("TIME_OCCURRENCE"), F.lit(-1)).cast("string").alias("hour"),
        F.coalesce(F.col("VICTIM_AGE"), F.lit(-1)).cast("double").alias("age"),
        _held_out(F.col("CRIME_ID"), folds).alias("held_out"))
    categorical = ["CRIME_TYPE_ID", "AREA_ID", "PREMIS_ID", "WEAPON_ID", "VICTIM_SEX", "VICTIM_DESCENT", "hour"]
    stages = [StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + ["age"], outputCol="features"),
              LogisticRegression(maxIter=50, regParam=0.01)]
    model = Pipeline(stages=stages).fit(rows.where(~F.col("held_out")))
    scored = model.transform(rows.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    return scored.select("CRIME_ID", _probability_of_one(scored).alias("probability"),
                         F.col("prediction").cast("int").alias("predicted"),
                         F.col("label").cast("int").alias("label"), F.lit(auc).alias("held_out_auc"))


SURVIVAL_FILLED = ("Age", "Fare", "SibSp")


def survival_classifier(passengers: DataFrame, folds: int = 5) -> DataFrame:
    """Learn survival from the passenger list and score held-out passengers.

    Each passenger id counts once (its rows are copies) and unknown outcomes
    are left out. Passengers whose id is divisible by ``folds`` are held out.
    Missing Age, Fare and SibSp are filled with the upper median of the
    training values. Returns id, probability of survival and the prediction.
    """
    people = drop_missing(passengers, "Survived").dropDuplicates(["PassengerId"])
    people = people.withColumn("held_out", F.pmod(F.col("PassengerId"), F.lit(folds)) == 0)
    train = people.where(~F.col("held_out"))
    fills = upper_medians(train, SURVIVAL_FILLED)
    filled = people.select(
        "PassengerId", "held_out", F.col("Survived").cast("double").alias("label"),
        F.coalesce(F.col("Pclass").cast("string"), F.lit("none")).alias("Pclass"),
        F.coalesce(F.col("Sex"), F.lit("none")).alias("Sex"),
        F.coalesce(F.col("Embarked"), F.lit("none")).alias("Embarked"),
        F.col("Parch").cast("double").alias("Parch"),
        *[F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                     F.lit(fills[c]).cast("double")).alias(c) for c in SURVIVAL_FILLED])
    filled = filled.na.fill(0.0, subset=["Parch", *SURVIVAL_FILLED])
    categorical = ["Pclass", "Sex", "Embarked"]
    stages = [StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                            outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in categorical] + ["Age", "Fare", "SibSp", "Parch"],
                              outputCol="features"),
              LogisticRegression(maxIter=100, regParam=0.01)]
    model = Pipeline(stages=stages).fit(filled.where(~F.col("held_out")))
    scored = model.transform(filled.where(F.col("held_out")))
    probability = _probability_of_one(scored)
    return scored.select("PassengerId", probability.alias("probability"),
                         F.when(probability >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))
