"""Forecast-label models trained on earlier readings and scored on later ones.

A random forest from Spark ML learns each label from a reading's non-target
features. Before it is trusted, it is trained on the older part of the training
period and compared on the newer part with always predicting the most frequent
training label; the better of the two scores the held-out readings.

The next day's mean index is forecast by a stored regression forest, which can be
loaded and applied to new readings without training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airloom.config import ensure_checkpoint_dir, new_workspace
from airloom.functions.numeric import utc_date
from airloom.plans.features import feature_frame
from airloom.schemas import NUMERIC_FEATURES, TARGET_COLUMNS

SPLIT_AT = dt.datetime(2024, 12, 15, tzinfo=dt.timezone.utc)
#: Readings before this time have a complete label before the first forecast is made.
LABELS_KNOWN_BEFORE = SPLIT_AT - dt.timedelta(days=1)
VALIDATION_SHARE = 0.2
MISSING = -999.0
FEATURE_INPUTS = [c for c in NUMERIC_FEATURES if c not in TARGET_COLUMNS]


def _encoders(numeric: list[str]) -> list[StringIndexer | VectorAssembler]:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in ["dominant_poll", "aqi_cat_label"]
    ]
    assembler = VectorAssembler(
        inputCols=numeric + ["dominant_poll_idx", "aqi_cat_label_idx"], outputCol="_x", handleInvalid="keep"
    )
    return [*indexers, assembler]


def _pipeline(label_offset: int) -> Pipeline:
    forest = RandomForestClassifier(
        labelCol="_y", featuresCol="_x", predictionCol="_pred", numTrees=60, maxDepth=8, seed=17
    )
    return Pipeline(stages=[*_encoders(FEATURE_INPUTS), forest])


def _prepared(rows: DataFrame, label: str, label_offset: int) -> DataFrame:
    filled = rows.fillna(MISSING, subset=FEATURE_INPUTS)
    return filled.withColumn("_y", (F.col(label) + F.lit(label_offset)).cast("double"))


def majority_label(train: DataFrame, label: str) -> int:
    counts = train.groupBy(label).count().orderBy(F.col("count").desc(), F.col(label).asc())
    return int(counts.first()[label])


def _accuracy(scored: DataFrame, label: str, prediction: str) -> float:
    agg = scored.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(agg["a"] or 0.0)


def train_and_score(features: DataFrame, label: str, label_offset: int = 0) -> DataFrame:
    """(city, timestamp, label, predicted) for rows on or after the split, trained before it."""
    ensure_checkpoint_dir(features.sparkSession)
    rows = features.filter(F.col(label).isNotNull()).checkpoint()
    train = _prepared(rows.filter(F.col("timestamp") < F.lit(SPLIT_AT)), label, label_offset).cache()
    test = _prepared(rows.filter(F.col("timestamp") >= F.lit(SPLIT_AT)), label, label_offset)
    majority = majority_label(train, label)

    ts_num = F.unix_micros("timestamp")
    cut_value = train.select(F.percentile_approx(ts_num, 1 - VALIDATION_SHARE, 10000).alias("c")).first()["c"]
    older, newer = train.filter(ts_num < F.lit(cut_value)), train.filter(ts_num >= F.lit(cut_value))

    use_model = older.select(label).distinct().count() > 1
    if use_model:
        trial = _pipeline(label_offset).fit(older).transform(newer)
        trial = trial.withColumn("_p", (F.col("_pred") - F.lit(label_offset)).cast("long"))
        model_acc = _accuracy(trial, label, "_p")
        base_acc = _accuracy(newer.withColumn("_p", F.lit(majority_label(older, label))), label, "_p")
        use_model = model_acc >= base_acc
    if use_model:
        scored = _pipeline(label_offset).fit(train).transform(test)
        predicted = (F.col("_pred") - F.lit(label_offset)).cast("long")
    else:
        scored = test
        predicted = F.lit(majority).cast("long")
    out = scored.select("city", "timestamp", F.col(label).cast("long").alias("label"), predicted.alias("predicted"))
    train.unpersist()
    return out


def trend_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the forecast trend label (-1, 0, 1)."""
    return train_and_score(feature_frame(spark, tables_dir), "target_trend_direction", label_offset=1)


def day1_category_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the first forecast entry's index category (0-5)."""
    return train_and_score(feature_frame(spark, tables_dir), "target_aqi_cat_day1")


def with_next_day_mean(features: DataFrame) -> DataFrame:
    """Adds ``label``: the mean index of the city's readings on the UTC date after the row's, null when none."""
    day = utc_date(F.col("timestamp"))
    means = features.groupBy("city", F.date_sub(day, 1).alias("_day")).agg(F.avg("aqi").alias("label"))
    return features.withColumn("_day", day).join(means, ["city", "_day"], "left").drop("_day")


def store_next_day_model(labelled: DataFrame, path: str) -> bool:
    """Train on all rows with a label and store the model at ``path``; False, and nothing stored, without such rows."""
    train = labelled.where(F.col("label").isNotNull()).fillna(MISSING, subset=NUMERIC_FEATURES)
    if train.isEmpty():
        return False
    forest = RandomForestRegressor(
        labelCol="label", featuresCol="_x", predictionCol="predicted", numTrees=60, maxDepth=6, minInstancesPerNode=5, seed=17
    )
    Pipeline(stages=[*_encoders(NUMERIC_FEATURES), forest]).fit(train).write().save(path)
    return True


def forecast_next_day(features: DataFrame, path: str) -> DataFrame:
    """``features`` with ``predicted`` from the stored model."""
    return PipelineModel.load(path).transform(features.fillna(MISSING, subset=NUMERIC_FEATURES))


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's forecast of its city's mean index on the next day."""
    ensure_checkpoint_dir(spark)
    rows = with_next_day_mean(feature_frame(spark, tables_dir)).checkpoint()
    path = f"{new_workspace(spark, 'next_day_forecast')}/model"
    new = rows.where(F.col("timestamp") >= F.lit(SPLIT_AT))
    if store_next_day_model(rows.where(F.col("timestamp") < F.lit(LABELS_KNOWN_BEFORE)), path):
        new = forecast_next_day(new, path)
    else:
        new = new.withColumn("predicted", F.lit(None).cast("double"))
    return new.select("city", "timestamp", "label", "predicted")
