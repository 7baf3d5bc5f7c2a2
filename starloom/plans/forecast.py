"""Forecast of the result lines a competition will record.

Features come from what is known when a competition is announced: its host
country, start year and month, and how many puzzles it holds.  The label is the competition's number of result lines.  A
gradient-boosted tree regressor from Spark MLlib is trained on the log of
the label over competitions that already have lines, with a deterministic
split by competition id so that accuracy is measured on held-out
competitions.  Every competition then gets a forecast, announced ones
(without lines yet) included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Share of competitions, by id hash, held out from training.
HELD_OUT_PERCENT = 20


def competition_features(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per competition: ``id``, ``countryId``, ``year``, ``month``,
    ``n_puzzles`` and ``lines`` (its result lines, NULL when
    it has none yet), plus ``held_out``."""
    lines = (
        results.where(F.col("competitionId").isNotNull())
        .groupBy("competitionId")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    comp = competitions.select(
        "id",
        F.concat(F.lit("host:"), F.coalesce("countryId", F.lit(""))).alias("_host_name"),
        "countryId",
        F.coalesce("year", F.lit(0)).cast("double").alias("year"),
        F.coalesce("month", F.lit(0)).cast("double").alias("month"),
        F.size(F.filter(F.split(F.coalesce("eventSpecs", F.lit("")), " "), lambda s: s != "")).cast("double").alias(
            "n_puzzles"
        ),
    )
    joined = comp.join(lines, comp["id"] == lines["competitionId"], "left").drop("competitionId")
    held = (F.abs(F.xxhash64("id")) % 100) < HELD_OUT_PERCENT
    return joined.withColumn("held_out", held)


def attendance_pipeline(seed: int = 7) -> Pipeline:
    """Host one-hot encoding, feature assembly and a GBT regressor on log1p(lines)."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="_host_name", outputCol="_host", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_host"], outputCols=["_host_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["_host_vec", "year", "month", "n_puzzles"], outputCol="features"
            ),
            GBTRegressor(featuresCol="features", labelCol="_label", maxIter=40, maxDepth=4, seed=seed),
        ]
    )


@dataclass
class AttendanceForecast:
    model: PipelineModel
    predictions: DataFrame


def forecast_attendance(results: DataFrame, competitions: DataFrame, seed: int = 7) -> AttendanceForecast:
    """Train on competitions with lines outside the held-out share and
    forecast every competition: ``predicted_lines`` next to the actual
    ``lines`` (NULL for announced competitions)."""
    feats = competition_features(results, competitions).withColumn("_label", F.log1p("lines"))
    train = feats.where(F.col("lines").isNotNull() & ~F.col("held_out"))
    model = attendance_pipeline(seed).fit(train)
    scored = model.transform(feats).select(
        "id", "countryId", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
        F.col("n_puzzles").cast("int").alias("n_puzzles"), "held_out", "lines",
        F.greatest(F.round(F.expm1("prediction")), F.lit(0.0)).cast("long").alias("predicted_lines"),
    )
    return AttendanceForecast(model, scored)


def held_out_error(predictions: DataFrame) -> DataFrame:
    """Mean absolute error on held-out competitions with lines, for the
    model and for predicting the training mean: ``mae_model``, ``mae_mean``."""
    train_mean = predictions.where(F.col("lines").isNotNull() & ~F.col("held_out")).agg(F.avg("lines")).first()[0]
    held = predictions.where(F.col("lines").isNotNull() & F.col("held_out"))
    return held.agg(
        F.avg(F.abs(F.col("predicted_lines") - F.col("lines"))).alias("mae_model"),
        F.avg(F.abs(F.lit(float(train_mean)) - F.col("lines"))).alias("mae_mean"),
    )
