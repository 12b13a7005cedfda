"""Feature presets and model chains.

Two presets reproduce the two feature sets of the demand study:

* ``study``: daylight period code, rush hours 7-9/16-18, cyclic hour (23),
  season (4), daylight period (4) and weekday (6), weather sums, log wind
  speed and weather-code indicators learned from the training rows.
* ``serving``: cyclic hour (24) and season (4), weather sums, daylight labels
  from the cyclic hour with indicators learned from the training rows, and
  the raw calendar/weather codes (``mnth`` kept).

A model chain appends median imputation (learned from the fit rows),
vector assembly, the learner and, for log-target learners, ``expm1`` so the
saved chain always predicts rentals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.ml import stages
from ridecast.operators.features import SERVING_LEAKAGE, STUDY_LEAKAGE, STUDY_RUSH_HOURS

TRAIN_ROWS = "split = 'train'"
ROW_KEY = ["instant", "station_id", "dteday", "hr"]

STUDY_BASE_FEATURES = [
    "yr", "holiday", "workingday", "temp", "hum", "rush_hour", "hr_sin", "hr_cos",
    "season_sin", "season_cos", "daylight_period_sin", "daylight_period_cos",
    "weekday_sin", "weekday_cos", "temp_hum", "temp_windspeed", "hum_windspeed",
    "windspeed_log",
]
SERVING_BASE_FEATURES = [
    "yr", "mnth", "holiday", "weekday", "workingday", "weathersit", "temp", "hum",
    "windspeed", "hr_sin", "hr_cos", "season_sin", "season_cos", "temp_hum",
    "temp_windspeed", "hum_windspeed",
]
_BOOKKEEPING = ["system_id", "loaded_at", "versions"]


def study_feature_stages(fit_filter: str = TRAIN_ROWS) -> list:
    return [
        stages.DaylightPeriod(fromCyclic=False),
        stages.RushHourFlag(hours=list(STUDY_RUSH_HOURS)),
        stages.CyclicEncoder(columns=["hr", "season", "daylight_period", "weekday"],
                             periods=[23.0, 4.0, 4.0, 6.0], dropSource=True,
                             keepColumns=["hr"]),
        stages.WeatherSums(),
        stages.Log1pReplace(inputCol="windspeed"),
        stages.OneHotDropFirst(inputCol="weathersit", fitFilter=fit_filter),
        stages.ColumnDropper(columns=[c for c in STUDY_LEAKAGE if c not in ("instant", "dteday")]
                             + _BOOKKEEPING),
    ]


def serving_feature_stages(fit_filter: str = TRAIN_ROWS) -> list:
    return [
        stages.CyclicEncoder(columns=["hr", "season"], periods=[24.0, 4.0], dropSource=True,
                             keepColumns=["hr"]),
        stages.WeatherSums(),
        stages.DaylightPeriod(fromCyclic=True),
        stages.OneHotDropFirst(inputCol="daylight_period", fitFilter=fit_filter),
        stages.ColumnDropper(columns=[c for c in SERVING_LEAKAGE if c not in ("instant", "dteday")]
                             + _BOOKKEEPING),
    ]


def feature_stages(preset: str, fit_filter: str = TRAIN_ROWS) -> list:
    if preset == "study":
        return study_feature_stages(fit_filter)
    if preset == "serving":
        return serving_feature_stages(fit_filter)
    raise ValueError(f"unknown feature preset {preset!r}")


def fit_features(split_df: DataFrame, preset: str, unseen: str = "error") -> tuple[PipelineModel, list[str]]:
    """Fit a preset on the training rows; return the model and its feature names.

    ``unseen`` says what a category that the training rows lack does later: fail the job
    (``error``) or have no indicator set (``zero``).
    """
    parts = feature_stages(preset)
    for stage in parts:
        if isinstance(stage, stages.OneHotDropFirst):
            stage.set(stage.handleUnseen, unseen)
    model = Pipeline(stages=parts).fit(split_df)
    base = STUDY_BASE_FEATURES if preset == "study" else SERVING_BASE_FEATURES
    onehot = [s for s in model.stages if isinstance(s, stages.OneHotDropFirstModel)]
    return model, base + [c for s in onehot for c in s.outputColumns()]


def model_chain(features: Sequence[str], learner, log_target: bool = False,
                feature_stages_: Sequence = ()) -> Pipeline:
    """Optional feature stages, median imputation, assembly, learner (and expm1)."""
    imputed = [f"{c}__imp" for c in features]
    chain = list(feature_stages_) + [
        Imputer(inputCols=list(features), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        learner.setFeaturesCol("features").setLabelCol("label").setPredictionCol("prediction"),
    ]
    if log_target:
        chain.append(stages.ExpM1(inputCol="prediction", outputCol="prediction"))
    return Pipeline(stages=chain)


def with_label(df: DataFrame, log_target: bool, target: str = "cnt") -> DataFrame:
    y = F.col(target).cast("double")
    return df.withColumn("label", F.log1p(y) if log_target else y)
