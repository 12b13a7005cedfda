"""Fit, score and inspect model chains on split station-hours."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridecast.functions.columns import abs_error, pct_error
from ridecast.ml import presets
from ridecast.operators.splits import TEST, TRAIN, VALIDATION


def fit_chain(features_df: DataFrame, features: Sequence[str], learner, log_target: bool = False,
              fit_split: str | Sequence[str] = TRAIN, feature_stages=()) -> PipelineModel:
    """Fit imputation + assembly + learner on the rows of ``fit_split``.

    The rows are dealt to all cores and kept for the fit, which reads them many times.
    """
    splits = [fit_split] if isinstance(fit_split, str) else list(fit_split)
    rows = presets.with_label(features_df.filter(F.col("split").isin(splits)), log_target)
    rows = rows.repartition(features_df.sparkSession.sparkContext.defaultParallelism, "instant").persist()
    try:
        return presets.model_chain(features, learner, log_target, feature_stages).fit(rows)
    finally:
        rows.unpersist()


def split_metrics(scored: DataFrame, model_name: str,
                  splits: Sequence[str] = (TRAIN, VALIDATION, TEST),
                  target: str = "cnt", prediction: str = "prediction") -> DataFrame:
    """MAE and MAPE of a scored table per split (one aggregation pass)."""
    df = scored.filter(F.col("split").isin(list(splits)))
    return (df.groupBy("split")
            .agg(F.avg(abs_error(target, prediction)).alias("mae"),
                 F.avg(pct_error(target, prediction)).alias("mape"))
            .select(F.lit(model_name).alias("model_name"), "split", "mae", "mape"))


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) of the tree learner inside a fitted chain."""
    tree = next(s for s in reversed(model.stages) if hasattr(s, "featureImportances"))
    vec = tree.featureImportances.toArray()
    return [(f, float(vec[i])) for i, f in enumerate(features)]


def importance_table(spark, pairs: Sequence[tuple[str, float]], threshold: float) -> DataFrame:
    """Features by importance (desc, then name), running sum and selection flag.

    One row per feature (tens of rows), so the unpartitioned window is cheap.
    """
    df = spark.createDataFrame(list(pairs), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    cum = F.sum("importance").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (df.withColumn("cumulative", cum)
            .withColumn("selected", F.col("cumulative") <= F.lit(threshold)))


def selected_features(pairs: Sequence[tuple[str, float]], threshold: float) -> list[str]:
    """Feature names kept by cumulative importance (the crossing one excluded)."""
    ordered = sorted(pairs, key=lambda p: (-p[1], p[0]))
    kept, total = [], 0.0
    for name, imp in ordered:
        total += imp
        if total <= threshold:
            kept.append(name)
    if not kept:
        raise ValueError(f"no feature stays within cumulative importance {threshold}")
    return kept


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
