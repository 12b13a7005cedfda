"""Feature tables, model training, selection, tuning and scoring jobs.

Each job takes ``(spark, data_dir)``. The split station-hours and the
feature tables are written once per session under the shared folder and
reused; fitted chains are kept per session and data set, keyed by their
full learner specification, so reports that need the same fit (a training
report, its importance selection, the save/reload check) fit it once.
Training sets are never collected: MLlib trains on the partitioned table.
"""

from __future__ import annotations

import datetime
import os
import random
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.functions.columns import abs_error, pct_error
from ridecast.ml import kernels, learners, presets, stages, training
from ridecast.operators import evaluation, history
from ridecast.operators import scenarios as scen
from ridecast.operators.splits import TEST, TRAIN, VALIDATION
from ridecast.plans.ingest_jobs import load_current_hours
from ridecast.plans.split_jobs import split_hours
from ridecast.schema import STATION_HOUR_KEY
from ridecast.session import new_output_dir
from ridecast.sources.sinks import materialize
from ridecast.sources.tables import read_table, table_version

_SESSION_CACHE: dict[tuple, object] = {}

FOREST_SPEC = ("random_forest", (("num_trees", 100), ("max_depth", None)))
SERVING_FOREST_SPEC = ("random_forest", (("num_trees", 100), ("max_depth", 10)))
BOOSTING_SPEC = ("boosted_trees", (("max_iter", 100), ("max_depth", 6), ("step_size", 0.3)))
LEAF_LIMITED_SPEC = ("leaf_limited_boosting", (("max_iter", 100), ("num_leaves", 31),
                                               ("step_size", 0.1), ("min_rows_per_leaf", 20)))
FOREST_THRESHOLD = 0.991
BOOSTING_THRESHOLD = 0.995
KEY_COLUMNS = ["instant", "station_id", "dteday", "hr", "split", "cnt"]


def _data_key(spark: SparkSession, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, data_dir, table_version(spark, data_dir, "rental_hours")


def _cached(key: tuple, build):
    if key not in _SESSION_CACHE:
        _SESSION_CACHE[key] = build()
    return _SESSION_CACHE[key]


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cached(_data_key(spark, data_dir) + ("split",), lambda: split_hours(spark, data_dir))


def prepared_features(spark: SparkSession, data_dir: str, preset: str):
    """(feature table, feature names, fitted feature model) of a preset, written once."""
    def build():
        split = split_table(spark, data_dir)
        model, names = presets.fit_features(split, preset)
        table = materialize(model.transform(split).select(*KEY_COLUMNS, *names),
                            f"{preset}_features")
        return table, names, model
    return _cached(_data_key(spark, data_dir) + ("features", preset), build)


def _learner(spec):
    name, params = spec
    return learners.by_name(name, **dict(params))


def fitted_chain(spark: SparkSession, data_dir: str, preset: str, spec, log_target: bool = False,
                 features: Sequence[str] | None = None, fit_split=TRAIN) -> PipelineModel:
    """Imputation + assembly + learner fitted on the preset's training rows (cached)."""
    table, names, _ = prepared_features(spark, data_dir, preset)
    feats = tuple(features or names)
    fit_splits = (fit_split,) if isinstance(fit_split, str) else tuple(fit_split)
    spec = (spec[0], tuple(sorted(spec[1])))
    key = _data_key(spark, data_dir) + ("chain", preset, spec, log_target, feats, fit_splits)
    return _cached(key, lambda: training.fit_chain(table, feats, _learner(spec), log_target,
                                                   fit_splits))


def _save(model: PipelineModel, spark: SparkSession, name: str) -> str:
    path = os.path.join(new_output_dir(spark, "models"), name)
    model.write().overwrite().save(path)
    return path


# ---------------------------------------------------------------- feature tables

def study_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's feature table (written): key, split, cnt and 21 features."""
    table, names, _ = prepared_features(spark, data_dir, "study")
    return table.select(*KEY_COLUMNS, *names)


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving feature table (written): key, split, cnt and 19 features."""
    table, names, _ = prepared_features(spark, data_dir, "serving")
    return table.select(*KEY_COLUMNS, *names)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of the study feature table in (dteday, hr, station_id) order."""
    return study_features(spark, data_dir).orderBy("dteday", "hr", "station_id").limit(5)


def one_hot_encode(spark: SparkSession, data_dir: str, column: str = "weathersit",
                   unseen: str = "error") -> DataFrame:
    """Indicators of a code column learned from the training rows, first dropped."""
    split = split_table(spark, data_dir)
    model = stages.OneHotDropFirst(inputCol=column, fitFilter=presets.TRAIN_ROWS,
                                   handleUnseen=unseen).fit(split)
    return model.transform(split).select("instant", "station_id", "dteday", "hr", "split",
                                         *model.outputColumns())


def standardize(spark: SparkSession, data_dir: str,
                columns: Sequence[str] = ("temp", "atemp", "hum", "windspeed")) -> DataFrame:
    """Features centred and scaled by the training rows' mean and population deviation."""
    split = split_table(spark, data_dir)
    model = stages.Standardizer(inputCols=list(columns), fitFilter=presets.TRAIN_ROWS).fit(split)
    return model.transform(split).select("instant", "station_id", "dteday", "hr", "split",
                                         *columns)


# ---------------------------------------------------------------- training reports

def _report(spark, data_dir, preset, spec, model_name, log_target=False,
            splits=(TRAIN, VALIDATION, TEST), save_as: str | None = None) -> DataFrame:
    table, _, _ = prepared_features(spark, data_dir, preset)
    model = fitted_chain(spark, data_dir, preset, spec, log_target)
    if save_as:
        _save(model, spark, save_as)
    return training.split_metrics(model.transform(table), model_name, splits)


def random_forest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree forest, all features per split, on the study features; saved."""
    return _report(spark, data_dir, "study", FOREST_SPEC, "random_forest",
                   save_as="random_forest")


def boosted_trees_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-6 boosting, 100 rounds at rate 0.3, on the study features; saved."""
    return _report(spark, data_dir, "study", BOOSTING_SPEC, "boosted_trees",
                   save_as="boosted_trees")


def leaf_limited_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosting with at most 31 leaves and 20 rows per leaf, rate 0.1."""
    return _report(spark, data_dir, "study", LEAF_LIMITED_SPEC, "leaf_limited_boosting")


def log_target_training(spark: SparkSession, data_dir: str, spec=BOOSTING_SPEC) -> DataFrame:
    """Learner fitted on log1p(cnt), scored in rentals; the saved chain predicts rentals."""
    return _report(spark, data_dir, "study", spec, f"{spec[0]}_log_target", log_target=True,
                   save_as=f"{spec[0]}_log_target")


def _kernel_scores(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """MAE and MAPE per split of support-vector regressions on standardized study features."""
    def build():
        table, features, _ = prepared_features(spark, data_dir, "study")
        table = table.filter(F.col("split").isin(TRAIN, VALIDATION))
        scaled = stages.Standardizer(inputCols=list(features), fitFilter=presets.TRAIN_ROWS).fit(table).transform(table)
        models = kernels.fit_kernels(scaled.filter(presets.TRAIN_ROWS), features, "cnt", names)
        return {name: materialize(training.split_metrics(kernels.predict(scaled, model, features), name, (TRAIN, VALIDATION)),
                                  f"{name}_kernel_scores") for name, model in models.items()}
    return _cached(_data_key(spark, data_dir) + ("kernels", *names), build)


def kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-vector regression with an RBF kernel (C 1, epsilon 0.1) on standardized study features."""
    return _kernel_scores(spark, data_dir, ["rbf"])["rbf"].withColumn("model_name", F.lit("kernel_regression"))


def kernel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same regression with each kernel, ranked by validation MAE; all are fitted in the same passes."""
    out = None
    for scores in _kernel_scores(spark, data_dir, list(kernels.KERNELS)).values():
        out = scores if out is None else out.unionByName(scores)
    validation = out.filter(F.col("split") == VALIDATION).select("model_name", F.col("mae").alias("by"))
    ranks = validation.select("model_name", F.row_number().over(Window.orderBy("by", "model_name")).alias("rank"))
    return out.join(ranks, "model_name").select(F.col("model_name").alias("kernel"), "split", "mae", "mape", "rank")


# ---------------------------------------------------------------- selection

def _importance_pairs(spark, data_dir, model_kind: str):
    _, names, _ = prepared_features(spark, data_dir, "study")
    if model_kind == "random_forest":
        model = fitted_chain(spark, data_dir, "study", FOREST_SPEC)
        return training.importances(model, names), FOREST_THRESHOLD
    model = fitted_chain(spark, data_dir, "study", BOOSTING_SPEC, log_target=True)
    return training.importances(model, names), BOOSTING_THRESHOLD


def selected(spark: SparkSession, data_dir: str, model_kind: str = "random_forest") -> list[str]:
    pairs, threshold = _importance_pairs(spark, data_dir, model_kind)
    return training.selected_features(pairs, threshold)


def importance_selection(spark: SparkSession, data_dir: str,
                         model_kind: str = "random_forest") -> DataFrame:
    """Features of a fitted tree model kept by cumulative importance."""
    pairs, threshold = _importance_pairs(spark, data_dir, model_kind)
    training.selected_features(pairs, threshold)  # fails on an empty selection
    return training.importance_table(spark, pairs, threshold)


def full_vs_reduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest (raw target) and boosting (log target), all vs. selected features."""
    table, names, _ = prepared_features(spark, data_dir, "study")
    out = None
    for model_name, spec, log_target, kind in [
            ("random_forest", FOREST_SPEC, False, "random_forest"),
            ("boosted_trees", BOOSTING_SPEC, True, "boosted_trees")]:
        for feature_set, feats in [("full", list(names)),
                                   ("reduced", selected(spark, data_dir, kind))]:
            model = fitted_chain(spark, data_dir, "study", spec, log_target, feats)
            m = (training.split_metrics(model.transform(table), model_name, (TRAIN, VALIDATION))
                 .select("model_name", F.lit(feature_set).alias("feature_set"), "split",
                         F.lit(len(feats)).cast("int").alias("n_features"), "mae", "mape"))
            out = m if out is None else out.unionByName(m)
    return out


def union_train_validation(spark: SparkSession, data_dir: str,
                           features: Sequence[str] | None = None) -> DataFrame:
    """Train and validation rows stacked as 'fit', test rows as 'test', on a feature list."""
    feats = list(features or selected(spark, data_dir))
    table = study_features(spark, data_dir)
    fit = table.filter(F.col("split").isin(TRAIN, VALIDATION)).withColumn("split", F.lit("fit"))
    test = table.filter(F.col("split") == TEST)
    cols = ["instant", "station_id", "dteday", "hr", "split", "cnt", *feats]
    return fit.select(*cols).unionByName(test.select(*cols))


# ---------------------------------------------------------------- training over time

def past_demand_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a station's own past demand adds to the study features, per split.

    A station-hour without past demand is fitted and scored like others: -1, which no demand
    can be, stands for what is missing, so trees can tell it apart.
    """
    table, names, _ = prepared_features(spark, data_dir, "study")
    past = history.past_demand(load_current_hours(spark, data_dir)).select(
        *STATION_HOUR_KEY, *(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in history.PAST_DEMAND))
    table = materialize(table.join(past, STATION_HOUR_KEY, "left"), "past_demand_features")
    longer = [*names, *history.PAST_DEMAND]
    models = {"study": fitted_chain(spark, data_dir, "study", BOOSTING_SPEC, log_target=True),
              "past_demand": training.fit_chain(table, longer, _learner(BOOSTING_SPEC), log_target=True)}
    out = None
    for name, model in models.items():
        scores = evaluation.error_metrics(model.transform(table), ["split"], actual="cnt", predicted="prediction").select(
            F.lit(name).alias("feature_set"), "split", "rows", "mae", "mape")
        out = scores if out is None else out.unionByName(scores)
    return out


def quarter_backtest(hours: DataFrame, start: datetime.date, spec=BOOSTING_SPEC) -> DataFrame:
    """Train on all station-hours before ``start`` and score the quarter that begins there.

    Encodings, medians and the baseline, too, are learned from the earlier rows alone.
    """
    end = F.add_months(F.lit(start), 3)
    rows = hours.filter(F.col("dteday") < end).withColumn(
        "split", F.when(F.col("dteday") < F.lit(start), TRAIN).otherwise(TEST))
    features, names = presets.fit_features(rows, "study", unseen="zero")
    table = materialize(features.transform(rows).select(*KEY_COLUMNS, *names), "quarter_features")
    model = training.fit_chain(table, names, _learner(spec), log_target=True)
    earlier = table.filter(F.col("split") == TRAIN)
    count, mean = earlier.agg(F.count(F.lit(1)), F.avg("cnt")).first()
    by_hour = earlier.groupBy("hr").agg(F.avg("cnt").alias("usual"))
    scored = model.transform(table.filter(F.col("split") == TEST)).join(by_hour, "hr", "left")
    return scored.agg(
        F.lit(start).alias("quarter"), F.lit(count).cast("bigint").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.avg(abs_error("cnt", "prediction")).alias("mae"), F.avg(pct_error("cnt", "prediction")).alias("mape"),
        F.avg(F.abs(F.col("cnt") - F.coalesce("usual", F.lit(mean)))).alias("baseline_mae"))


def walk_forward_backtest(spark: SparkSession, data_dir: str, test_year: int = 2012) -> DataFrame:
    """The model retrained at the start of each quarter of the test year, scored on that quarter."""
    hours = load_current_hours(spark, data_dir)
    quarter = F.trunc("dteday", "quarter")
    first = hours.agg(F.min("dteday")).first()[0]
    found = hours.filter(F.year("dteday") == test_year).select(quarter.alias("quarter")).distinct().collect()
    out = None
    for start in sorted(row["quarter"] for row in found if row["quarter"] > first):
        scores = materialize(quarter_backtest(hours, start), "quarter_scores")
        out = scores if out is None else out.unionByName(scores)
    if out is None:
        return spark.createDataFrame([], "quarter date, train_rows bigint, test_rows bigint, mae double, mape double, baseline_mae double")
    return out


# ---------------------------------------------------------------- tuning

# Search space of the boosting study: rounds 50-999, depth 3-9, learning
# rate 0.01-0.30, row subsample 0.7-1.0, feature share 0.7-1.0, at least
# 1-20 rows per leaf. Regularisers without an MLlib counterpart are left out.
SEARCH_SPACE = {
    "max_iter": ("int", 50, 999),
    "max_depth": ("int", 3, 9),
    "step_size": ("float", 0.01, 0.30),
    "subsample": ("float", 0.7, 1.0),
    "feature_share": ("float", 0.7, 1.0),
    "min_instances_per_node": ("int", 1, 20),
}


def draw_settings(n_iter: int, seed: int = 42, space=None) -> list[dict]:
    """``n_iter`` settings drawn from the search space with a fixed seed."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_iter):
        s = {}
        for name, (kind, lo, hi) in (space or SEARCH_SPACE).items():
            s[name] = rng.randint(lo, hi) if kind == "int" else round(rng.uniform(lo, hi), 4)
        out.append(s)
    return out


def _booster(setting: dict):
    return learners.boosted_trees(
        max_iter=setting["max_iter"], max_depth=setting["max_depth"],
        step_size=setting["step_size"], subsample=setting["subsample"],
        feature_subset=str(setting["feature_share"]),
        min_instances_per_node=setting["min_instances_per_node"])


def time_folds(rows: DataFrame, k: int = 3) -> DataFrame:
    """Contiguous, unshuffled folds in (dteday, hr, station_id) order.

    Positions come from per-hour counts (a table bounded by the calendar):
    a row's fold follows from the rows before its hour plus its rank within
    the hour, so no global sort of the fact rows is needed. The first n mod k
    folds get one extra row.
    """
    per_hour = rows.groupBy("dteday", "hr").agg(F.count(F.lit(1)).alias("n"))
    running = Window.orderBy("dteday", "hr").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_hour.withColumn("before", F.coalesce(F.sum("n").over(running), F.lit(0)))
    n = per_hour.agg(F.sum("n")).first()[0] or 0
    within = Window.partitionBy("dteday", "hr").orderBy("station_id")
    pos = (rows.join(offsets.select("dteday", "hr", "before"), ["dteday", "hr"])
           .withColumn("pos", F.col("before") + F.row_number().over(within) - 1))
    size, extra = divmod(n, k)
    big = (size + 1) * extra
    fold = F.when(F.col("pos") < big, F.floor(F.col("pos") / (size + 1))).otherwise(
        extra + F.floor((F.col("pos") - big) / F.greatest(F.lit(size), F.lit(1))))
    return pos.withColumn("fold", fold.cast("int")).drop("before", "pos")


def randomized_search(spark: SparkSession, data_dir: str, n_iter: int = 100, folds: int = 3,
                      seed: int = 42, space=None) -> DataFrame:
    """Boosting settings scored by time-ordered k-fold CV on log1p(cnt); the best one.

    Each setting is fitted k times (train on k-1 folds, MAE on the held-out
    fold, log scale) and the mean fold MAE ranks it.
    """
    return _search(spark, data_dir, n_iter, folds, seed, space)["frame"]


def _search(spark, data_dir, n_iter, folds, seed, space=None):
    key = _data_key(spark, data_dir) + ("search", n_iter, folds, seed, repr(space))

    def build():
        table, names, _ = prepared_features(spark, data_dir, "study")
        train = materialize(time_folds(table.filter(F.col("split") == TRAIN), folds), "cv_folds")
        train = presets.with_label(train, True)
        results = []
        for setting in draw_settings(n_iter, seed, space):
            maes = []
            for f in range(folds):
                chain = presets.model_chain(names, _booster(setting), log_target=False)
                model = chain.fit(train.filter(F.col("fold") != f))
                held = model.transform(train.filter(F.col("fold") == f))
                maes.append(held.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0])
            results.append((sum(maes) / len(maes), setting))
        best_mae, best = min(results, key=lambda r: r[0])
        frame = spark.createDataFrame(
            [(training.params_json(best), float(best_mae), float(__import__("math").expm1(best_mae)),
              len(results))],
            "params string, cv_log_mae double, expm1_cv_log_mae double, settings_tried int")
        return {"frame": frame, "best": best}
    return _cached(key, build)


def final_model(spark: SparkSession, data_dir: str, setting: dict | None = None,
                selected_by: str = "boosted_trees") -> DataFrame:
    """Boosting refitted on train + validation (log target); holdout predictions.

    ``setting`` is one as in :data:`SEARCH_SPACE`; without it the full search picks it.
    Features are those that ``selected_by`` keeps. The model is saved and the
    predictions written; negatives are kept.
    """
    best = setting or _search(spark, data_dir, 100, 3, 42)["best"]
    union = union_train_validation(spark, data_dir, selected(spark, data_dir, selected_by))
    feats = [c for c in union.columns if c not in KEY_COLUMNS]
    model = training.fit_chain(union, feats, _booster(best), log_target=True, fit_split="fit")
    _save(model, spark, "final_model")
    preds = model.transform(union.filter(F.col("split") == TEST)).select(
        "instant", "station_id", "dteday", "hr", "cnt", F.col("prediction").alias("predicted"))
    return materialize(preds, "final_predictions")


# ---------------------------------------------------------------- serving models

def parameterized_training(spark: SparkSession, data_dir: str, model: str = "random_forest",
                           **settings) -> DataFrame:
    """A chosen learner with user settings on the serving features; all three splits."""
    if model == "random_forest":
        settings.setdefault("max_depth", 10)
        settings.setdefault("num_trees", 100)
    spec = (model, tuple(sorted(settings.items())))
    return _report(spark, data_dir, "serving", spec, model)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest (depth 10), boosting and leaf-limited boosting on the serving features."""
    table, _, _ = prepared_features(spark, data_dir, "serving")
    out = None
    for name, spec in [("random_forest", SERVING_FOREST_SPEC), ("boosted_trees", BOOSTING_SPEC),
                       ("leaf_limited_boosting", LEAF_LIMITED_SPEC)]:
        m = training.split_metrics(
            fitted_chain(spark, data_dir, "serving", spec).transform(table), name,
            (VALIDATION, TEST))
        wide = m.groupBy("model_name").agg(
            F.max(F.when(F.col("split") == VALIDATION, F.col("mae"))).alias("val_mae"),
            F.max(F.when(F.col("split") == VALIDATION, F.col("mape"))).alias("val_mape"),
            F.max(F.when(F.col("split") == TEST, F.col("mae"))).alias("test_mae"),
            F.max(F.when(F.col("split") == TEST, F.col("mape"))).alias("test_mape"))
        out = wide if out is None else out.unionByName(wide)
    return out


def scenario_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if requests with canonical labels, validity and the first failing check."""
    return scen.scenario_intake(read_table(spark, data_dir, "scenarios"))


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather and season codes of the canonical request labels."""
    return scen.label_lookup(scenario_intake(spark, data_dir))


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows of valid requests, calendar codes derived from the date."""
    return scen.scenario_features(scenario_intake(spark, data_dir))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario rows given exactly the serving features' columns, order and types."""
    reference = serving_features(spark, data_dir).drop(*KEY_COLUMNS).schema
    return scen.align_features(scenario_features(spark, data_dir), reference,
                               keep=["scenario_id"])


def scenario_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-forest demand predictions for valid what-if requests (written).

    Requests go through the feature stages fitted in training (the daylight
    encoder is reused, not refitted per request), are aligned to the
    training features, and are scored by the forest: a narrow map, no shuffle.
    """
    _, names, feature_model = prepared_features(spark, data_dir, "serving")
    model = fitted_chain(spark, data_dir, "serving", SERVING_FOREST_SPEC)
    requests = scenario_features(spark, data_dir).withColumn("request_system", F.col("system_id"))
    rows = feature_model.transform(requests)
    ids = rows.select("scenario_id", "request_system", *names)
    scored = model.transform(ids).select(
        "scenario_id", F.col("request_system").alias("system_id"),
        F.col("prediction").alias("predicted"),
        F.bround("prediction", 0).cast("bigint").alias("predicted_rounded"))
    return materialize(scored, "scored_requests")


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the log-target feature-and-model chain, reload it, rescore the holdout."""
    split = split_table(spark, data_dir)
    _, _, feature_model = prepared_features(spark, data_dir, "study")
    chain = fitted_chain(spark, data_dir, "study", BOOSTING_SPEC, log_target=True)
    whole = PipelineModel(stages=list(feature_model.stages) + list(chain.stages))
    path = _save(whole, spark, "study_chain")
    reloaded = PipelineModel.load(path)
    test = split.filter(F.col("split") == TEST)
    key = ["station_id", "dteday", "hr"]
    before = whole.transform(test).select(*key, F.col("prediction").alias("predicted"))
    after = reloaded.transform(test).select(*key, F.col("prediction").alias("predicted_reloaded"))
    return before.join(after, key)


# Reference SQL (DuckDB) for the jobs whose result is fixed by the data.
def _norm(col: str) -> str:
    trimmed = (f"regexp_replace({col}, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', "
               f"'', 'g')")
    return f"lower(regexp_replace({trimmed}, '[\\s\\p{{Z}}\\x{{FEFF}}]+', ' ', 'g'))"


def _canon(col: str, labels: Sequence[str]) -> str:
    cases = " ".join(f"WHEN '{lab.lower()}' THEN '{lab}'" for lab in labels)
    return f"CASE {_norm(col)} {cases} END"


_INTAKE = f"""
intake AS (
  SELECT scenario_id, system_id, scenario_date, hour,
         {_canon('season', ['Winter', 'Spring', 'Summer', 'Fall'])} AS season,
         {_canon('day_type', ['Holiday', 'Working Day', 'Weekend'])} AS day_type,
         {_canon('weather', ['Clear/Partly Cloudy', 'Mist/Cloudy', 'Light Snow/Rain',
                             'Heavy Rain/Snow'])} AS weather,
         CASE WHEN NOT isnan(temp) THEN temp END AS temp,
         CASE WHEN NOT isnan(hum) THEN hum END AS hum,
         CASE WHEN NOT isnan(windspeed) THEN windspeed END AS windspeed
  FROM scenarios
),
checked AS (
  SELECT *, CASE WHEN scenario_date IS NULL THEN 'missing_date'
                 WHEN hour IS NULL OR hour < 0 OR hour > 23 THEN 'bad_hour'
                 WHEN season IS NULL OR day_type IS NULL OR weather IS NULL THEN 'bad_label'
                 WHEN temp IS NULL OR temp < 0 OR temp > 1 OR hum IS NULL OR hum < 0 OR hum > 1
                      OR windspeed IS NULL OR windspeed < 0 OR windspeed > 1 THEN 'bad_measure'
            END AS reason
  FROM intake
)"""

_SEASON_CODE = ("CASE season WHEN 'Winter' THEN 1 WHEN 'Spring' THEN 2 WHEN 'Summer' THEN 3 "
                "WHEN 'Fall' THEN 4 END")
_WEATHER_CODE = ("CASE weather WHEN 'Clear/Partly Cloudy' THEN 1 WHEN 'Mist/Cloudy' THEN 2 "
                 "WHEN 'Light Snow/Rain' THEN 3 WHEN 'Heavy Rain/Snow' THEN 4 END")

SCENARIO_INTAKE_SQL = "WITH " + _INTAKE + """
SELECT scenario_id, system_id, scenario_date, hour, season, day_type, weather, temp, hum,
       windspeed, reason IS NULL AS valid, reason
FROM checked"""

LABEL_LOOKUP_SQL = "WITH " + _INTAKE + f"""
SELECT scenario_id, weather, CAST({_WEATHER_CODE} AS INTEGER) AS weathersit, season,
       CAST({_SEASON_CODE} AS INTEGER) AS season_code
FROM checked"""

SCENARIO_FEATURES_SQL = "WITH " + _INTAKE + f"""
SELECT scenario_id, system_id, CAST(year(scenario_date) - 2011 AS INTEGER) AS yr,
       CAST(month(scenario_date) AS INTEGER) AS mnth,
       CAST(dayofweek(scenario_date) AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hr,
       CAST({_SEASON_CODE} AS INTEGER) AS season,
       CASE WHEN day_type = 'Holiday' THEN 1 ELSE 0 END AS holiday,
       CASE WHEN day_type = 'Working Day' THEN 1 ELSE 0 END AS workingday,
       CAST({_WEATHER_CODE} AS INTEGER) AS weathersit, temp, hum, windspeed
FROM checked WHERE reason IS NULL"""

_SPLIT_FOR_ENCODERS = """,
positioned AS (
  SELECT *, coalesce(yr = 1 AND mnth >= 11, false) AS is_test,
         row_number() OVER (PARTITION BY coalesce(yr = 1 AND mnth >= 11, false)
                            ORDER BY dteday, hr, station_id) AS pos,
         count(*) FILTER (WHERE NOT coalesce(yr = 1 AND mnth >= 11, false)) OVER () AS n
  FROM current_hours
),
split AS (
  SELECT *, CASE WHEN is_test THEN 'test'
                 WHEN pos <= CAST(floor(n * (1 - 0.2)) AS BIGINT) THEN 'train'
                 ELSE 'validation' END AS split
  FROM positioned
)"""


def _validated_sql():
    from ridecast.plans.ingest_jobs import VALIDATED_FEED_SQL
    return VALIDATED_FEED_SQL


STANDARDIZE_SQL = "WITH " + _validated_sql() + _SPLIT_FOR_ENCODERS + """,
s AS (SELECT avg(temp) mt, stddev_pop(temp) st, avg(atemp) ma, stddev_pop(atemp) sa,
             avg(hum) mh, stddev_pop(hum) sh, avg(windspeed) mw, stddev_pop(windspeed) sw
      FROM split WHERE split = 'train')
SELECT instant, station_id, dteday, hr, split,
       CASE WHEN st > 0 THEN (temp - mt) / st ELSE temp - mt END AS temp,
       CASE WHEN sa > 0 THEN (atemp - ma) / sa ELSE atemp - ma END AS atemp,
       CASE WHEN sh > 0 THEN (hum - mh) / sh ELSE hum - mh END AS hum,
       CASE WHEN sw > 0 THEN (windspeed - mw) / sw ELSE windspeed - mw END AS windspeed
FROM split, s"""
