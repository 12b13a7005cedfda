"""Hand-computed cases for the operators, on rows built by each test."""

import math
import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridecast.functions import columns as C
from ridecast.ml import stages, training
from ridecast.operators import (correlation, evaluation, ingest, profiles, quality,
                                scenarios, splits)


def test_missing_fraction_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (2.0,)], "x double")
    row = quality.missing_fraction(df).collect()[0]
    assert row.missing == 2 and row.missing_fraction == 0.5


def test_describe_and_skewness(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "x double")
    r = quality.describe(df, ["x"], digits=6).collect()[0]
    assert (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert r.std == pytest.approx(4.082483, abs=1e-6)
    s = quality.skewness_screen(df, ["x"], 0.5).collect()[0]
    assert s.skewness == pytest.approx(1.763633, abs=1e-6)


def test_skewness_of_constant_is_zero_and_short_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, None), (1.0, 2.0)], "c double, s double")
    out = {r.column: r.skewness for r in
           quality.skewness_screen(df, ["c", "s"], -10).collect()}
    assert out == {"c": 0.0}


def test_histogram_last_bin_closed(spark):
    df = spark.createDataFrame([(float(v),) for v in range(11)], "x double")
    rows = sorted(quality.histogram(df, ["x"], bins=5).collect(), key=lambda r: r.bin)
    assert [r.rows for r in rows] == [2, 2, 2, 2, 3]


def test_histogram_constant_column_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = quality.histogram(df, ["x"], bins=5).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r.rows) for r in rows] == [(1, 3.0, 3.0, 2)]


def test_grouped_means_round_half_to_even(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (2, 4)], "g int, v int")
    out = profiles.grouped_means(df, ["g"], {"m": "v"}, rounded=["m"])
    assert {r.g: r.m for r in out.collect()} == {1: 2.0, 2: 4.0}


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, None), (4.0, 5.0), (None, 9.0)],
                               "x double, y double")
    r = correlation.target_correlations(df, ["x"], "y").collect()[0]
    assert r.corr == pytest.approx(0.838628, abs=1e-6)


def test_constant_column_correlation_is_null_not_error(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    rows = {(r.col_a, r.col_b): r.corr for r in
            correlation.correlation_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("x", "x")] is None and rows[("y", "y")] == 1.0


def test_matrix_is_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.5), (2.0, 1.0, 0.1), (4.0, 5.0, 0.9)],
                               "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.corr for r in
         correlation.correlation_matrix(df, ["a", "b", "c"], absolute=False).collect()}
    for (a, b), v in m.items():
        assert m[(b, a)] == v


def test_error_metrics(spark):
    df = spark.createDataFrame([("x", 10, 12.0), ("x", 20, 15.0)], "g string, actual long, predicted double")
    r = evaluation.error_metrics(df, ["g"]).collect()[0]
    assert r.mae == 3.5 and r.mape == pytest.approx(0.225)


def test_align_features_orders_and_fills(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([(1, 2.0, 3)], "c int, a double, x int")
    ref = T.StructType([T.StructField("a", T.DoubleType()), T.StructField("b", T.IntegerType()),
                        T.StructField("c", T.IntegerType())])
    out = scenarios.align_features(df, ref)
    assert out.columns == ["a", "b", "c"] and tuple(out.collect()[0]) == (2.0, 0, 1)


def _hours(spark, keys):
    rows = [(i, 1, s, d, h, 0, 1, 10) for i, (s, d, h) in enumerate(keys)]
    return spark.createDataFrame(rows, "instant long, system_id long, station_id long, dteday date, hr int, yr int, mnth int, cnt long")


def test_chronological_split_positions(spark):
    import random
    keys = [(1, dt.date(2011, 1, 1 + i // 3), i % 3) for i in range(11)]
    random.Random(1).shuffle(keys)
    out = splits.chronological_split(_hours(spark, keys), val_ratio=0.2)
    got = sorted(((r.dteday, r.hr, r.station_id), r.split) for r in out.collect())
    assert [s for _, s in got] == ["train"] * 8 + ["validation"] * 3


def test_time_folds_sizes(spark):
    from ridecast.plans.model_jobs import time_folds
    keys = [(1, dt.date(2011, 1, 1 + i // 2), i % 2) for i in range(11)]
    out = time_folds(_hours(spark, keys), 3)
    sizes = sorted(r["count"] for r in out.groupBy("fold").count().collect())
    assert sizes == [3, 4, 4]
    ordered = sorted(((r.dteday, r.hr), r.fold) for r in out.collect())
    assert [f for _, f in ordered] == sorted(f for _, f in ordered)


def test_daylight_rush_and_cyclic(spark):
    df = spark.createDataFrame([(h,) for h in [4, 5, 11, 12, 16, 17, 20, 21]], "hr int")
    assert [r[0] for r in df.select(C.daylight_period("hr")).collect()] == [4, 1, 1, 2, 2, 3, 3, 4]
    df2 = spark.createDataFrame([(16,), (19,)], "hr int")
    assert [r[0] for r in df2.select(C.in_hours_flag("hr", (7, 8, 9, 16, 17, 18))).collect()] == [1, 0]
    assert [r[0] for r in df2.select(C.in_hours_flag("hr", (7, 8, 9, 17, 18, 19))).collect()] == [0, 1]
    df3 = spark.createDataFrame([(0,), (23,)], "hr int")
    s, c = C.cyclic_pair("hr", 23)
    a, b = df3.select(s, c).collect()
    assert a[0] == pytest.approx(b[0], abs=1e-12) and a[1] == pytest.approx(b[1], abs=1e-12)


def test_daylight_label_from_cyclic_hour(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "hr int")
    s, c = C.cyclic_pair("hr", 24)
    labels = [r[0] for r in df.select(C.daylight_label(C.hour_from_cyclic(s, c))).collect()]
    expect = ["night"] * 5 + ["morning"] * 7 + ["afternoon"] * 5 + ["evening"] * 4 + ["night"] * 3
    assert labels == expect


def test_one_hot_drops_first_and_rejects_unseen(spark):
    train = spark.createDataFrame([(1,), (2,), (10,)], "w int")
    model = stages.OneHotDropFirst(inputCol="w").fit(train)
    assert model.outputColumns() == ["w_2", "w_10"]
    assert model.transform(train).columns == ["w_2", "w_10"]
    with pytest.raises(Exception):
        model.transform(spark.createDataFrame([(4,)], "w int")).collect()
    zero = stages.OneHotDropFirst(inputCol="w", handleUnseen="zero").fit(train)
    assert tuple(zero.transform(spark.createDataFrame([(4,)], "w int")).collect()[0]) == (0.0, 0.0)


def test_standardizer_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = stages.Standardizer(inputCols=["x", "c"]).fit(df).transform(df).collect()
    assert [r.x for r in out] == [-1.0, 1.0] and [r.c for r in out] == [0.0, 0.0]


def test_cumulative_importance_threshold(spark):
    imps = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.25), (1, "c", 0.125), (1, "d", 0.125)],
                                 "run_id long, feature string, importance double")
    keep = {r.feature for r in evaluation.cumulative_importance(imps, F.lit(0.75)).collect()
            if r.selected}
    assert keep == {"a", "b"}
    assert not any(r.selected for r in evaluation.cumulative_importance(imps, F.lit(0.4)).collect())
    pairs = [("a", 0.5), ("b", 0.25), ("c", 0.125), ("d", 0.125)]
    assert training.selected_features(pairs, 0.75) == ["a", "b"]
    with pytest.raises(ValueError):
        training.selected_features(pairs, 0.4)


def test_parse_feed_date_forms(spark):
    # Made-up date texts covering the feed's known defects.
    texts = [" 2011-01-05 ", "2011/02/28", "2011-02-30", "31.12.2012", "NA", "", None,
             "2011-1-5", " 2012-02-29\t"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(C.parse_feed_date("s")).collect()]
    assert got == [dt.date(2011, 1, 5), dt.date(2011, 2, 28), None, None, None, None, None,
                   None, dt.date(2012, 2, 29)]


def test_scenario_labels_normalised(spark):
    # Made-up hand-typed requests.
    rows = [(1, 1001, dt.date(2013, 1, 6), 8, " summer\t", "working  day", "MIST/CLOUDY", 0.5, 0.5, 0.1),
            (2, 1001, dt.date(2013, 1, 6), 24, "Summer", "Weekend", "Fog", 0.5, 0.5, 0.1),
            (3, 1001, None, 8, "Autumn", "Weekend", "Fog", 0.5, 0.5, 0.1),
            (4, 1002, dt.date(2013, 1, 6), 8, "Fall", "Holiday", "Heavy Rain/Snow", float("nan"), 0.5, 0.1)]
    df = spark.createDataFrame(rows, "scenario_id long, system_id long, scenario_date date, hour int, season string, day_type string, weather string, temp double, hum double, windspeed double")
    out = {r.scenario_id: r for r in scenarios.scenario_intake(df).collect()}
    assert (out[1].season, out[1].day_type, out[1].weather, out[1].valid) == ("Summer", "Working Day", "Mist/Cloudy", True)
    assert out[2].reason == "bad_hour" and out[3].reason == "missing_date"
    assert out[4].reason == "bad_measure" and out[4].temp is None
    feats = scenarios.scenario_features(scenarios.scenario_intake(df)).collect()
    assert [(r.yr, r.weekday, r.season, r.workingday, r.holiday, r.weathersit) for r in feats] == [(2, 0, 3, 1, 0, 2)]


def _feed(spark, rows):
    schema = ("instant long, system_id long, station_id long, dteday string, season int, yr int, mnth int, hr int, holiday int, weekday int, workingday int, weathersit int, temp double, atemp double, hum double, windspeed double, casual long, registered long, cnt long, loaded_at timestamp, feed_note string")
    full = [(i, 1001, s, d, 1, 0, 1, h, 0, 6, 0, 1, 0.2, 0.2, 0.5, 0.1, 1, c - 1, c, t, None)
            for (i, s, d, h, c, t) in rows]
    return spark.createDataFrame(full, schema)


def test_repeats_collapse_and_latest_version_wins(spark):
    t = dt.datetime
    rows = [(1, 7, "2011-01-01", 5, 10, t(2011, 1, 1, 7)),
            (1, 7, "2011-01-01", 5, 10, t(2011, 1, 3, 7)),    # repeated delivery
            (2, 7, "2011/01/01", 5, 12, t(2011, 1, 2, 7)),    # correction
            (3, 7, "2011-02-30", 5, 9, t(2011, 1, 2, 8)),     # impossible date
            (4, 8, "2011-01-01", 24, 3, t(2011, 1, 2, 8))]    # bad hour
    v = ingest.validate_feed(_feed(spark, rows))
    clean = ingest.clean_hours(v)
    assert sorted(r.instant for r in clean.collect()) == [1, 2]
    assert {r.instant: r.loaded_at for r in clean.collect()}[1] == t(2011, 1, 1, 7)
    cur = ingest.current_hours(clean).collect()
    assert [(r.instant, r.cnt, r.versions) for r in cur] == [(2, 12, 2)]
    q = {r.instant: r.reason for r in ingest.quarantine(v).collect()}
    assert q == {3: "bad_date", 4: "bad_hour"}


def test_merge_is_order_independent(spark):
    t = dt.datetime
    rows = [(1, 7, "2011-01-01", 5, 10, t(2011, 1, 1, 7)),
            (2, 7, "2011-01-01", 5, 12, t(2011, 1, 2, 7)),
            (3, 7, "2011-01-01", 5, 11, t(2011, 1, 2, 7))]
    a = ingest.current_hours_from_feed(_feed(spark, rows)).collect()
    b = ingest.current_hours_from_feed(_feed(spark, list(reversed(rows)))).collect()
    assert a == b and a[0].instant == 3 and a[0].versions == 3


def test_feature_plans_have_no_python_udf(spark, data_root):
    from ridecast.plans import split_jobs
    plan = split_jobs.cyclic_encode(spark, f"{data_root}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_pattern_and_exploded_correlations_agree(spark):
    import random
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        a = rng.gauss(10, 3)
        b = None if rng.random() < 0.2 else a * 0.5 + rng.gauss(0, 1)
        c = None if rng.random() < 0.1 else rng.uniform(-1, 1)
        rows.append((a, b, c, 4.0))
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    cols = ["a", "b", "c", "k"]
    fast = {(r.col_a, r.col_b): r.corr for r in
            correlation.correlation_matrix(df, cols, absolute=False).collect()}
    slow = {(r.col_a, r.col_b): r.corr for r in
            correlation.correlation_matrix_exploded(df, cols, absolute=False).collect()}
    assert fast.keys() == slow.keys()
    for key, v in slow.items():
        if v is None:
            assert fast[key] is None, key
        else:
            assert fast[key] == pytest.approx(v, rel=1e-9, abs=1e-12), key


def test_quantiles_of_many_distinct_values_and_of_none(spark):
    import numpy as np
    values = np.random.default_rng(1).normal(size=5000).round(3).tolist() + [0.5] * 3000
    df = spark.createDataFrame([(v, None, 1) for v in values], "x double, none double, one int").repartition(7)
    got = quality.exact_quantiles(df, ["x", "none", "one"], (0.0, 0.25, 0.333, 0.9, 1.0))
    assert got["x"] == pytest.approx(np.quantile(values, (0.0, 0.25, 0.333, 0.9, 1.0)).tolist(), abs=1e-12)
    assert got["none"] == [None] * 5 and got["one"] == [1.0] * 5
