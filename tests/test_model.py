"""Model checks: held-out quality, reload identity, importances, metrics laws, grid search."""

import pytest
from compare import assert_same_rows, spark_rows
from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from plantpulse.operators import features, model
from plantpulse.plans import telemetry, training

ROOT = "sf0.01"


def test_train_anomaly_model_reports_and_saves(spark):
    row = training.train_anomaly_model(spark, data_dir(ROOT)).collect()[0]
    assert row.train_rows + row.test_rows == row.feature_rows
    assert 0.15 <= row.test_rows / row.feature_rows <= 0.25
    assert 0.6 < row.auc <= 1.0


def test_reloaded_model_scores_identically(spark, tmp_path):
    m = training.trained_model(spark, data_dir(ROOT))
    m.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    f = features.series_features(telemetry.clean(spark, data_dir(ROOT)))
    a = model.score(m, f).select("msg_partition", "msg_offset", "score", "prediction")
    b = model.score(again, f).select("msg_partition", "msg_offset", "score", "prediction")
    assert_same_rows(spark_rows(a), spark_rows(b), rel=0, abs_=0)
    stats = a.agg(F.min("score"), F.max("score")).collect()[0]
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert a.filter((F.col("score") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_feature_importances(spark):
    rows = training.feature_importances(spark, data_dir(ROOT)).collect()
    assert sorted(r.feature for r in rows) == sorted(features.FEATURES)
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert sorted(r.rank for r in rows) == list(range(1, 10))


def test_holdout_and_confusion_laws(spark):
    split = {r.split: r for r in training.train_test_split(spark, data_dir(ROOT)).collect()}
    h = training.holdout_auc(spark, data_dir(ROOT)).collect()[0]
    c = training.confusion_metrics(spark, data_dir(ROOT)).collect()[0]
    assert h.test_rows == split["test"].rows and h.positives == split["test"].positives
    assert split["train"].last_ts < split["test"].first_ts
    assert 0.0 <= h.auc <= 1.0
    assert c.tn + c.fp + c.fn + c.tp == h.test_rows and c.fn + c.tp == h.positives


def test_holdout_auc_beats_chance_with_several_machines(spark):
    # sf0.01 holds a single machine whose later fifth is the only wear episode, unseen in training;
    # with five machines the later fifth resembles the earlier data.
    h = training.holdout_auc(spark, data_dir("sf0.1")).collect()[0]
    assert 0.6 < h.auc <= 1.0


def test_exact_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)], "score double, label int")
    assert model.exact_auc(df) == pytest.approx(0.875)


def test_tune_model_chooses_one(spark):
    rows = training.tune_model(spark, data_dir(ROOT)).collect()
    assert len(rows) == 6 and sum(r.chosen for r in rows) == 1
    best = max(rows, key=lambda r: (r.auc, -r.trees, -r.depth))
    assert [r for r in rows if r.chosen][0] == best
