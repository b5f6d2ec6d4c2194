"""Costly steps that several later ones read are stored first: their plans begin at the stored rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantpulse import schemas
from plantpulse.plans import training
from tests.test_scaling import plan


class Seen(Exception):
    """Ends a job once the step under test has been reached."""


@pytest.fixture
def root(spark, tmp_path) -> str:
    """Tables without rows, as only plans are looked at."""
    for name in ("sensor_messages", "maintenance_log", "training_readings"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def seen_by(monkeypatch, module, name: str, job) -> str:
    """The plan of the first table that ``job`` hands to ``module.name``."""

    def stop(df, *args, **kwargs):
        raise Seen(plan(df))

    monkeypatch.setattr(module, name, stop)
    with pytest.raises(Seen) as found:
        job()
    return str(found.value)


def test_retraining_decodes_messages_once(spark, root, monkeypatch):
    assert "from_json" not in seen_by(monkeypatch, training.quality, "inside_interventions", lambda: training.retrain_recent(spark, root))


def test_scoring_decodes_messages_once(spark, root, monkeypatch):
    monkeypatch.setattr(training.mdl, "score", lambda model, rows: rows.withColumns({"prediction": F.lit(0.0), "score": F.lit(0.0)}))
    assert "from_json" not in plan(training._scored(spark, root, None))


def test_time_split_builds_features_once(spark, root, monkeypatch):
    assert "Window" not in seen_by(monkeypatch, training.mdl, "split_by_time", lambda: training.tune_model(spark, root))
