"""Training, evaluation and batch scoring jobs of the anomaly model.

Feature rows are checkpointed to the shared folder before fitting: the forest
reads them many times, and a fixed copy makes the random split repeatable and
keeps executor loss from re-running the feature lineage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions.timeparse import parse_iso_timestamp
from plantpulse.operators import features as feat
from plantpulse.operators import model as mdl
from plantpulse.operators import quality, transform
from plantpulse.plans.telemetry import clean
from plantpulse.session import pin_utc, shared_dir
from plantpulse.sources.sinks import append_rows, write_snapshot
from plantpulse.sources.tables import read_table
from plantpulse.sources.versions import address, newest, publish

SPLIT = (0.8, 0.2)
TUNE_GRID = [(trees, depth) for trees in (30, 100) for depth in (5, 10, 15)]


def _training(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, root, "training_readings")


def _fixed(df: DataFrame) -> DataFrame:
    """Cut the lineage: checkpoint into the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def load_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Every training row with its parsed time and a ``well_formed`` flag.

    Rows that are not well formed are counted and written to a quarantine snapshot.
    """
    t = _training(spark, root).withColumn("ts", parse_iso_timestamp(F.col("event_time")))
    ok = (
        F.col("value").isNotNull()
        & F.col("ts").isNotNull()
        & F.col("machine_id").isNotNull()
        & F.col("sensor_type").isNotNull()
        & F.col("label").isin(0, 1)
    )
    out = t.select("machine_id", "sensor_type", "ts", "value", "label", F.coalesce(ok, F.lit(False)).alias("well_formed"))
    bad = write_snapshot(out.filter(~F.col("well_formed")), spark, "training_quarantine")
    print(f"training rows not well formed: {bad.count()}")
    return out


def label_readings(spark: SparkSession, root: str) -> DataFrame:
    """Training readings labelled from the operating state that the machine's controller logged last before them.

    Readings without a time, a machine or a logged state so far keep a NULL label.
    """
    t = _training(spark, root).drop("label").withColumn("ts", parse_iso_timestamp(F.col("event_time")))
    placed = quality.readings_with_state(t, quality.logged_states(read_table(spark, root, "state_log")))
    rest = t.filter(F.col("ts").isNull() | F.col("machine_id").isNull()).withColumn("state", F.lit(None).cast("string"))
    return transform.label_readings(placed.unionByName(rest), F.col("state"))


def series_features(spark: SparkSession, root: str) -> DataFrame:
    """Scoring features of every valid timed reading over its whole series history."""
    return feat.series_features(clean(spark, root))


def batch_scoped_features(spark: SparkSession, root: str) -> DataFrame:
    """Scoring features with lags limited to the reading's two-second micro-batch."""
    return feat.batch_scoped_features(clean(spark, root, keep_arrival=True))


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with unfilled lags and slopes, incomplete rows dropped."""
    return feat.training_features(_training(spark, root))


def dataset_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, distinct rows, feature rows and positive feature rows, as one row."""
    t = _training(spark, root)
    f = feat.training_features(t)
    return spark.range(1).select(
        t.agg(F.count(F.lit(1))).scalar().alias("total_rows"),
        t.dropDuplicates().agg(F.count(F.lit(1))).scalar().alias("distinct_rows"),
        f.agg(F.count(F.lit(1))).scalar().alias("feature_rows"),
        f.agg(F.count_if(F.col("label") == 1)).scalar().cast("bigint").alias("positive_rows"),
    )


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per label with their percentage share, before feature building."""
    t = _training(spark, root)
    counts = t.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("label", "rows", (F.lit(100.0) * F.col("rows") / total).alias("share"))


def sensor_type_index(spark: SparkSession, root: str) -> DataFrame:
    """Model index of each sensor type over the feature rows."""
    return mdl.sensor_type_index(feat.training_features(_training(spark, root)))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the time-based split of the feature rows."""
    f = mdl.split_by_time(feat.training_features(_training(spark, root)))
    return f.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("positives"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def lookahead_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each training row with the label five rows later in its series."""
    return feat.lookahead_labels(_training(spark, root))


def export_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Write the training set as JSON Lines in the wire field names; returns the lines.

    All exports of a training set share one address; a new one takes the place of the
    last there, once it is complete.
    """
    t = _training(spark, root)
    obj = F.struct(
        F.col("machine_id").alias("machine_id"),
        F.col("value").alias("valeur"),
        F.col("event_time").alias("timestamp"),
        F.col("sensor_type").alias("type_capteur"),
        F.col("label").alias("label"),
    )
    lines = t.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("line"))
    path = publish(spark, address(spark, "exports/training-set", root), lines.write.text)
    return spark.read.schema("line string").text(path)


def _train(spark: SparkSession, root: str):
    """Fit the forest on a random 80/20 split of checkpointed feature rows."""
    t = _training(spark, root)
    f = _fixed(feat.training_features(t))
    train, test = f.randomSplit(list(SPLIT), seed=mdl.SEED)
    model = mdl.fit(train, features=f)
    return t, f, train, test, model


def train_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Profile, build features, split, fit, report held-out AUC and save the model."""
    t, f, train, test, model = _train(spark, root)
    total = t.count()
    print(f"training rows read: {total}")
    for row in t.groupBy("label").count().orderBy("label").collect():
        print(f"label {row['label']}: {row['count']} rows")
    path = _save(spark, model, root, "random")
    reloaded = PipelineModel.load(path)
    auc = mdl.exact_auc(mdl.score(reloaded, test))
    return spark.createDataFrame(
        [(total, f.count(), train.count(), test.count(), auc)],
        "total_rows bigint, feature_rows bigint, train_rows bigint, test_rows bigint, auc double",
    )


def _save(spark: SparkSession, model: PipelineModel, root: str, kind: str) -> str:
    """Put a model in force under its stable address; returns the folder of this version."""
    return publish(spark, address(spark, f"models/{kind}", root), lambda path: model.write().save(path))


def saved_model(spark: SparkSession, root: str, kind: str = "random") -> PipelineModel | None:
    """The model in force for the tables in ``root``, whichever process saved it."""
    path = newest(spark, address(spark, f"models/{kind}", root))
    return PipelineModel.load(path) if path else None


def trained_model(spark: SparkSession, root: str) -> PipelineModel:
    """The saved model of :func:`train_anomaly_model`; where none was ever saved, that job runs first."""
    if saved_model(spark, root) is None:
        train_anomaly_model(spark, root)
    return saved_model(spark, root)


def _time_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    f = _fixed(mdl.split_by_time(_fixed(feat.training_features(_training(spark, root)))))  # the cut reads the features several times
    return f.filter(F.col("split") == "train"), f.filter(F.col("split") == "test")


def _fit_holdout(spark: SparkSession, root: str, train: DataFrame, test: DataFrame) -> PipelineModel:
    """Fit on the earlier rows and keep the model for the other reports on the same split."""
    model = mdl.fit(train, features=train.unionByName(test))
    _save(spark, model, root, "holdout")
    return model


def holdout_auc(spark: SparkSession, root: str) -> DataFrame:
    """Train on the earlier 80% of feature rows, measure exact AUC on the later 20%."""
    train, test = _time_split(spark, root)
    scored = mdl.score(_fit_holdout(spark, root, train, test), test)
    positives = test.filter(F.col("label") == 1).count()
    return spark.createDataFrame(
        [(test.count(), positives, mdl.exact_auc(scored))], "test_rows bigint, positives bigint, auc double"
    )


def confusion_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision and recall at 0.5 of the model and test rows of :func:`holdout_auc`."""
    train, test = _time_split(spark, root)
    return mdl.confusion(mdl.score(saved_model(spark, root, "holdout") or _fit_holdout(spark, root, train, test), test))


def evaluate_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of the saved model on live readings, labelled by their machine's recorded state, for each sensor type."""
    scored = write_snapshot(_scored(spark, root, trained_model(spark, root)), spark, "evaluated_scores")
    states = quality.logged_states(read_table(spark, root, "state_log"))
    labelled = transform.label_readings(quality.readings_with_state(scored, states), F.col("state"))
    return mdl.auc_by_group(labelled.filter(F.col("label").isNotNull()), "sensor_type")


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of the nine features in the trained forest, ranked."""
    return mdl.feature_importances(spark, trained_model(spark, root))


def _scored(spark: SparkSession, root: str, model: PipelineModel) -> DataFrame:
    readings = write_snapshot(clean(spark, root), spark, "scored_readings")  # the features read them twice
    return mdl.score(model, feat.series_features(readings)).select(
        "msg_partition", "msg_offset", "ts", "machine_id", "sensor_type", "value", "prediction", "score"
    )


def score_readings(spark: SparkSession, root: str) -> DataFrame:
    """Score every valid reading with series features over the whole history; append the rows to the scores table and return them."""
    scored = _scored(spark, root, trained_model(spark, root))
    return append_rows(scored, spark, address(spark, "tables/scores", root))


def score_readings_batch_history(spark: SparkSession, root: str) -> DataFrame:
    """Score readings with lags limited to their own two-second micro-batch."""
    model = trained_model(spark, root)
    f = feat.batch_scoped_features(clean(spark, root, keep_arrival=True)).filter(F.col("machine_id").isNotNull())
    return mdl.score(model, f).select(
        "msg_partition", "msg_offset", "ts", "machine_id", "sensor_type", "value", "prediction", "score"
    )


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Grid over trees and depth on a time-based validation split; the best model is saved."""
    train, _ = _time_split(spark, root)
    inner = _fixed(mdl.split_by_time(train.drop("split")))
    fit_rows = inner.filter(F.col("split") == "train")
    val_rows = inner.filter(F.col("split") == "test")
    results = []
    models = {}
    for trees, depth in TUNE_GRID:
        m = mdl.fit(fit_rows, trees=trees, depth=depth)
        models[(trees, depth)] = m
        results.append((trees, depth, mdl.exact_auc(mdl.score(m, val_rows))))
    best = sorted(results, key=lambda r: (-r[2], r[0], r[1]))[0]
    _save(spark, models[(best[0], best[1])], root, "tuned")
    rows = [(t, d, a, (t, d) == (best[0], best[1])) for t, d, a in results]
    return spark.createDataFrame(rows, "trees int, depth int, auc double, chosen boolean")


def retrain_recent(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Retrain on the last ``days`` of live readings labelled by the maintenance log.

    A reading is labelled 1 when it falls inside an intervention on its machine
    (open ones last until the newest reading) and 0 otherwise; the intervals
    are swept per machine, so a busy machine is never paired reading by interval.
    """
    timed = clean(spark, root).filter(F.col("ts").isNotNull() & F.col("machine_id").isNotNull())
    r = write_snapshot(timed, spark, "timed_readings")  # decoded once for all that follows
    as_of = r.agg(F.max("ts")).scalar()
    recent = r.filter(F.col("ts") > as_of - F.expr(f"INTERVAL {days} DAYS"))
    log = read_table(spark, root, "maintenance_log")
    labelled = quality.inside_interventions(recent, log, as_of).withColumn(
        "label", F.col("in_intervention").cast("bigint")
    )
    labelled = write_snapshot(labelled, spark, "labelled_readings")
    lagged = feat.add_lags(labelled, feat.SERIES, [F.col(c).asc() for c in feat.READING_ORDER])
    rows = _fixed(lagged.withColumns({
        "slope_1": F.col("value") - F.col("lag_1"),
        "slope_3": (F.col("value") - F.col("lag_3")) / F.lit(3.0),
    }).dropna(subset=feat.LAGS).select(*feat.SERIES, "ts", "value", *feat.LAGS, *feat.SLOPES, "label"))
    train, test = rows.randomSplit(list(SPLIT), seed=mdl.SEED)
    positives = rows.filter(F.col("label") == 1).count()
    auc = None
    if positives and train.filter(F.col("label") == 1).count() and train.filter(F.col("label") == 0).count():
        model = mdl.fit(train, features=rows)
        _save(spark, model, root, "recent")
        auc = mdl.exact_auc(mdl.score(model, test))
    since = recent.agg(F.min("ts")).collect()[0][0]
    return spark.createDataFrame(
        [(since, rows.count(), positives, train.count(), test.count(), auc)],
        "since timestamp, feature_rows bigint, positive_rows bigint, train_rows bigint, test_rows bigint, auc double",
    )


# Reference SQL (DuckDB dialect) of the profile that needs no time parsing.
CLASS_DISTRIBUTION_SQL = """
SELECT label, COUNT(*) AS rows, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM training_readings GROUP BY label
"""
REFERENCE_SQL = {"class_distribution": CLASS_DISTRIBUTION_SQL}
