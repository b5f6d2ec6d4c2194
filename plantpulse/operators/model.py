"""The anomaly model: a random forest over lag and slope features.

Training and scoring share :mod:`plantpulse.operators.features`.  Fitting and
scoring are Spark ML (distributed split statistics, JVM-side tree
evaluation); evaluation is exact and distributed.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.operators.features import FEATURES
from plantpulse.operators.scan import running_totals

TREES = 30
DEPTH = 6
SEED = 42
CUTOFF = 0.5


def sensor_type_index(features: DataFrame) -> DataFrame:
    """Index of each sensor type: most frequent first, ties alphabetical (as a double).

    One row per type; the table is as small as the number of types.
    """
    counts = features.groupBy("sensor_type").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col("sensor_type").asc())
    return counts.select("sensor_type", "rows", (F.row_number().over(w) - 1).cast("double").alias("idx"))


def build_pipeline(types: list[str], trees: int = TREES, depth: int = DEPTH, seed: int = SEED) -> Pipeline:
    """Index the sensor type, assemble the nine features, fit a binary forest.

    ``types`` are the sensor types in the order of their index; another type is an error when scoring.
    """
    indexer = StringIndexerModel.from_labels(types, inputCol="sensor_type", outputCol="sensor_idx", handleInvalid="error")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label_d", numTrees=trees, maxDepth=depth, seed=seed
    )
    return Pipeline(stages=[indexer, assembler, forest])


def fit(train: DataFrame, trees: int = TREES, depth: int = DEPTH, seed: int = SEED, features: DataFrame | None = None) -> PipelineModel:
    """Fit on ``train``; the sensor types are indexed as in ``features``, the table that it is a part of."""
    types = [r["sensor_type"] for r in sensor_type_index(features or train).orderBy("idx").collect()]
    return build_pipeline(types, trees, depth, seed).fit(train.withColumn("label_d", F.col("label").cast("double")))


def positive_probability(probability: Column) -> Column:
    """Probability of class 1 from the model's vector; 0.0 when none is produced."""
    return F.coalesce(F.try_element_at(vector_to_array(probability), F.lit(2)), F.lit(0.0))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add ``score`` (mean tree probability of label 1) and ``prediction`` (score > 0.5)."""
    cols = features.columns
    out = model.transform(features)
    s = positive_probability(F.col("probability"))
    return out.select(*cols, s.alias("score")).withColumn(
        "prediction", F.when(F.col("score") > CUTOFF, 1.0).otherwise(0.0)
    )


def exact_auc(scored: DataFrame, score_col: str = "score", label_col: str = "label") -> float:
    """Exact area under the ROC curve, ties counting one half.

    ``numBins=0`` keeps every distinct score (no down-sampling of the curve).
    """
    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=0
    )
    return float(ev.evaluate(scored.select(F.col(score_col).cast("double"), F.col(label_col).cast("double"))))


def auc_by_group(scored: DataFrame, group: str) -> DataFrame:
    """Readings, positives and the exact area under the ROC curve for each value of ``group``.

    The area is the share of (positive, negative) pairs in which the positive scores
    higher, ties counting one half.  Rows are counted by score first; the negatives below
    each score are a running total, so no group is sorted in one task.  NULL without both labels.
    """
    labels = [F.count_if(F.col("label") == v).cast("long").alias(n) for v, n in ((1, "pos"), (0, "neg"))]
    counts = scored.groupBy(group, "score").agg(*labels)
    ranked = running_totals(counts, [group], [F.col("score")], {"below": F.col("neg")})
    won = F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / F.lit(2.0)))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return ranked.groupBy(group).agg(
        F.sum(F.col("pos") + F.col("neg")).alias("readings"), F.sum("pos").alias("positives"), F.try_divide(won, pairs).alias("auc")
    )


def confusion(scored: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Confusion counts, precision and recall with positive meaning ``score > cutoff``."""
    pos = F.col("score") > cutoff
    lab = F.col("label") == 1
    c = scored.agg(
        F.count_if(~pos & ~lab).alias("tn"),
        F.count_if(pos & ~lab).alias("fp"),
        F.count_if(~pos & lab).alias("fn"),
        F.count_if(pos & lab).alias("tp"),
    )
    return c.select(
        *[F.col(x).cast("bigint").alias(x) for x in ["tn", "fp", "fn", "tp"]],
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def feature_importances(spark, model: PipelineModel) -> DataFrame:
    """Impurity importance per named feature (summing to 1), ranked, ties by name."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(FEATURES, [float(x) for x in imp])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))


def time_cut(df: DataFrame, fraction: float = 0.8, ts: str = "ts") -> Column:
    """Smallest ``ts`` such that at least ``fraction`` of rows have a time at or before it.

    Exact and distributed: rows are counted per day, the crossing day is found
    over the small table of days, and only that day's distinct times are
    examined.  Returned as a scalar subquery column.
    """
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).alias("_day")
    share = Fraction(fraction).limit_denominator(1_000_000)
    total = df.count()
    need = -(-total * share.numerator // share.denominator)
    days = df.groupBy(day).agg(F.count(F.lit(1)).alias("_n"))
    wd = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    dcum = days.select("_day", "_n", F.sum("_n").over(wd).alias("_cum"))
    crossing = dcum.filter(F.col("_cum") >= need).orderBy("_day").limit(1).select(
        "_day", (F.col("_cum") - F.col("_n")).alias("_before")
    )
    inside = df.select(F.col(ts), day).join(crossing, "_day").groupBy(ts, "_before").agg(F.count(F.lit(1)).alias("_n"))
    wt = Window.orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    tcum = inside.select(ts, (F.col("_before") + F.sum("_n").over(wt)).alias("_cum"))
    return tcum.filter(F.col("_cum") >= need).agg(F.min(ts)).scalar()


def split_by_time(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Add ``split``: ``train`` up to the time cut, ``test`` after it."""
    cut = time_cut(features, fraction)
    return features.withColumn("split", F.when(F.col("ts") <= cut, "train").otherwise("test"))
