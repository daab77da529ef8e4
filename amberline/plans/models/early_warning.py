"""Predict whether an endpoint's next minute will be in the red latency band, based on its last ten minutes."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, log, rint, tanh

from amberline.defaults import BAND_REPORT_START, RED_MS, TIME_ZONE
from amberline.functions.bands import is_red
from amberline.functions.times import MINUTE, shift
from amberline.operators.points import get_valid_points
from amberline.operators.selection import parse_local_time
from amberline.operators.timelines import with_rolling_aggregates
from amberline.sinks.scratch import materialize, scratch_dir
from amberline.sinks.versions import VersionedFolder
from amberline.sources.tables import read_table

FEATURES = ("red", "level", "nearness", "recent_level", "recent_low", "recent_red")

_RECENT_WINDOW = 10 * MINUTE
_GRID_STEP = 0.2


def minute_features(points: DataFrame) -> DataFrame:
    """Compute features for each valid average-latency point, using no data later than the point's timestamp."""
    # Log latency relative to the red threshold, clamped so that an outlier can't dominate the fit.
    level = log(least(greatest(col("value") / (RED_MS * 1000), lit(0.02)), lit(20.0)))
    point_features = points.select(
        "entity_id",
        "ts",
        is_red("value").cast("double").alias("red"),
        level.alias("level"),
        tanh(level * 2).alias("nearness"),
    )
    rolling_measures = {
        "points": (F.sum, lit(1)),
        "recent_level": (F.sum, "level"),
        "recent_red": (F.sum, "red"),
        "recent_low": (F.min, "nearness"),
    }
    means = {name: col(name) / col("points") for name in ("recent_level", "recent_red")}
    return (
        with_rolling_aggregates(
            point_features, ["entity_id"], _RECENT_WINDOW, rolling_measures
        )
        .withColumns(means)
        .drop("points")
    )


def train_model(examples: DataFrame, model_dir: str) -> None:
    """Fit a logistic regression of ``next_red`` on the features, and publish it as the current model.

    Features are quantized to a grid and identical examples are aggregated into weighted rows. All features
    are bounded, so the optimizer iterates over a table of bounded size, sorted to make the fit deterministic.
    """
    quantized_features = [
        (rint(col(name) / _GRID_STEP) * _GRID_STEP).alias(name) for name in FEATURES
    ]
    labelled = examples.select(
        *quantized_features, col("next_red").cast("double").alias("label")
    )
    # One neutral example per class keeps the model well defined when the training data has no red minutes.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *(lit(0.0) for _ in FEATURES), "id"
    )
    weighted_examples = labelled.union(prior).groupBy(*labelled.columns).count()
    sorted_examples = weighted_examples.repartition(1).sortWithinPartitions(
        *labelled.columns
    )
    model = LogisticRegression(regParam=1e-3, weightCol="count").fit(
        _with_feature_vector(sorted_examples)
    )
    with VersionedFolder(examples.sparkSession, model_dir).new_version() as staged:
        model.save(f"{staged.path}/model")
        staged.manifest["features"] = FEATURES


def score_minutes(features: DataFrame, model_dir: str) -> DataFrame:
    """Add the published model's ``probability`` that the next minute is red."""
    version = VersionedFolder(features.sparkSession, model_dir).current()
    if tuple(version.manifest["features"]) != FEATURES:
        raise ValueError(f"The model in {version.path} was trained on other features")
    scored = LogisticRegressionModel.load(f"{version.path}/model").transform(
        _with_feature_vector(features)
    )
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("probability")
    )


def next_minute_red_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: str = BAND_REPORT_START,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Train and save a model predicting whether the next minute is red, then score minutes from ``train_until`` on."""
    model_dir = output_dir or scratch_dir(spark, "red-model")
    points = get_valid_points(read_table(spark, data_dir, "minute_series"), "avg")
    labels = points.select(
        "entity_id", shift("ts", -MINUTE).alias("ts"), is_red("value").alias("next_red")
    )
    examples = materialize(minute_features(points).join(labels, ["entity_id", "ts"]))
    is_training = col("ts") < parse_local_time(train_until, tz)
    train_model(examples.filter(is_training), model_dir)
    return score_minutes(examples.filter(~is_training), model_dir).drop(*FEATURES)


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))
