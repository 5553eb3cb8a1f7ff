"""Threshold tuning and probability calibration of similarity scores from human labels.

The input has a ``similarity`` and an ``is_copy`` label, which is null for unlabelled pairs. It is
first aggregated to counts per threshold slider step, so fitting sees at most 101 rows.
"""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from textkin.functions.similarity import SLIDER_STEPS, slider_step
from textkin.storage import checkpoint


def _count_labels_per_step(scored_pairs: DataFrame) -> DataFrame:
    return (
        scored_pairs.dropna(subset=["similarity", "is_copy"])
        .groupBy(slider_step(col("similarity")).alias("step"))
        .agg(
            count_if("is_copy").alias("copies"),
            count_if(~col("is_copy")).alias("others"),
        )
    )


def find_best_threshold(scored_pairs: DataFrame, default_pct: int = 50) -> DataFrame:
    """Return the lowest threshold that minimizes errors, or no rows if no pairs are labelled.

    Columns are ``threshold_pct, examples, false_copies, missed_copies`` and ``default_errors``,
    the error count at ``default_pct``.
    """
    steps = scored_pairs.sparkSession.range(SLIDER_STEPS + 1, numPartitions=1)
    step_counts = (
        _count_labels_per_step(scored_pairs)
        .union(steps.select(col("id").cast("int"), lit(0), lit(0)))
        .groupBy("step")
        .agg(F.sum("copies").alias("copies"), F.sum("others").alias("others"))
    )
    global_window = Window.partitionBy()
    errors = col("false_copies") + col("missed_copies")
    default_errors = F.max(when(col("threshold_pct") == default_pct, errors))
    return (
        step_counts.select(
            col("step").alias("threshold_pct"),
            F.sum(col("copies") + col("others")).over(global_window).alias("examples"),
            F.sum("others").over(Window.orderBy(desc("step"))).alias("false_copies"),
            (F.sum("copies").over(Window.orderBy("step")) - col("copies")).alias(
                "missed_copies"
            ),
        )
        .withColumn("default_errors", default_errors.over(global_window))
        .filter(col("examples") > 0)
        .orderBy(errors, "threshold_pct")
        .limit(1)
    )


def fit_copy_probability(scored_pairs: DataFrame) -> IsotonicRegressionModel | None:
    """Fit an isotonic regression of copy rate on slider step, or return ``None`` without labels."""
    label_count = col("copies") + col("others")
    training_data = checkpoint(
        _count_labels_per_step(scored_pairs).select(
            col("step").cast("double"),
            (col("copies") / label_count).alias("share"),
            label_count.cast("double").alias("judged"),
        )
    )
    if training_data.isEmpty():
        return None
    return IsotonicRegression(
        featuresCol="step",
        labelCol="share",
        weightCol="judged",
        predictionCol="probability",
    ).fit(training_data)


def with_copy_probability(
    scored_pairs: DataFrame, model: IsotonicRegressionModel | None
) -> DataFrame:
    """Drop unscored rows and add the copy ``probability``, which is null if there is no model."""
    scored_pairs = scored_pairs.filter(col("similarity").isNotNull())
    if model is None:
        return scored_pairs.withColumn("probability", lit(None).cast("double"))
    step = slider_step(col("similarity")).cast("double")
    return model.transform(scored_pairs.withColumn("step", step)).drop("step")
