"""Measure drift in the rating model's features between two feature tables, to help decide when to retrain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions.scores import round_for_comparison
from shelfpulse.models.rating_inputs import INPUTS, NUMERIC_INPUTS
from shelfpulse.operators.ranking import with_running_total
from shelfpulse.runtime.scratch import materialize


def _count_input_values(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Count each table's products by feature and non-null value, which is stored in ``number`` or ``text``."""

    def build_feature_struct(name: str) -> Column:
        number, text = (
            (round_for_comparison(F.col(name)), F.lit(None))
            if name in NUMERIC_INPUTS
            else (F.lit(None), F.col(name))
        )
        return F.struct(
            F.lit(name).alias("input_name"),
            number.cast("double").alias("number"),
            text.cast("string").alias("text"),
        )

    combined = old_features.select(*INPUTS, F.lit(False).alias("is_new")).union(
        new_features.select(*INPUTS, F.lit(True))
    )
    return (
        combined.select("is_new", F.inline(F.array(*map(build_feature_struct, INPUTS))))
        .filter("number IS NOT NULL OR text IS NOT NULL")
        .groupBy("input_name", "number", "text")
        .agg(
            F.count_if(~F.col("is_new")).alias("in_old"),
            F.count_if("is_new").alias("in_new"),
        )
    )


def compute_input_drift(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Return one row per feature with each table's value count, their ``distance`` and the count of unseen new values.

    The distance is the Kolmogorov-Smirnov statistic for numeric features and the total variation distance for
    categorical ones, both exact. Nulls are excluded. If either table has no values, ``distance`` and ``n_unseen`` are null.
    """
    counts = materialize(_count_input_values(old_features, new_features))
    old_number = F.when(F.col("in_old") > 0, F.col("number"))
    feature_stats = counts.groupBy("input_name").agg(
        F.sum("in_old").alias("n_old"),
        F.sum("in_new").alias("n_new"),
        F.min(old_number).alias("lowest"),
        F.max(old_number).alias("highest"),
    )
    n_old, n_new = (F.col(name).cast("decimal(19, 0)") for name in ("n_old", "n_new"))
    # Old minus new relative frequency, scaled by n_old * n_new. The differences sum to 0 for each
    # of the fourteen features, so a single global running total resets at every feature boundary.
    frequency_diff = F.col("in_old") * n_new - F.col("in_new") * n_old
    value_stats = counts.join(F.broadcast(feature_stats), "input_name").withColumn(
        "excess", frequency_diff
    )
    value_stats = with_running_total(
        value_stats, ["input_name", "number", "text"], "excess", "excess_so_far"
    )

    is_numeric = F.col("input_name").isin(*NUMERIC_INPUTS)
    is_unseen = F.when(
        is_numeric, ~F.col("number").between(F.col("lowest"), F.col("highest"))
    ).otherwise(F.col("in_old") == 0)
    scaled_distance = F.when(is_numeric, F.max(F.abs("excess_so_far"))).otherwise(
        F.sum(F.greatest("excess", F.lit(0)))
    )
    drift = value_stats.groupBy("input_name", "n_old", "n_new").agg(
        F.try_divide(
            scaled_distance.cast("double"), (n_old * n_new).cast("double")
        ).alias("distance"),
        F.when(
            n_old * n_new > 0, F.sum(F.when(is_unseen, F.col("in_new")).otherwise(0))
        ).alias("n_unseen"),
    )
    feature_names = old_features.sparkSession.tvf.explode(F.lit(list(INPUTS))).toDF(
        "input_name"
    )
    return feature_names.join(drift, "input_name", "left").fillna(
        {"n_old": 0, "n_new": 0}
    )
