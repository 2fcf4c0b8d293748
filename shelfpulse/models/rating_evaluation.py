"""Rating model evaluation: holdout metrics, permutation importance and residual analysis."""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.models.rating import (
    BoostedTrees,
    Learner,
    RatingFit,
    RatingModel,
    fit_rating,
    get_rated_products,
)
from shelfpulse.models.rating_inputs import INPUTS
from shelfpulse.operators import sampling
from shelfpulse.operators.ranking import salted_top_per_group
from shelfpulse.runtime.session import run_concurrently

PERMUTATION_GROUP_SIZE = 10_000


def compute_holdout_errors(fit: RatingFit) -> DataFrame:
    """Return one row of holdout metrics, including the RMSE of a baseline that predicts the training mean."""
    n_train, train_mean = (
        sampling.training_rows(fit.split).agg(F.count("*"), F.avg("rating")).first()
    )
    rating = F.col("rating")
    residual = F.col("rating_gap")
    mse = F.avg(residual * residual)
    r2 = (
        F.when(F.min(rating) < F.max(rating), 1 - F.try_divide(mse, F.var_pop(rating)))
        .when(mse == 0, 1.0)
        .otherwise(0.0)
    )
    return fit.model.score(sampling.holdout_rows(fit.split)).agg(
        F.lit(fit.model.model_type).alias("model_type"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count("*").alias("n_test"),
        F.avg(F.abs(residual)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        F.sqrt(F.avg((rating - train_mean) ** 2)).alias("baseline_rmse"),
    )


def get_extreme_residuals(scored: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` products rated furthest below their predicted rating and the ``n`` rated furthest above it."""
    residual = F.col("rating_gap")
    candidates = scored.withColumn("direction", F.explode(F.lit(["under", "over"])))
    order = [
        F.when(F.col("direction") == "under", residual).otherwise(-residual),
        F.asc_nulls_last("product_id"),
    ]
    return salted_top_per_group(candidates, ["direction"], order, n).select(
        "direction",
        "place",
        "product_id",
        "product_name",
        "brand_name",
        "rating",
        "review_volume",
        "predicted_rating",
        "rating_gap",
    )


def compute_out_of_fold_residuals(
    features: DataFrame, n_folds: int = 5, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Compute each rated product's residual using a model, including preprocessing, fitted on the other folds."""
    with_folds = sampling.assign_folds(
        get_rated_products(features), "product_id", n_folds, seed=learner.seed
    )

    def score_fold(fold: int) -> DataFrame:
        model = fit_rating(
            with_folds.filter(F.col("fold") != fold), learner, concurrent_fits=n_folds
        )
        scored = model.score(with_folds.filter(F.col("fold") == fold))
        return scored.select(
            "product_id", "fold", "rating", "predicted_rating", "rating_gap"
        )

    scored_folds = run_concurrently(
        features.sparkSession, [partial(score_fold, fold) for fold in range(n_folds)]
    )
    return reduce(DataFrame.unionByName, scored_folds)


def with_permuted_inputs(
    products: DataFrame,
    seed: int = sampling.SEED,
    ring_size: int = PERMUTATION_GROUP_SIZE,
) -> DataFrame:
    """Add a ``donor`` struct with the features of a random product, using each product exactly once.

    Products are hashed into buckets of bounded size, and features are cyclically shifted by one row within each bucket.
    This permutes the whole table without a global sort.
    """
    n_buckets = max(1, math.ceil(products.count() / ring_size))
    row_hash = F.xxhash64(F.lit("donor"), F.lit(seed), "product_id")
    window = Window.partitionBy(F.pmod(row_hash, F.lit(n_buckets))).orderBy(
        row_hash, "product_id"
    )
    feature_struct = F.struct(*INPUTS)
    return products.withColumn(
        "donor",
        F.coalesce(
            F.lead(feature_struct).over(window), F.first(feature_struct).over(window)
        ),
    )


def compute_permutation_importance(
    model: RatingModel, products: DataFrame, seed: int = sampling.SEED
) -> DataFrame:
    """Compute the increase in RMSE on ``products`` when each feature's values are permuted."""
    baseline = ""
    permuted_feature = F.col("shuffled_input")
    variants = with_permuted_inputs(products, seed).withColumn(
        "shuffled_input", F.explode(F.lit([baseline, *INPUTS]))
    )
    feature_columns = (
        F.when(permuted_feature == name, F.col("donor")[name])
        .otherwise(F.col(name))
        .alias(name)
        for name in INPUTS
    )
    scored = model.score(variants.select("shuffled_input", "rating", *feature_columns))

    # A single aggregation sums all variants in the same order, so a feature with no effect scores exactly 0.
    rmse, *permuted_rmses = (
        F.sqrt(F.avg(F.when(permuted_feature == name, F.col("rating_gap") ** 2)))
        for name in (baseline, *INPUTS)
    )
    trials = (
        F.struct(
            (rmse - error).alias("gain"),
            F.lit(name).alias("input_name"),
            error.alias("shuffled_rmse"),
        )
        for name, error in zip(INPUTS, permuted_rmses)
    )
    errors = scored.agg(
        rmse.alias("rmse"), F.sort_array(F.array(*trials)).alias("trials")
    )
    return errors.select(
        "rmse", F.posexplode_outer("trials").alias("index", "trial")
    ).select(
        "trial.input_name",
        "rmse",
        "trial.shuffled_rmse",
        (F.col("trial.shuffled_rmse") - F.col("rmse")).alias("importance"),
        (F.col("index") + 1).alias("place"),
    )


def rescore_updated(
    model: RatingModel, original: DataFrame, updated: DataFrame
) -> DataFrame:
    """Score an updated catalogue and left-join the same model's predictions from before the update."""
    old_scores = (
        model.score(original)
        .select("product_id", "predicted_rating")
        .toDF("old_id", "old_predicted_rating")
    )
    new_scores = model.score(updated).select(
        "product_id", "change_kind", "rating", "predicted_rating", "rating_gap"
    )
    return new_scores.join(
        old_scores, F.col("product_id").eqNullSafe(F.col("old_id")), "left"
    ).drop("old_id")
