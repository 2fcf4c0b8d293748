"""Training, scoring and evaluation queries for the product rating model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.models import rating_drift, rating_evaluation, rating_explanations
from shelfpulse.models.rating import (
    BoostedTrees,
    Learner,
    RandomForest,
    RatingFit,
    RatingModel,
    train_rating,
)
from shelfpulse.operators import features, sampling
from shelfpulse.plans.health_run import RunSettings, fit_risk_models
from shelfpulse.plans.locations import OutputPaths
from shelfpulse.plans.preparation import prepare_and_save
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.runtime.scratch import materialize
from shelfpulse.runtime.session import run_concurrently


def _train(dataset: ShopDataset, learner: Learner) -> RatingFit:
    return train_rating(materialize(dataset.features()), learner)


def _save_and_reload_model(
    spark: SparkSession, model: RatingModel, output: str | None
) -> RatingModel:
    path = output_path(spark, output, "rating_model")
    model.save(spark, path)
    return RatingModel.load(spark, path)


def train_rating_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Fit a model (boosted trees by default) on 80% of the products, save it, and return its holdout errors."""
    fit = _train(ShopDataset(spark, data_dir), learner)
    fit.model.save(spark, output_path(spark, output, "rating_model"))
    return rating_evaluation.compute_holdout_errors(fit)


def train_rating_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: RandomForest = RandomForest(),
) -> DataFrame:
    """Fit, save and evaluate a random forest on the same split, as an alternative to boosted trees."""
    return train_rating_model(spark, data_dir, output, learner)


def score_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Return each product's predicted rating and residual, using the saved and reloaded model."""
    fit = _train(ShopDataset(spark, data_dir), learner)
    return _save_and_reload_model(spark, fit.model, output).score(fit.split)


def under_over_performers(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Return the twenty products rated furthest below their prediction and the twenty furthest above it."""
    fit = _train(ShopDataset(spark, data_dir), learner)
    return rating_evaluation.get_extreme_residuals(fit.model.score(fit.split))


def out_of_fold_rating_gaps(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Compute each product's out-of-fold residual so that overfitting does not mask underperformers."""
    return rating_evaluation.compute_out_of_fold_residuals(
        materialize(ShopDataset(spark, data_dir).features()), learner=learner
    )


def rating_input_importance(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Rank the fourteen features by permutation importance on the holdout set."""
    fit = _train(ShopDataset(spark, data_dir), learner)
    return rating_evaluation.compute_permutation_importance(
        fit.model, sampling.holdout_rows(fit.split), learner.seed
    )


def explain_expected_ratings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Decompose the health run's predicted ratings into a baseline and per-feature contributions, with risk flags."""
    dataset = ShopDataset(spark, data_dir)
    paths = OutputPaths.of(output_path(spark, output, "explained_run"))
    prepared = prepare_and_save(
        dataset.table("raw_products"),
        dataset.raw_reviews(),
        paths,
        settings.time_formats,
    )
    training_result = fit_risk_models(prepared, paths, settings)
    return rating_explanations.explain_ratings(
        training_result.fit.model, training_result.features
    )


def score_updated_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Score the updated catalogue, including new products and brands, with a model trained on the original."""
    dataset = ShopDataset(spark, data_dir)
    products, stats = dataset.products_beside(features.review_stats)
    original_features = materialize(features.product_features(products, stats))
    model, updated_features = run_concurrently(
        spark,
        [
            lambda: _save_and_reload_model(
                spark, train_rating(original_features, learner).model, output
            ),
            lambda: features.product_features(dataset.updated_products(), stats),
        ],
    )
    return rating_evaluation.rescore_updated(model, original_features, updated_features)


def rating_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each of the fourteen features after adding catalogue updates and new reviews."""
    dataset = ShopDataset(spark, data_dir)
    totals = materialize(
        features.aggregate_review_totals(
            dataset.old_and_new_reviews(), "product_id", "is_new"
        )
    )

    def build_features(products: DataFrame, review_totals: DataFrame) -> DataFrame:
        stats = features.stats_from_totals(
            features.roll_up_totals(review_totals, "product_id")
        )
        return features.product_features(products, stats)

    tasks = [
        lambda: build_features(dataset.products(), totals.filter("NOT is_new")),
        lambda: build_features(dataset.updated_products(), totals),
    ]
    return rating_drift.compute_input_drift(*run_concurrently(spark, tasks))
