"""Tests for the rating model and its derived outputs. Ensembles are kept small, as size does not affect the logic."""

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.models import (
    rating,
    rating_evaluation,
    rating_explanations,
    rating_inputs,
)
from shelfpulse.models.rating_inputs import INPUTS
from shelfpulse.queries import ratings as queries
from shelfpulse.queries.inputs import ShopDataset
from shelfpulse.runtime.scratch import materialize
from tests.comparison import assert_same_rows, run_reference_query

BOOSTED = rating.BoostedTrees(n_trees=3)
FOREST = rating.RandomForest(n_trees=8)


def rms(values):
    return math.sqrt(np.mean(np.square(values)))


@pytest.fixture(scope="module")
def features(spark, data_dir):
    return materialize(ShopDataset(spark, data_dir).features())


@pytest.fixture(scope="module")
def fit(features):
    return rating.train_rating(features, BOOSTED)


@pytest.fixture(scope="module")
def scored(fit):
    return fit.model.score(fit.split).toArrow().to_pandas()


@pytest.fixture(scope="module")
def odd_scored(spark, awkward_dir):
    return (
        queries.score_products(spark, awkward_dir, learner=BOOSTED)
        .toArrow()
        .to_pandas()
    )


def test_default_ensemble_hyperparameters(spark):
    boosted = rating.BoostedTrees().estimator()
    forest = rating.RandomForest().estimator()
    assert (boosted.getMaxIter(), boosted.getMaxDepth()) == (200, 6)
    assert (
        boosted.getSubsamplingRate(),
        boosted.getFeatureSubsetStrategy(),
        boosted.getSeed(),
    ) == (0.9, "0.9", 42)
    assert (
        forest.getNumTrees(),
        forest.getFeatureSubsetStrategy(),
        forest.getSeed(),
    ) == (250, "all", 42)


def make_products_varying_by_brand(spark, n_products, brand_expr, rating_expr):
    """Build products whose brand and rating are SQL expressions over ``id``, with all other model inputs constant."""
    constant_columns = {
        name: F.lit(1.0 if name in rating_inputs.NUMERIC_INPUTS else "same")
        for name in INPUTS
    }
    varying_columns = {
        "product_id": F.expr("string(id)"),
        "brand_name": F.expr(brand_expr),
        "rating": F.expr(rating_expr).cast("double"),
    }
    return spark.range(n_products).withColumns(constant_columns | varying_columns)


def test_boosting_step_reduces_residual_by_five_percent(spark):
    products = make_products_varying_by_brand(
        spark, 400, "string(id % 2)", "3 + id % 2 * 2 + (id div 2) % 2"
    )
    products = products.withColumn("price_usd", F.expr("double((id div 2) % 2)"))
    model = rating.fit_rating(
        products,
        rating.BoostedTrees(n_trees=2, max_depth=1, row_share=1, input_share=1),
    )
    assert [
        abs(row.rating_gap) for row in model.score(products).collect()
    ] == pytest.approx([0.5 * 0.95] * 400)


def test_learns_rare_brands_in_large_dataset(spark):
    products = make_products_varying_by_brand(
        spark, 200_000, "string(least(id div 3, 5))", "if(id < 15, 1.0, 4.5)"
    )
    model = rating.fit_rating(products, rating.BoostedTrees(n_trees=1, input_share=1))
    predictions = [
        row.predicted_rating
        for row in model.score(products.filter("id < 16")).orderBy("id").collect()
    ]
    assert predictions == pytest.approx([1.0] * 15 + [4.5])


def test_empty_bootstrap_samples_do_not_bias_forest(spark):
    products = make_products_varying_by_brand(spark, 1, "'Aster'", "4")
    model = rating.fit_rating(products, rating.RandomForest(n_trees=30))
    explanations = rating_explanations.explain_ratings(model, products)
    assert tuple(
        explanations.select("predicted_rating", "baseline_rating").first()
    ) == pytest.approx((4, 4))


def test_feature_vectors_match_reference_matrix(features, data_dir):
    entries = (
        run_reference_query("rating_feature_matrix", data_dir).to_pandas().fillna("")
    )
    matrix = entries.pivot(
        index="product_id", columns="feature", values="feature_value"
    ).fillna(0)
    feature_order = sorted(
        matrix.columns,
        key=lambda feature: (INPUTS.index(feature.split("=")[0]), feature),
    )
    preprocessed_df = (
        rating_inputs.fit_preprocessing_pipeline(features)
        .transform(features)
        .orderBy("product_id")
    )
    vectors = (
        preprocessed_df.select(vector_to_array(F.col(rating_inputs.VECTOR_COLUMN)))
        .toArrow()[0]
        .to_pylist()
    )
    np.testing.assert_allclose(vectors, matrix[feature_order].to_numpy(), atol=1e-9)


def test_nulls_are_imputed_and_unseen_categories_encode_as_zeros(spark):
    def make_products(*rows):
        constant_columns = dict.fromkeys(rating_inputs.NUMERIC_INPUTS[1:], F.lit(0.1))
        constant_columns |= dict.fromkeys(schemas.CATEGORY_LEVELS, F.lit("Skin"))
        return spark.createDataFrame(
            list(rows), "price_usd double, brand_name string"
        ).withColumns(constant_columns)

    special_char_brand = "O'Hara \\ ${brand} __THIS__"
    pipeline = rating_inputs.fit_preprocessing_pipeline(
        make_products(
            (1.0, "Aster"),
            (None, special_char_brand),
            (3.0, special_char_brand),
            (2.0, None),
        )
    )
    preprocessed_df = pipeline.transform(make_products((None, None), (3.0, "Unseen")))
    imputed_vector, unseen_vector = (
        list(row[rating_inputs.VECTOR_COLUMN].toArray())
        for row in preprocessed_df.collect()
    )
    assert imputed_vector == [0] * 10 + [0, 1] + [1] * 3
    assert unseen_vector == [pytest.approx(math.sqrt(2))] + [0] * 9 + [0, 0] + [1] * 3


def test_overflow_error_names_the_input_column(features):
    with pytest.raises(ValueError, match="review_count holds numbers too large"):
        rating_inputs.fit_preprocessing_pipeline(
            features.withColumn("review_count", F.col("review_count") * 1e200)
        )


def test_holdout_errors(spark, data_dir, scored):
    metrics = queries.train_rating_model(spark, data_dir, learner=BOOSTED).first()
    train, test = (
        scored[scored["split_name"] == split_name] for split_name in ("train", "test")
    )
    residuals = test["rating_gap"]
    assert tuple(metrics)[:3] == (
        "boosted_trees",
        len(train),
        math.ceil(len(scored) / 5),
    )
    assert tuple(metrics)[3:] == pytest.approx(
        (
            residuals.abs().mean(),
            rms(residuals),
            1 - rms(residuals) ** 2 / test["rating"].var(ddof=0),
            rms(test["rating"] - train["rating"].mean()),
        )
    )
    assert metrics.rmse < metrics.baseline_rmse


def test_forest_outperforms_mean_baseline(spark, data_dir, tmp_path):
    metrics = queries.train_rating_forest(
        spark, data_dir, str(tmp_path), FOREST
    ).first()
    assert metrics.rmse < 0.8 * metrics.baseline_rmse
    assert (
        metrics.model_type
        == rating.RatingModel.load(spark, f"{tmp_path}/rating_model").model_type
        == "random_forest"
    )


def test_reloaded_model_predictions_match_fitted_model(spark, data_dir, fit):
    assert_same_rows(
        queries.score_products(spark, data_dir, learner=BOOSTED),
        fit.model.score(fit.split),
    )


def test_fit_is_independent_of_partitioning(features, fit):
    refit = rating.train_rating(
        materialize(features.repartition(3, "brand_name")), BOOSTED
    )
    assert_same_rows(refit.model.score(refit.split), fit.model.score(fit.split))


@pytest.mark.parametrize(
    "learner", [rating.BoostedTrees(n_trees=25), FOREST], ids=["boosted", "forest"]
)
def test_training_requires_at_least_two_products(features, learner):
    two_products = materialize(features.limit(2).withColumn("rating", F.lit(4.0)))
    metrics = rating_evaluation.compute_holdout_errors(
        rating.train_rating(two_products, learner)
    ).first()
    assert tuple(metrics)[1:] == (1, 1, 0.0, 0.0, 1.0, 0.0)
    with pytest.raises(ValueError, match="at least two products"):
        rating.train_rating(two_products.limit(1), learner)


def test_under_and_over_performers_are_ranked_by_rating_gap(
    spark, awkward_dir, odd_scored
):
    performers = (
        queries.under_over_performers(spark, awkward_dir, BOOSTED)
        .orderBy("place")
        .collect()
    )
    for direction in ("under", "over"):
        ranked = odd_scored.sort_values(
            ["rating_gap", "product_id"], ascending=[direction == "under", True]
        )
        assert [
            row.product_id for row in performers if row.direction == direction
        ] == list(ranked["product_id"][:20])


def test_out_of_fold_rmse_is_between_training_rmse_and_mean_baseline(
    spark, data_dir, scored
):
    gaps = (
        queries.out_of_fold_rating_gaps(spark, data_dir, BOOSTED).toArrow().to_pandas()
    )
    fold_sizes = gaps["fold"].value_counts()
    assert len(gaps) == len(scored) and gaps["product_id"].is_unique
    assert (
        sorted(fold_sizes.index) == list(range(5))
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    train_rmse = rms(scored["rating_gap"][scored["split_name"] == "train"])
    assert train_rmse < rms(gaps["rating_gap"]) < gaps["rating"].std(ddof=0)


def test_permutation_uses_each_input_row_exactly_once(features):
    permuted_df = rating_evaluation.with_permuted_inputs(features, ring_size=50)
    assert_same_rows(permuted_df.select("donor.*"), features.select(*INPUTS))
    assert (
        abs(permuted_df.select(F.corr("log_price", "donor.log_price")).first()[0])
        < 0.15
    )


def test_input_importance(spark, data_dir, scored):
    rows = (
        queries.rating_input_importance(spark, data_dir, BOOSTED)
        .orderBy("place")
        .collect()
    )
    assert sorted(row.input_name for row in rows) == sorted(INPUTS)
    assert (
        rows == sorted(rows, key=lambda row: (-row.importance, row.input_name))
        and rows[0].importance > 0
    )
    assert rows[0].rmse == pytest.approx(
        rms(scored["rating_gap"][scored["split_name"] == "test"])
    )


def test_constant_input_has_zero_importance(fit, features):
    importance = rating_evaluation.compute_permutation_importance(
        fit.model, features.withColumn("popularity_score", F.lit(3.0))
    )
    assert importance.filter("input_name = 'popularity_score'").first().importance == 0


def assert_contributions_add_up(explanations, n_products):
    by_product = (
        explanations.toArrow()
        .to_pandas()
        .sort_values("place")
        .groupby("product_id", dropna=False)
    )
    assert list(by_product.size()) == [len(INPUTS)] * n_products
    total = by_product["baseline_rating"].first() + by_product["contribution"].sum()
    np.testing.assert_allclose(total, by_product["predicted_rating"].first(), atol=1e-9)
    assert (
        by_product["contribution"]
        .agg(lambda contributions: contributions.abs().is_monotonic_decreasing)
        .all()
    )


def test_contributions_add_up_to_the_prediction(fit, scored):
    assert_contributions_add_up(
        rating_explanations.explain_ratings(fit.model, fit.split), len(scored)
    )


def test_synthetic_brand_effect_is_attributed_to_brand(features):
    is_low_rated = F.xxhash64("product_id") % 2 == 0
    brand = F.when(is_low_rated, "Poor").otherwise(F.col("brand_name"))
    synthetic_df = features.withColumns(
        {"brand_name": brand, "rating": F.when(is_low_rated, 2.0).otherwise(4.0)}
    )
    explanations = materialize(
        rating_explanations.explain_ratings(
            rating.fit_rating(synthetic_df, FOREST), synthetic_df
        )
    )
    assert_contributions_add_up(explanations, synthetic_df.count())
    for row in explanations.filter("place = 1").collect():
        assert row.input_name == "brand_name" and (row.contribution < 0) == (
            row.input_value == "Poor"
        )


def test_updated_products_are_scored_with_original_model(
    spark, awkward_dir, odd_scored
):
    rescored = queries.score_updated_products(
        spark, awkward_dir, learner=BOOSTED
    ).toArrow()
    columns = ["product_id", "change_kind", "rating"]
    assert_same_rows(
        rescored.select(columns),
        run_reference_query("upsert_catalogue", awkward_dir).select(columns),
    )
    original_predictions = dict(
        zip(odd_scored["product_id"], odd_scored["predicted_rating"])
    )
    for row in rescored.to_pylist():
        assert math.isfinite(row["predicted_rating"])
        assert row["old_predicted_rating"] == pytest.approx(
            original_predictions.get(row["product_id"])
        )
