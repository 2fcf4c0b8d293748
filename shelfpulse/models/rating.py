"""Regression model that predicts a product's rating from its price, brand, categories and reviews.

Fitting reads its input several times, so pass materialized DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.models import rating_inputs
from shelfpulse.models.ensembles import Ensemble, fit_ensemble
from shelfpulse.models.training import InsufficientDataError
from shelfpulse.operators import sampling
from shelfpulse.operators.health import with_rating_gap
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import new_scratch_path
from shelfpulse.sources.sinks import write_model

# Intermediate column produced by models saved with earlier versions.
ENSEMBLE_OUTPUT = "ensemble_output"


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted regression trees, the default learner."""

    model_type: ClassVar[str] = "boosted_trees"

    n_trees: int = 200
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    input_share: float = 0.9
    seed: int = sampling.SEED

    def estimator(self) -> GBTRegressor:
        """Build the MLlib estimator with these hyperparameters."""
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            # MLlib fits each tree to twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.input_share)),
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest:
    """Bagged regression trees without feature subsampling. The depth limit bounds the model's size."""

    model_type: ClassVar[str] = "random_forest"

    n_trees: int = 250
    max_depth: int = 10
    min_leaf_products: int = 1
    seed: int = sampling.SEED

    def estimator(self) -> RandomForestRegressor:
        """Build the MLlib estimator with these hyperparameters."""
        return RandomForestRegressor(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_products,
            featureSubsetStrategy="all",
            bootstrap=True,
            seed=self.seed,
        )


Learner = BoostedTrees | RandomForest


def read_tree_nodes(spark: SparkSession, ensemble: Ensemble) -> DataFrame:
    """Save the ensemble and read back one row per node, as PySpark exposes node values and sizes no other way."""
    path = new_scratch_path(spark, "trees")
    ensemble.save(path)
    filesystem.delete_on_exit(spark, path)
    return spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")


@dataclass(frozen=True)
class RatingModel:
    """A fitted pipeline of feature preprocessing stages and a tree ensemble."""

    pipeline: PipelineModel

    @property
    def trees(self) -> Ensemble:
        """The pipeline's tree ensemble stage."""
        return next(
            stage for stage in self.pipeline.stages if isinstance(stage, Ensemble)
        )

    @property
    def model_type(self) -> str:
        """The name of the learner that trained the ensemble."""
        return (
            BoostedTrees if isinstance(self.trees, GBTRegressionModel) else RandomForest
        ).model_type

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, which is not clipped to the star range, and ``rating_gap``."""
        scored = with_rating_gap(self.pipeline.transform(features), F.col("prediction"))
        return scored.drop(
            "prediction", ENSEMBLE_OUTPUT, *rating_inputs.INTERMEDIATE_COLUMNS
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one."""
        write_model(spark, self.pipeline, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        """Load a saved model."""
        return cls(PipelineModel.read().session(spark).load(path))


@dataclass(frozen=True)
class RatingFit:
    """A model and its train/holdout split, labelled by ``split_name``. Only the training rows were used to fit it."""

    model: RatingModel
    split: DataFrame


def get_rated_products(features: DataFrame) -> DataFrame:
    """Return the products that have a rating. Raise if there are fewer than two, which would leave no test data."""
    rated = features.dropna(subset=["rating"])
    if len(rated.select("rating").take(2)) < 2:
        raise InsufficientDataError(
            "The rating model needs at least two products with a rating"
        )
    return rated


def fit_rating(
    features: DataFrame, learner: Learner = BoostedTrees(), concurrent_fits: int = 1
) -> RatingModel:
    """Fit the preprocessing pipeline and the ensemble on all the given products, which must have ratings.

    Concurrent fits share the available cores, so each launches fewer small tasks.
    """
    preprocessor = rating_inputs.fit_preprocessing_pipeline(features)
    examples = preprocessor.transform(features).select(
        "product_id", rating_inputs.compact_inputs(), "rating"
    )
    ensemble = fit_ensemble(
        learner.estimator()
        .setFeaturesCol(rating_inputs.VECTOR_COLUMN)
        .setLabelCol("rating"),
        examples.toDF("key", "inputs", "target"),
        len(rating_inputs.NUMERIC_INPUTS),
        rating_inputs.category_sizes(preprocessor),
        concurrent_fits,
    )
    return RatingModel(PipelineModel([*preprocessor.stages, ensemble]))


def train_rating(features: DataFrame, learner: Learner = BoostedTrees()) -> RatingFit:
    """Hold out 20% of the rated products and fit a model on the rest."""
    split = sampling.holdout_split(
        get_rated_products(features), "product_id", seed=learner.seed
    )
    return RatingFit(fit_rating(sampling.training_rows(split), learner), split)
