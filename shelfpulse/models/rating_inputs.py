"""Preprocessing for the 14 inputs of the expected-rating model: imputation, standardization and one-hot encoding."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.operators.medians import column_medians

# Product features used as model inputs.
NUMERIC_INPUTS = (
    "price_usd",
    "log_price",
    "review_count",
    "review_volume",
    "negative_rate",
    "positive_rate",
    "popularity_score",
    "brand_total_reviews",
    "category_avg_rating",
    "avg_review_length",
)
CATEGORICAL_INPUTS = ("brand_name", *schemas.CATEGORY_LEVELS)
INPUTS = NUMERIC_INPUTS + CATEGORICAL_INPUTS

VECTOR_COLUMN = "input_vector"
_PREPARED_NUMERIC_COLUMNS = [f"{name}_prepared" for name in NUMERIC_INPUTS]
_PREPARED_CATEGORICAL_COLUMNS = [f"{name}_prepared" for name in CATEGORICAL_INPUTS]
_CATEGORY_INDEX_COLUMNS = [f"{name}_code" for name in CATEGORICAL_INPUTS]
_ONE_HOT_COLUMNS = [f"{name}_indicators" for name in CATEGORICAL_INPUTS]
INTERMEDIATE_COLUMNS = (
    *_PREPARED_NUMERIC_COLUMNS,
    *_PREPARED_CATEGORICAL_COLUMNS,
    *_CATEGORY_INDEX_COLUMNS,
    *_ONE_HOT_COLUMNS,
    VECTOR_COLUMN,
)


def _numeric_statistics(features: DataFrame) -> DataFrame:
    medians = column_medians(features, NUMERIC_INPUTS)

    def build_stats_struct(name: str) -> Column:
        fill_value = F.lit(medians[name] or 0.0)
        value = F.coalesce(F.col(name).cast("double"), fill_value)
        # Center a constant column on its own value, since its mean can have floating-point error.
        has_variance = F.min(value) < F.max(value)
        return F.struct(
            F.lit(name).alias("input_name"),
            fill_value.alias("fill_number"),
            F.when(has_variance, F.avg(value)).otherwise(fill_value).alias("center"),
            F.when(has_variance, F.stddev_pop(value)).otherwise(1.0).alias("spread"),
        )

    return features.agg(
        F.array(*map(build_stats_struct, NUMERIC_INPUTS)).alias("inputs")
    ).select(F.inline_outer("inputs"))


def _categorical_statistics(features: DataFrame) -> DataFrame:
    values = features.unpivot(
        [], list(CATEGORICAL_INPUTS), "input_name", "value"
    ).dropna()
    value_counts = values.groupBy("input_name", "value").count()
    category_stats = value_counts.groupBy("input_name").agg(
        F.min_by("value", F.struct(-F.col("count"), "value")).alias("fill_text"),
        F.count("*").alias("n_values"),
    )
    input_names = features.sparkSession.tvf.explode(
        F.lit(list(CATEGORICAL_INPUTS))
    ).toDF("input_name")
    return input_names.join(category_stats, "input_name", "left").fillna(
        {"n_values": 0}
    )


def input_statistics(features: DataFrame) -> DataFrame:
    """Return one row per input: median, mean and population stddev if numeric, mode and cardinality if categorical."""
    return _numeric_statistics(features).unionByName(
        _categorical_statistics(features), allowMissingColumns=True
    )


def _build_impute_and_scale_stage(statistics: list[Row]) -> SQLTransformer:
    """Build an imputation and scaling stage that embeds the statistics, so they are saved with the model.

    ``Imputer`` only approximates the median and ``StandardScaler`` uses the sample standard deviation.
    """

    def build_expression(row: Row) -> str:
        if row.input_name in NUMERIC_INPUTS:
            if not math.isfinite(row.center + row.spread):
                raise ValueError(
                    f"{row.input_name} holds numbers too large to be standardized"
                )
            imputed = (
                f"coalesce(CAST({row.input_name} AS DOUBLE), {row.fill_number!r}D)"
            )
            return f"({imputed} - {row.center!r}D) / {row.spread!r}D"
        # Use a hexadecimal literal so that the category value never needs escaping.
        return f"coalesce({row.input_name}, CAST(X'{(row.fill_text or '?').encode().hex()}' AS STRING))"

    columns = ", ".join(
        f"{build_expression(row)} AS {row.input_name}_prepared" for row in statistics
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def feature_entries(features: DataFrame) -> DataFrame:
    """Return the feature matrix in long format: ten numeric values and four active one-hot indicators per product."""
    prepared = _build_impute_and_scale_stage(
        input_statistics(features).collect()
    ).transform(features)
    names = [F.lit(name) for name in NUMERIC_INPUTS]
    names += [
        F.concat(F.lit(f"{name}="), column)
        for name, column in zip(CATEGORICAL_INPUTS, _PREPARED_CATEGORICAL_COLUMNS)
    ]
    values = [*_PREPARED_NUMERIC_COLUMNS, *(F.lit(1.0) for _ in CATEGORICAL_INPUTS)]
    entries = F.arrays_zip(F.array(*names), F.array(*values))
    return prepared.select(
        "product_id", F.inline(entries).alias("feature", "feature_value")
    )


def fit_preprocessing_pipeline(features: DataFrame) -> PipelineModel:
    """Fit the pipeline that builds the model's feature vector. Unseen categories are encoded as all zeros."""
    stages = [
        _build_impute_and_scale_stage(input_statistics(features).collect()),
        StringIndexer(
            inputCols=_PREPARED_CATEGORICAL_COLUMNS,
            outputCols=_CATEGORY_INDEX_COLUMNS,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        # The indexer assigns unseen categories the last index, which the encoder drops.
        OneHotEncoder(
            inputCols=_CATEGORY_INDEX_COLUMNS,
            outputCols=_ONE_HOT_COLUMNS,
            dropLast=True,
        ),
        VectorAssembler(
            inputCols=_PREPARED_NUMERIC_COLUMNS + _ONE_HOT_COLUMNS,
            outputCol=VECTOR_COLUMN,
        ),
    ]
    return Pipeline(stages=stages).fit(features)


def compact_inputs() -> Column:
    """Return an array with one element per preprocessed input: its standardized value or category index."""
    return F.array(*_PREPARED_NUMERIC_COLUMNS, *_CATEGORY_INDEX_COLUMNS)


def category_sizes(pipeline: PipelineModel) -> list[int]:
    """Return the cardinality of each categorical input in a fitted pipeline."""
    indexer = next(
        stage for stage in pipeline.stages if isinstance(stage, StringIndexerModel)
    )
    return [len(labels) for labels in indexer.labelsArray]


def vector_slots(pipeline: PipelineModel) -> list[tuple[int, int]]:
    """Return the index in ``INPUTS`` and the category index (0 if numeric) for each feature vector slot."""
    widths = [1] * len(NUMERIC_INPUTS) + category_sizes(pipeline)
    return [
        (input_index, category_index)
        for input_index, width in enumerate(widths)
        for category_index in range(width)
    ]
