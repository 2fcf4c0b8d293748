"""Compute exact medians in two passes.

Spark's ``median`` collects every distinct value of a group in one task. Here a quantile sketch
first finds lower and upper bounds for the median, and values are clamped to those bounds. This
preserves the median while leaving only the distinct values in that narrow range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse.operators.joins import join_lookup

SKETCH_ACCURACY = 20_000

# Twice the sketch's maximum rank error, so the bounds always contain the middle values.
BRACKET_MARGIN = 2 / SKETCH_ACCURACY


def _approx_median_bounds(col_name: str) -> Column:
    return F.percentile_approx(
        col_name, [0.5 - BRACKET_MARGIN, 0.5 + BRACKET_MARGIN], SKETCH_ACCURACY
    )


def _clamp(col_name: str, low: Column | float, high: Column | float) -> Column:
    value = F.col(col_name)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column's non-null values, or ``None`` if it has none."""
    medians = dict.fromkeys(columns)
    bounds = df.agg(
        *(_approx_median_bounds(name).alias(name) for name in columns)
    ).first()
    median_exprs = [
        F.median(_clamp(name, *bounds[name])).alias(name)
        for name in columns
        if bounds[name]
    ]
    if median_exprs:
        medians.update(df.agg(*median_exprs).first().asDict())
    return medians


def group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group of non-null ``keys``, with the median of ``value_col`` as ``output_col``."""
    value_counts = df.groupBy(*keys, value_col).count()
    bounds = df.groupBy(*keys).agg(_approx_median_bounds(value_col).alias("_bracket"))
    clamped = _clamp(value_col, F.col("_bracket")[0], F.col("_bracket")[1])
    counts_with_bounds = join_lookup(value_counts, bounds, keys, "inner")
    return counts_with_bounds.groupBy(*keys).agg(
        F.percentile(clamped, 0.5, F.col("count")).alias(output_col)
    )
