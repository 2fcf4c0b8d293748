"""Business rules and ratios that derive labels, rates and flags from counts and ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A review rated below this threshold is negative.
NEUTRAL_RATING = 3

# Risk flags in ascending severity, and their negative rate and rating gap thresholds.
RISK_FLAGS = ("Low", "Medium", "High")
MEDIUM_RISK_RATE, MEDIUM_RISK_GAP = 0.15, -0.15
HIGH_RISK_RATE, HIGH_RISK_GAP = 0.25, -0.25

COMPARISON_DECIMALS = 9


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that comparisons do not depend on summation order."""
    return F.round(value, COMPARISON_DECIMALS)


def negative_label(rating: Column, is_recommended: Column) -> Column:
    """Return 1 for a review rated below neutral or explicitly marked "not recommended", otherwise 0."""
    return F.when((rating < NEUTRAL_RATING) | (is_recommended == 0), 1).otherwise(0)


def risk_flag(negative_rate: Column, rating_gap: Column) -> Column:
    """Return 'High' if both high-risk thresholds are met, 'Medium' if either medium-risk one is, otherwise 'Low'."""
    low, medium, high = RISK_FLAGS
    rate = round_for_comparison(negative_rate)
    gap = round_for_comparison(rating_gap)
    return (
        F.when((rate >= HIGH_RISK_RATE) & (gap <= HIGH_RISK_GAP), high)
        .when((rate >= MEDIUM_RISK_RATE) | (gap <= MEDIUM_RISK_GAP), medium)
        .otherwise(low)
    )


def risk_level(flag: Column) -> Column:
    """Return the numeric severity of a risk flag. Higher is more severe."""
    return F.array_position(F.lit(list(RISK_FLAGS)), flag)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def precision_recall_f1(
    true_positives_col: str, predicted_col: str, actual_col: str
) -> tuple[Column, Column, Column]:
    """Compute precision, recall and F1 for a class from its true positive, predicted and actual count columns."""
    return (
        ratio_or_zero(true_positives_col, predicted_col),
        ratio_or_zero(true_positives_col, actual_col),
        ratio_or_zero(
            2 * F.col(true_positives_col), F.col(predicted_col) + F.col(actual_col)
        ),
    )


def wilson_lower_bound(rate: Column, n: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval (95% by default) for a rate over ``n`` observations."""
    margin = z * F.sqrt(n * rate * (1 - rate) + z**2 / 4)
    return F.greatest((n * rate + z**2 / 2 - margin) / (n + z**2), F.lit(0.0))
