"""Schemas of the input and published tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

CATEGORY_LEVELS = ("primary_category", "secondary_category", "tertiary_category")

# Columns of the catalogue and review exports, read as strings.
PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "brand_name",
    "loves_count",
    "rating",
    "reviews",
    "price_usd",
    *CATEGORY_LEVELS,
)
REVIEW_COLUMNS = (
    "product_id",
    "rating",
    "is_recommended",
    "submission_time",
    "review_text",
    "review_title",
    "product_name",
    "brand_name",
    "price_usd",
)

# Target types of the columns that are cast from strings.
PRODUCT_COLUMN_TYPES = {
    "loves_count": "double",
    "rating": "double",
    "reviews": "double",
    "price_usd": "double",
}
REVIEW_COLUMN_TYPES = {
    "rating": "double",
    "is_recommended": "double",
    "submission_time": "timestamp_ntz",
    "price_usd": "double",
}

RAW_REVIEWS = {"ingest_order": "bigint", **dict.fromkeys(REVIEW_COLUMNS, "string")}

CLEAN_REVIEWS = {
    **RAW_REVIEWS,
    **REVIEW_COLUMN_TYPES,
    "negative": "int",
    "review_length": "int",
}

CLEAN_PRODUCTS = {
    "product_id": "string",
    "product_name": "string",
    "brand_name": "string",
    "loves_count": "double",
    "rating": "double",
    "review_count": "double",
    "price_usd": "double",
    **dict.fromkeys(CATEGORY_LEVELS, "string"),
}

PRODUCT_FEATURES = {
    **CLEAN_PRODUCTS,
    "review_volume": "bigint",
    "avg_review_rating": "double",
    "negative_rate": "double",
    "avg_review_length": "double",
    "positive_rate": "double",
    "log_price": "double",
    "popularity_score": "double",
    "brand_total_reviews": "bigint",
    "category_avg_rating": "double",
}

HEALTH_REPORT = {
    **PRODUCT_FEATURES,
    "predicted_rating": "double",
    "rating_gap": "double",
    "top_complaint_topic": "string",
    "quality_score": "double",
    "risk_flag": "string",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert one of the schemas above to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(**inputs: tuple[Collection[str], Iterable[str]]) -> None:
    """Raise a single ``ValueError`` listing any required columns missing from the inputs.

    Each keyword maps an input name to a tuple of its actual and required columns. The comparison
    is case-sensitive, unlike Spark's own column resolution.
    """
    errors = []
    for input_name, (actual_columns, required_columns) in inputs.items():
        missing_columns = [
            name for name in required_columns if name not in actual_columns
        ]
        if missing_columns:
            errors.append(f"{input_name}: {', '.join(missing_columns)}")
    if errors:
        raise ValueError(f"Required columns are missing from {'; from '.join(errors)}")
