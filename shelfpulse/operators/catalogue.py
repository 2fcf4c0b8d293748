"""Clean exported catalogue records and merge later updates into one complete row per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.cells import parse_columns
from shelfpulse.operators.medians import column_medians
from shelfpulse.operators.ranking import first_per_group
from shelfpulse.runtime.scratch import materialize

# Inclusive range of valid prices, in US dollars.
PRICE_BAND = (1.0, 500.0)

# Fill values for nulls. A missing product name stays null; a missing rating is imputed with the median.
DEFAULTS = {
    "brand_name": "Unknown",
    **dict.fromkeys(schemas.CATEGORY_LEVELS, "Unknown"),
    "loves_count": 0.0,
    "review_count": 0.0,
}

# Schema of the upsert target: one typed but not yet cleaned record per product id, with lineage columns.
CURRENT_RECORDS_SCHEMA = {
    **schemas.CLEAN_PRODUCTS,
    "exported_at": "timestamp_ntz",
    "update_id": "bigint",
    "in_first_export": "boolean",
}


def _cast_columns(df: DataFrame, *metadata_cols: str) -> DataFrame:
    schemas.require_columns(
        products=(df.columns, [*metadata_cols, *schemas.PRODUCT_COLUMNS])
    )
    parsed_cols = parse_columns(schemas.PRODUCT_COLUMNS, schemas.PRODUCT_COLUMN_TYPES)
    return df.select(*metadata_cols, *parsed_cols).withColumnRenamed(
        "reviews", "review_count"
    )


def cast_products(raw_products: DataFrame) -> DataFrame:
    """Cast the product columns, drop extra columns and rename ``reviews`` to ``review_count``."""
    return _cast_columns(raw_products, "ingest_order")


def deduplicate_products(raw_products: DataFrame) -> DataFrame:
    """Cast the records and keep the earliest for each product id. All null ids count as one id."""
    return first_per_group(
        cast_products(raw_products), ["product_id"], ["ingest_order"]
    ).drop("ingest_order")


def is_plausible_price(
    price: Column, price_band: tuple[float, float] = PRICE_BAND
) -> Column:
    """Check whether a price is within ``price_band``; null for a missing price."""
    return price.between(*price_band)


def listed_products(
    records: DataFrame, price_band: tuple[float, float] = PRICE_BAND
) -> DataFrame:
    """Keep records with a plausible price and fill in defaults. Sufficient for jobs that ignore ratings."""
    return records.filter(is_plausible_price(F.col("price_usd"), price_band)).fillna(
        DEFAULTS
    )


def filter_and_impute_products(
    records: DataFrame, price_band: tuple[float, float] = PRICE_BAND
) -> DataFrame:
    """Return the listed products, imputing missing ratings with their exact median rating."""
    products = materialize(listed_products(records, price_band))
    median = column_medians(products, ["rating"])["rating"]
    return products if median is None else products.fillna({"rating": median})


def clean_products(
    raw_products: DataFrame, price_band: tuple[float, float] = PRICE_BAND
) -> DataFrame:
    """Return one typed, complete row per product.

    Deduplication runs before price validation, so an invalid price in the earliest record drops
    the product even if a later record has a valid one.
    """
    return filter_and_impute_products(deduplicate_products(raw_products), price_band)


def build_initial_records(raw_products: DataFrame) -> DataFrame:
    """Deduplicate the first export and conform it to ``CURRENT_RECORDS_SCHEMA``."""
    return deduplicate_products(raw_products).withColumns(
        {
            "exported_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("bigint"),
            "in_first_export": F.lit(True),
        }
    )


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole records; ``is_changed`` marks the rows that differ from ``current``.

    For each product, the latest export takes precedence, then the highest update id. Arrival order
    is irrelevant, so late and duplicate deliveries are safe. Updates without a product id are ignored.
    """
    incoming = (
        _cast_columns(updates, "exported_at", "update_id")
        .filter(F.col("product_id").isNotNull())
        .withColumns({"in_first_export": F.lit(False), "is_changed": F.lit(True)})
    )
    candidates = current.withColumn("is_changed", F.lit(False)).unionByName(incoming)
    record = F.struct(
        *(
            name
            for name in candidates.columns
            if name not in ("product_id", "in_first_export")
        )
    )
    precedence = F.struct("exported_at", "update_id", ~F.col("is_changed"))
    return (
        candidates.groupBy("product_id")
        .agg(
            F.max_by(record, precedence).alias("winner"),
            F.bool_or("in_first_export").alias("in_first_export"),
        )
        .select("product_id", "winner.*", "in_first_export")
    )


def clean_current_records(current: DataFrame) -> DataFrame:
    """Clean an updated catalogue, returning each product with its applied ``update_id`` and its ``change_kind``."""
    change_kind = (
        F.when(~F.col("in_first_export"), "inserted")
        .when(F.col("update_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return filter_and_impute_products(
        current.select(
            *schemas.CLEAN_PRODUCTS, "update_id", change_kind.alias("change_kind")
        )
    )


def updated_products(raw_products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the clean products after applying ``updates``, without using a persisted catalogue."""
    return clean_current_records(
        merge_updates(build_initial_records(raw_products), updates)
    )
