"""Data quality audits: records dropped or resolved silently by cleaning, and mismatches between the two inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.cells import parse_column
from shelfpulse.operators.catalogue import is_plausible_price
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.ranking import first_per_group
from shelfpulse.operators.reviews import (
    SHORT_TEXT_LENGTH,
    normalize_without_inlining,
    review_key,
    cast_reviews,
)
from shelfpulse.runtime.scratch import materialize


def _with_first_occurrence_order(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the ``ingest_order`` of the first record with the same non-null key; null for that record itself."""
    duplicate_keys = (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(F.min("ingest_order").alias(output_col), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select(key, output_col)
    )
    first_order = F.col(output_col)
    return join_lookup(df, duplicate_keys, [key]).withColumn(
        output_col, F.when(first_order < F.col("ingest_order"), first_order)
    )


def _with_product_rejection_reason(raw_products: DataFrame) -> DataFrame:
    """Add ``reason`` and ``first_order`` to every catalogue record; ``reason`` is null for valid records."""
    schemas.require_columns(
        products=(raw_products.columns, ["ingest_order", *schemas.PRODUCT_COLUMNS])
    )
    keyed = raw_products.withColumn(
        "_id", F.coalesce(parse_column("product_id"), F.lit(""))
    )
    price = parse_column("price_usd", "double")
    reason = (
        F.when(F.col("first_order").isNotNull(), "repeated_id")
        .when(price.isNull(), "no_price")
        .when(~is_plausible_price(price), "price_out_of_range")
    )
    annotated = _with_first_occurrence_order(keyed, "_id", "first_order")
    return annotated.select(
        *raw_products.columns, reason.alias("reason"), "first_order"
    )


def rejected_products(raw_products: DataFrame) -> DataFrame:
    """Return the raw catalogue records that cleaning drops, with ``reason`` and, for duplicates, ``first_order``."""
    return _with_product_rejection_reason(raw_products).dropna(subset=["reason"])


def _get_review_rejection_reasons(raw_reviews: DataFrame) -> DataFrame:
    """Return ``ingest_order``, ``reason`` and ``kept_order`` per review record; ``reason`` is null for valid ones."""
    validation_error = (
        F.when(F.col("product_id").isNull(), "no_product_id")
        .when(F.col("rating").isNull(), "no_rating")
        .when(F.col("review_text").isNull(), "no_text")
        .when(F.octet_length("normalized") <= SHORT_TEXT_LENGTH, "short_text")
    )
    dedup_key = F.when(
        F.col("defect").isNull(), review_key(F.col("product_id"), F.col("normalized"))
    )
    validated = materialize(
        cast_reviews(raw_reviews)
        .withColumn("normalized", normalize_without_inlining(F.col("review_text")))
        .withColumn("defect", validation_error)
        .select("ingest_order", "defect", dedup_key.alias("review_key"))
    )
    reason = F.coalesce(
        "defect", F.when(F.col("kept_order").isNotNull(), "repeated_text")
    ).alias("reason")
    return _with_first_occurrence_order(validated, "review_key", "kept_order").select(
        "ingest_order", reason, "kept_order"
    )


def rejected_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Return the raw review records that cleaning drops, with ``reason`` and, for duplicates, ``kept_order``.

    Validation runs on a narrow table, so the text is normalized once and the raw columns are
    joined on the unique ``ingest_order`` rather than on a key that many duplicates share.
    """
    return raw_reviews.join(
        _get_review_rejection_reasons(raw_reviews).dropna(subset=["reason"]),
        "ingest_order",
    )


def cleaning_funnel(raw_products: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Count the records that cleaning keeps or drops, by input table and rejection reason."""

    def count_outcomes(
        table_name: str, raw_df: DataFrame, reasons_df: DataFrame
    ) -> DataFrame:
        outcome = F.coalesce("reason", F.lit("kept")).alias("outcome")
        return reasons_df.groupBy(F.lit(table_name).alias("table_name"), outcome).agg(
            F.count("*").alias("n_records"),
            (F.count("*") / raw_df.count()).alias("record_share"),
        )

    product_outcomes = count_outcomes(
        "raw_products", raw_products, _with_product_rejection_reason(raw_products)
    )
    return product_outcomes.unionByName(
        count_outcomes(
            "raw_reviews", raw_reviews, _get_review_rejection_reasons(raw_reviews)
        )
    )


def profile_columns(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    column_types: Mapping[str, str],
) -> DataFrame:
    """Profile each string column: missing value count, unparseable value count and numeric range."""

    def build_profile(name: str) -> Column:
        n_present = F.count(f"{name}_text")
        n_parsed = F.count(f"{name}_typed" if name in column_types else f"{name}_text")
        numeric_value = (
            F.col(f"{name}_typed")
            if column_types.get(name) == "double"
            else F.lit(None).cast("double")
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_records"),
            (F.count("*") - n_present).alias("n_missing"),
            (n_present - n_parsed).alias("n_unreadable"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )

    parsed = df.select(
        *(parse_column(name).alias(f"{name}_text") for name in columns),
        *(
            parse_column(name, data_type).alias(f"{name}_typed")
            for name, data_type in column_types.items()
        ),
    )
    return parsed.agg(F.array(*map(build_profile, columns)).alias("profiles")).select(
        F.inline_outer("profiles")
    )


def find_conflicting_duplicates(usable_reviews: DataFrame) -> DataFrame:
    """Find duplicate reviews with conflicting ratings or labels, where keeping the first affects the result."""
    groups = usable_reviews.groupBy("review_key", "product_id").agg(
        F.min("ingest_order").alias("kept_order"),
        F.min_by("rating", "ingest_order").alias("kept_rating"),
        F.min_by("negative", "ingest_order").alias("kept_negative"),
        F.count("*").alias("n_copies"),
        F.sum("negative").alias("n_negative"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    ratings_differ = F.col("min_rating") < F.col("max_rating")
    labels_differ = F.col("n_negative").between(1, F.col("n_copies") - 1)
    return groups.filter(ratings_differ | labels_differ).select(
        "kept_order",
        "product_id",
        "kept_rating",
        "kept_negative",
        "n_copies",
        "n_negative",
        "min_rating",
        "max_rating",
    )


def orphan_reviews(deduplicated_products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find reviewed products that are missing from the catalogue ('unlisted') or removed by cleaning ('dropped')."""
    reviewed_products = reviews.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"),
        F.sum("negative").alias("n_negative"),
        F.max_by(F.struct("product_name", "brand_name"), "ingest_order").alias(
            "latest"
        ),
    )
    catalogue_status = deduplicated_products.select(
        "product_id",
        is_plausible_price(F.col("price_usd")).eqNullSafe(True).alias("is_kept"),
    )
    cause = F.when(F.col("is_kept").isNull(), "unlisted").when(
        ~F.col("is_kept"), "dropped"
    )
    return (
        reviewed_products.join(catalogue_status, "product_id", "left")
        .select(
            "product_id", cause.alias("cause"), "n_reviews", "n_negative", "latest.*"
        )
        .dropna(subset=["cause"])
    )


def compare_catalogue_to_reviews(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reconcile each reviewed product's catalogue review count, rating, names and price against its reviews."""
    mismatch_aliases = {
        "product_name": "n_other_name",
        "brand_name": "n_other_brand",
        "price_usd": "n_other_price",
    }
    variants = reviews.groupBy(
        "product_id", *(F.col(name).alias(f"shown_{name}") for name in mismatch_aliases)
    ).agg(F.count("*").alias("n_reviews"), F.sum("rating").alias("rating_sum"))
    listings = products.select(
        "product_id", "review_count", "rating", *mismatch_aliases
    )
    volume = F.sum("n_reviews")
    return (
        join_lookup(variants, listings, ["product_id"], "inner")
        .groupBy("product_id")
        .agg(
            volume.alias("review_volume"),
            (F.first("review_count") - volume).alias("count_difference"),
            (F.first("rating") - F.sum("rating_sum") / volume).alias(
                "rating_difference"
            ),
            *(
                F.sum(
                    F.when(
                        F.col(f"shown_{name}") != F.col(name), F.col("n_reviews")
                    ).otherwise(0)
                ).alias(alias)
                for name, alias in mismatch_aliases.items()
            ),
        )
    )


def find_brand_name_variants(products: DataFrame) -> DataFrame:
    """Find brand names that split a brand by differing from a more common spelling only in case or spaces."""
    spellings = materialize(
        products.groupBy("brand_name")
        .agg(F.count("*").alias("n_products"))
        .withColumn("folded", F.lower(F.replace("brand_name", F.lit(" "))))
    )
    canonical_names = first_per_group(
        spellings, ["folded"], [F.desc("n_products"), "brand_name"]
    ).withColumnsRenamed({"brand_name": "usual_name", "n_products": "n_usual_products"})
    return (
        join_lookup(spellings, canonical_names, ["folded"], "inner")
        .filter(F.col("brand_name") != F.col("usual_name"))
        .select("brand_name", "n_products", "usual_name", "n_usual_products")
    )
