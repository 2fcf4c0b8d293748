"""Access to the input tables in a data directory and the derived tables shared by most queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.operators import catalogue, features, health, reviews
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import materialize, new_scratch_path
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources.tables import read_review_table

REVIEW_EXPORTS = ("raw_reviews", "next_reviews")


@dataclass(frozen=True)
class ShopDataset:
    """A directory with one ``<name>.parquet`` per input table."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        filesystem.require_paths(self.spark, [self.path(name)])
        return self.spark.read.parquet(self.path(name))

    def raw_reviews(self, name: str = "raw_reviews") -> DataFrame:
        """Read the raw reviews, partitioned for text processing."""
        filesystem.require_paths(self.spark, [self.path(name)])
        return read_review_table(self.spark, self.path(name))

    def newest_shard(self) -> int:
        """Return the highest shard number in the raw reviews, or 0 if there are none."""
        return self.table("raw_reviews").agg(F.max("shard")).first()[0] or 0

    def listed_products(self) -> DataFrame:
        """Return the cleaned products without imputing missing ratings."""
        return catalogue.listed_products(
            catalogue.deduplicate_products(self.table("raw_products"))
        )

    def products(self) -> DataFrame:
        """Return the cleaned products."""
        return catalogue.clean_products(self.table("raw_products"))

    def reviews(self, *passthrough_columns: str) -> DataFrame:
        """Return the cleaned reviews, retaining the raw columns in ``passthrough_columns``."""
        return reviews.clean_reviews(self.raw_reviews(), passthrough_columns)

    def old_and_new_reviews(self) -> DataFrame:
        """Clean both ``REVIEW_EXPORTS`` as one table, setting ``is_new`` on rows retained from the second."""
        combined = reviews.clean_successive_exports(
            [self.raw_reviews(name) for name in REVIEW_EXPORTS]
        )
        return combined.withColumn("is_new", F.col("export_no") > 0)

    def updated_products(self) -> DataFrame:
        """Return the cleaned products with catalogue updates applied."""
        return catalogue.updated_products(
            self.table("raw_products"), self.table("product_updates")
        )

    def complaints(self) -> DataFrame:
        """Return the cleaned negative reviews."""
        return reviews.filter_negative_reviews(self.reviews())

    def stored_reviews(self, *columns: str) -> DataFrame:
        """Materialize the given columns of the cleaned reviews for reuse within a query."""
        return materialize(self.reviews().select(*columns))

    def stored_complaints(self, *columns: str) -> DataFrame:
        """Materialize the given columns of the cleaned negative reviews for reuse within a query."""
        return materialize(self.complaints().select(*columns))

    def features(self) -> DataFrame:
        """Build the product features with label-based rates."""
        return features.product_features(*self.products_beside(features.review_stats))

    def baseline_report(self) -> DataFrame:
        """Build the baseline health report, which requires no fitted model."""
        return health.baseline_report(*self.products_beside(health.totals_by_title))

    def products_beside(
        self, summarize: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        """Compute the cleaned products and a materialized summary of the cleaned reviews concurrently."""
        return run_concurrently(
            self.spark, [self.products, lambda: materialize(summarize(self.reviews()))]
        )


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path of ``name`` under ``output``, or under a new scratch directory if ``output`` is not set."""
    return f"{output or new_scratch_path(spark, 'output')}/{name}"
