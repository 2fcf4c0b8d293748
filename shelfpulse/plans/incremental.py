"""Incremental updates to the catalogue, clean reviews and product features.

Each class persists its state in a directory. Every step is idempotent and can be restarted after an
interruption without data loss or double counting. Only one job may write to a directory at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.operators import catalogue, features
from shelfpulse.operators.reviews import deduplicate_reviews, usable_reviews
from shelfpulse.runtime.scratch import materialize, scratch_scope
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources.sinks import write_parquet
from shelfpulse.sources.stored import BatchFolders, UpsertTable

log = logging.getLogger(__name__)

MERGE_LOG_SCHEMA = dict.fromkeys(
    ("n_records", "n_unusable", "n_added", "n_repeats", "n_stored"), "bigint"
)

# Fields a review keeps from the later duplicate it supersedes, used to filter it out and retract it from the totals.
_DISPLACED_SCHEMA = {
    name: schemas.CLEAN_REVIEWS[name]
    for name in ("ingest_order", "rating", "negative", "review_length")
}
_STORED_REVIEWS_SCHEMA = {
    **schemas.CLEAN_REVIEWS,
    "review_key": "binary",
    "displaced": f"struct<{schemas.to_ddl(_DISPLACED_SCHEMA)}>",
}


class StoredCatalogue:
    """The latest record per product. Records with invalid prices are kept because an update may correct them."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._table = UpsertTable(
            spark, state_dir, catalogue.CURRENT_RECORDS_SCHEMA, ["product_id"]
        )

    def start(self, raw_products: DataFrame) -> None:
        """Load the initial export, unless the catalogue is already initialized."""
        if self._table.last_batch() is None:
            self._table.upsert(catalogue.build_initial_records(raw_products), 0)

    def apply(self, updates: DataFrame) -> None:
        """Upsert the updates that are newer than their product's stored record."""
        last_batch = self._table.last_batch()
        if last_batch is None:
            raise ValueError(
                "Start the catalogue from a first export before applying updates"
            )
        merged = catalogue.merge_updates(self._table.read(), updates)
        self._table.upsert(merged.filter("is_changed"), last_batch + 1)

    def clean_products(self) -> DataFrame:
        """Return the cleaned catalogue with each product's ``update_id`` and ``change_kind``."""
        return catalogue.clean_current_records(self._table.read())


class StoredReviews:
    """The clean reviews from all merged shards. A shard is committed once its log row is written."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._reviews = BatchFolders(
            spark, f"{state_dir}/reviews", _STORED_REVIEWS_SCHEMA
        )
        self._log = BatchFolders(spark, f"{state_dir}/log", MERGE_LOG_SCHEMA)

    def merge_shards(self, raw_reviews: DataFrame) -> None:
        """Merge each pending ``shard`` in ascending order, cleaning them all in a single scan."""
        pending = raw_reviews.filter(~F.col("shard").isin(self._log.finished()))
        with scratch_scope(raw_reviews.sparkSession):
            usable = materialize(
                usable_reviews(pending, ["shard"]), partition_by=["shard"]
            )
            for shard, n_records in (
                pending.groupBy("shard").count().orderBy("shard").toLocalIterator()
            ):
                self._add(usable.filter(F.col("shard") == shard), n_records, shard)

    def merge(self, raw_reviews: DataFrame, shard: int) -> None:
        """Merge the given records as one shard, unless that shard ID is already merged."""
        if not self._log.is_finished(shard):
            with scratch_scope(raw_reviews.sparkSession):
                self._add(
                    materialize(usable_reviews(raw_reviews)), raw_reviews.count(), shard
                )

    def _add(self, usable: DataFrame, n_records: int, shard: int) -> None:
        """Write a shard's new reviews, then its log row.

        Earlier shards are never rewritten, and their review text is not read. A record with a lower
        ``ingest_order`` than its stored duplicate is also written, and marks that duplicate as
        superseded in its ``displaced`` column.
        """
        merged_shards = self._log.finished()
        incoming = deduplicate_reviews(usable).join(
            self._stored_copies(usable, merged_shards), "review_key", "left"
        )
        is_duplicate = F.col("displaced.ingest_order") <= F.col("ingest_order")
        self._reviews.write(incoming.filter(~is_duplicate.eqNullSafe(True)), shard)

        n_usable = usable.agg(F.count("*")).scalar()
        n_existing = (
            self._log.read(merged_shards).agg(F.zeroifnull(F.sum("n_added"))).scalar()
        )
        added = self._reviews.read([shard]).agg(
            F.count_if(F.col("displaced").isNull()).alias("n_added")
        )
        log_columns = {
            "n_records": F.lit(n_records).cast("bigint"),
            "n_unusable": n_records - n_usable,
            "n_repeats": n_usable - F.col("n_added"),
            "n_stored": n_existing + F.col("n_added"),
        }
        self._log.write(added.withColumns(log_columns), shard)
        log.info("Merged shard %d with %d records", shard, n_records)

    def _stored_copies(
        self, usable: DataFrame, merged_shards: Sequence[int]
    ) -> DataFrame:
        """Look up the current stored record for each review key in ``usable``, as a ``displaced`` struct."""
        stored = self._reviews.read(merged_shards).select(
            "review_key", *_DISPLACED_SCHEMA
        )
        if merged_shards:
            # Materialized keys have a known size, so the planner can broadcast a small set and not shuffle the history.
            incoming_keys = materialize(usable.select("review_key").distinct())
            stored = deduplicate_reviews(
                stored.join(incoming_keys, "review_key", "left_semi")
            )
        return stored.select(
            "review_key", F.struct(*_DISPLACED_SCHEMA).alias("displaced")
        )

    def merged_shards(self) -> list[int]:
        """Return the merged shard IDs in ascending order."""
        return self._log.finished()

    def log(self) -> DataFrame:
        """Return one row per merged shard with its input counts, added count and the resulting table size."""
        return self._log.read(self._log.finished()).select(
            F.col("batch").cast("int").alias("shard"), *MERGE_LOG_SCHEMA
        )

    def clean_reviews(self) -> DataFrame:
        """Return the deduplicated reviews, equivalent to cleaning all merged shards in one batch."""
        stored = self._reviews.read(self._log.finished())
        superseded = materialize(stored.select("displaced.ingest_order").dropna())
        return stored.join(superseded, "ingest_order", "left_anti").select(
            *schemas.CLEAN_REVIEWS
        )

    def added_totals(self, shard: int) -> DataFrame:
        """Return a merged shard's deltas to each product's review totals."""
        stored = self._reviews.read([shard])
        superseded = stored.dropna(subset=["displaced"]).select(
            "product_id", "displaced.*"
        )
        retractions = features.aggregate_review_totals(
            superseded, "product_id"
        ).withColumns({name: -F.col(name) for name in features.REVIEW_TOTALS_SCHEMA})
        return features.aggregate_review_totals(stored, "product_id").unionByName(
            retractions
        )


class StoredFeatures:
    """Product features and the state needed to refresh them: the catalogue, reviews and per-product totals.

    Totals are also kept for products missing from the catalogue, so their reviews count once they are added.
    Reviews are merged and tracked by their ``shard`` column, so a late-arriving shard is never treated
    as already merged. Records without that column use the ``shard`` argument.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._spark = spark
        self._features_path = f"{state_dir}/product_features"
        self._catalogue = StoredCatalogue(spark, f"{state_dir}/catalogue")
        self._reviews = StoredReviews(spark, f"{state_dir}/clean_reviews")
        self._totals = BatchFolders(
            spark,
            f"{state_dir}/totals",
            {"product_id": "string", **features.REVIEW_TOTALS_SCHEMA},
        )

    def start(
        self, raw_products: DataFrame, raw_reviews: DataFrame, shard: int | None = None
    ) -> DataFrame:
        """Load the initial catalogue export and reviews, and return their features."""
        run_concurrently(
            self._spark,
            [
                lambda: self._catalogue.start(raw_products),
                lambda: self._add_reviews(raw_reviews, shard),
            ],
        )
        return self._publish()

    def refresh(
        self, updates: DataFrame, raw_reviews: DataFrame, shard: int | None = None
    ) -> DataFrame:
        """Apply catalogue updates, merge new shards and return the same features as a full rebuild."""
        run_concurrently(
            self._spark,
            [
                lambda: self._catalogue.apply(updates),
                lambda: self._add_reviews(raw_reviews, shard),
            ],
        )
        return self._publish()

    def _add_reviews(self, raw_reviews: DataFrame, shard: int | None) -> None:
        if shard is None:
            self._reviews.merge_shards(raw_reviews)
        else:
            self._reviews.merge(raw_reviews, shard)
        pending = set(self._reviews.merged_shards()) - set(self._totals.finished())
        run_concurrently(
            self._spark,
            [
                partial(
                    self._totals.write, self._reviews.added_totals(shard_id), shard_id
                )
                for shard_id in pending
            ],
        )

    def _publish(self) -> DataFrame:
        """Overwrite all features, since the median and brand and category aggregates also affect unchanged products."""
        totals = features.roll_up_totals(
            self._totals.read(self._totals.finished()), "product_id"
        )
        products = self._catalogue.clean_products().select(*schemas.CLEAN_PRODUCTS)
        current_features = features.product_features(
            products, features.stats_from_totals(totals)
        )
        return write_parquet(current_features, self._features_path)
