"""Tests that incremental state matches a full rebuild after repeated, out-of-order or interrupted loads."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shelfpulse.plans.incremental import StoredCatalogue, StoredReviews
from shelfpulse.queries.inputs import ShopDataset
from shelfpulse.queries.updates import refresh_product_features
from shelfpulse.sources.stored import BatchFolders
from tests.builders import write_shop_dataset
from tests.comparison import assert_same_rows, run_reference_query


@contextmanager
def stop_before_write(number, column):
    """Inject a failure before writing batch ``number`` of the table with ``column``, and assert the block raises it."""
    original_write = BatchFolders.write

    def write_or_raise(folders, df, batch_id):
        if batch_id == number and column in df.columns:
            raise InterruptedError
        original_write(folders, df, batch_id)

    with patch.object(BatchFolders, "write", write_or_raise), pytest.raises(
        InterruptedError
    ):
        yield


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


@pytest.fixture(scope="module")
def shop(spark, awkward_dir):
    return ShopDataset(spark, awkward_dir)


def test_merge_resumes_from_first_incomplete_shard(spark, shop, tmp_path):
    with stop_before_write(2, "n_stored"):
        StoredReviews(spark, str(tmp_path)).merge_shards(shop.raw_reviews())
    review_store = StoredReviews(spark, str(tmp_path))
    (log_entry,) = review_store.log().collect()
    assert (
        log_entry.shard == -1
        and review_store.clean_reviews().count() == log_entry.n_stored
    )
    first_shard_files = list_parquet_files(tmp_path / "reviews" / "batch=-1")

    review_store.merge_shards(shop.raw_reviews())
    assert first_shard_files == list_parquet_files(tmp_path / "reviews" / "batch=-1")
    assert_same_rows(
        review_store.log(), run_reference_query("merge_review_shards", shop.data_dir)
    )
    assert_same_rows(
        review_store.clean_reviews(),
        run_reference_query("clean_reviews", shop.data_dir),
    )

    files_before_rerun = list_parquet_files(tmp_path)
    review_store.merge_shards(shop.raw_reviews())
    assert list_parquet_files(tmp_path) == files_before_rerun


def test_upserts_are_idempotent_and_order_independent(spark, shop, tmp_path):
    catalogue = StoredCatalogue(spark, str(tmp_path))
    updates = shop.table("product_updates")
    with pytest.raises(ValueError, match="Start the catalogue"):
        catalogue.apply(updates)
    catalogue.start(shop.table("raw_products"))
    catalogue.apply(updates.filter("update_id >= 200"))
    catalogue.start(shop.table("raw_products"))
    catalogue.apply(updates.filter("update_id < 300"))
    catalogue.apply(updates)
    assert spark.read.parquet(f"{tmp_path}/changes/batch=3").count() == 0
    assert_same_rows(
        catalogue.clean_products(),
        run_reference_query("upsert_catalogue", shop.data_dir),
    )


def test_late_arriving_shard_is_not_skipped(spark, tmp_path):
    def refresh_review_volume(*shards):
        reviews = [
            {
                "ingest_order": shard,
                "shard": shard,
                "review_text": f"review number {shard}",
            }
            for shard in shards
        ]
        (directory := tmp_path / str(len(shards))).mkdir()
        data_dir = write_shop_dataset(directory, raw_products=[{}], raw_reviews=reviews)
        return (
            refresh_product_features(spark, data_dir, str(tmp_path))
            .first()
            .review_volume
        )

    assert [refresh_review_volume(1, 3), refresh_review_volume(1, 2, 3, 4)] == [2, 4]
