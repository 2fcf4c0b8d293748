"""Tests for scoring an updated catalogue with a model trained on the original catalogue."""

from threading import Barrier

from shelfpulse.models.rating import BoostedTrees
from shelfpulse.queries import ratings
from shelfpulse.queries.inputs import ShopDataset
from tests.builders import write_shop_dataset


def test_catalogue_update_and_model_training_run_concurrently(
    spark, tmp_path, monkeypatch
):
    start_barrier = Barrier(2, timeout=60)

    def wrap_with_barrier(func):
        def wait_and_run(*args):
            start_barrier.wait()
            return func(*args)

        return wait_and_run

    monkeypatch.setattr(
        ratings, "train_rating", wrap_with_barrier(ratings.train_rating)
    )
    monkeypatch.setattr(
        ShopDataset, "updated_products", wrap_with_barrier(ShopDataset.updated_products)
    )
    data_dir = write_shop_dataset(
        tmp_path,
        raw_products=[{"product_id": "P1"}, {"product_id": "P2"}],
        raw_reviews=[{"product_id": "P1"}],
        product_updates=[
            {"product_id": "P2", "rating": "3"},
            {"product_id": "P3", "rating": "5"},
        ],
    )
    scored_df = ratings.score_updated_products(
        spark, data_dir, learner=BoostedTrees(n_trees=2)
    )
    assert sorted(map(tuple, scored_df.collect())) == [
        ("P1", "kept", 4, 4, 0, 4),
        ("P2", "updated", 3, 4, -1, 4),
        ("P3", "inserted", 5, 4, 1, None),
    ]
