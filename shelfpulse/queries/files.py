"""Queries over the export files stored in the ``csv_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.plans import preparation
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import new_scratch_path
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources import archive
from shelfpulse.sources.csv_exports import CsvExports, ExportFolder


def _unpack_exports(dataset: ShopDataset, kind: str) -> ExportFolder:
    folder = archive.unpack_files(
        dataset.table("csv_files"), kind, new_scratch_path(dataset.spark, kind)
    )
    filesystem.delete_on_exit(dataset.spark, folder.path)
    return folder


def _load_exports(dataset: ShopDataset, kind: str) -> DataFrame:
    exports = CsvExports(dataset.spark, _unpack_exports(dataset, kind))
    required_columns = archive.REQUIRED_COLUMNS[kind]
    schemas.require_columns(**{kind: (exports.columns, required_columns)})
    return exports.read(required_columns).drop("ingest_order")


def check_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's record count and missing or extra columns, to validate inputs before a run."""
    return archive.check_columns(ShopDataset(spark, data_dir).table("csv_files"))


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all catalogue files as string columns, numbering the records within each file."""
    return _load_exports(ShopDataset(spark, data_dir), "products")


def load_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all review files as string columns, aligned by each file's header."""
    return _load_exports(ShopDataset(spark, data_dir), "reviews")


def prepare_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preparation job on the export files and return the saved product features."""
    dataset = ShopDataset(spark, data_dir)
    product_files, review_files = run_concurrently(
        spark,
        [
            lambda: _unpack_exports(dataset, "products"),
            lambda: _unpack_exports(dataset, "reviews"),
        ],
    )
    return preparation.prepare_data(
        spark, product_files, review_files, output_path(spark, output, "prepared")
    ).features
