"""Input loading and output paths for batch jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, fields
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from shelfpulse import schemas
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.session import run_concurrently
from shelfpulse.sources.csv_exports import CsvExports, FileList, get_export_paths
from shelfpulse.sources.tables import read_review_table

# The path of a Parquet table with an ``ingest_order`` column, or a list of CSV files with header rows.
# A single ``.csv`` path, optionally compressed, is treated as a list of one file.
InputLocation = str | FileList

_CSV_SUFFIX_PATTERN = re.compile(r"\.csv(\.gz|\.bz2)?$", re.IGNORECASE)


@dataclass(frozen=True)
class OutputPaths:
    """The directory of each output. Use ``dataclasses.replace`` to override individual paths."""

    clean_products: str
    clean_reviews: str
    product_features: str
    sentiment_model: str
    rating_model: str
    topic_model: str
    scored_reviews: str
    health_report: str
    metrics: str

    @classmethod
    def of(cls, output: str | OutputPaths) -> OutputPaths:
        """Return an ``OutputPaths`` unchanged, or build one with a subdirectory per field under a base path."""
        if isinstance(output, cls):
            return output
        return cls(*(f"{output.rstrip('/')}/{field.name}" for field in fields(cls)))


def _get_location_paths(location: InputLocation) -> list[str]:
    return [location] if isinstance(location, str) else get_export_paths(location)


def _open(
    spark: SparkSession,
    location: InputLocation,
    cells: Sequence[str],
    read_table: Callable[[str], DataFrame],
) -> tuple[Collection[str], Callable[[], DataFrame]]:
    """Return an input's column names and a function that reads its records."""
    if isinstance(location, str) and not _CSV_SUFFIX_PATTERN.search(location):
        table = read_table(location)
        return table.columns, lambda: table
    exports = CsvExports(spark, [location] if isinstance(location, str) else location)
    return {"ingest_order", *exports.columns}, lambda: exports.read(cells)


def load_exports(
    spark: SparkSession,
    products: InputLocation,
    review_exports: Sequence[InputLocation],
    extra_required_paths: Sequence[str] = (),
) -> list[DataFrame]:
    """Return the raw catalogue followed by the raw reviews of each export.

    Raises ``FileNotFoundError`` listing all missing inputs before anything is read, and
    ``ValueError`` listing all missing required columns before any values are parsed.
    """
    filesystem.require_paths(
        spark,
        [
            *chain(*map(_get_location_paths, [products, *review_exports])),
            *extra_required_paths,
        ],
    )
    openers = [
        partial(_open, spark, products, schemas.PRODUCT_COLUMNS, spark.read.parquet)
    ]
    for export in review_exports:
        openers.append(
            partial(
                _open,
                spark,
                export,
                schemas.REVIEW_COLUMNS,
                partial(read_review_table, spark),
            )
        )
    (product_columns, *review_columns), readers = zip(*run_concurrently(spark, openers))
    schemas.require_columns(
        products=(product_columns, ["ingest_order", *schemas.PRODUCT_COLUMNS]),
        reviews=(
            set.intersection(*map(set, review_columns)),
            ["ingest_order", *schemas.REVIEW_COLUMNS],
        ),
    )
    return run_concurrently(spark, readers)


def load_inputs(
    spark: SparkSession,
    products: InputLocation,
    reviews: InputLocation,
    extra_required_paths: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Load the raw catalogue and a single review export, validated as in :func:`load_exports`."""
    raw_products, raw_reviews = load_exports(
        spark, products, [reviews], extra_required_paths
    )
    return raw_products, raw_reviews
