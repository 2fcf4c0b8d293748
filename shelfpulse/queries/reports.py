"""Report page queries over the baseline report, for each saved filter in ``report_filters``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import selections
from shelfpulse.plans.report_page import build_page_layout, build_page_tables
from shelfpulse.queries.inputs import ShopDataset, output_path
from shelfpulse.sources.sinks import read_report, write_parquet, write_report


def _apply_report_filters(dataset: ShopDataset) -> DataFrame:
    return selections.match_selections(
        dataset.baseline_report(), dataset.table("report_filters")
    )


def _save_and_reload_report(dataset: ShopDataset, output: str | None) -> DataFrame:
    path = output_path(dataset.spark, output, "baseline_report")
    write_report(dataset.baseline_report(), path)
    return read_report(dataset.spark, path)


def filter_saved_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report, reload it as a report page would, and return the rows matching each filter."""
    dataset = ShopDataset(spark, data_dir)
    return selections.match_selections(
        _save_and_reload_report(dataset, output), dataset.table("report_filters")
    )


def report_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each filter's page in display order, and save its full product table, top products and chart points."""
    dataset = ShopDataset(spark, data_dir)
    output_dir = output_path(spark, output, "report_pages")
    report = _save_and_reload_report(dataset, output_dir)
    filters = dataset.table("report_filters")
    tables = build_page_tables(
        report, selections.match_selections(report, filters), filters
    )
    for name in ("products", "top_products", "gap_chart_points"):
        tables[name] = write_parquet(tables[name], f"{output_dir}/{name}")
    return build_page_layout(tables)


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands, categories and risk flags available as filter options."""
    return selections.facet_options(ShopDataset(spark, data_dir).baseline_report())


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product count and the mean rating, negative rate and quality score for each filter."""
    dataset = ShopDataset(spark, data_dir)
    return selections.summary_metrics(
        _apply_report_filters(dataset), dataset.table("report_filters")
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty products by quality score for each filter."""
    return selections.top_products(_apply_report_filters(ShopDataset(spark, data_dir)))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by risk flag for each filter."""
    return selections.risk_distribution(
        _apply_report_filters(ShopDataset(spark, data_dir))
    )


def gap_vs_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart points of rating gap versus negative rate for each filter."""
    return selections.gap_chart_points(
        _apply_report_filters(ShopDataset(spark, data_dir))
    )


def topic_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by top complaint for each filter, including rare complaints."""
    return selections.complaint_frequencies(
        _apply_report_filters(ShopDataset(spark, data_dir))
    )


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common top complaints for each filter, ranked by product count."""
    return selections.top_complaints(
        _apply_report_filters(ShopDataset(spark, data_dir))
    )
