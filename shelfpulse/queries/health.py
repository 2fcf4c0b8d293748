"""Product health queries: the full pipeline, the baseline report, and brand and category summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import backtest, health, summaries
from shelfpulse.plans.health_run import HealthRun, RunSettings, run_product_health
from shelfpulse.plans.metrics import flatten_metrics
from shelfpulse.plans.rescoring import rescore_products
from shelfpulse.queries.inputs import REVIEW_EXPORTS, ShopDataset, output_path
from shelfpulse.sources.sinks import write_parquet, write_report

RUN_FOLDER = "health_run"


def _run_health_job(
    dataset: ShopDataset, output: str | None, settings: RunSettings
) -> HealthRun:
    products_path, reviews_path, stop_words_path = map(
        dataset.path, ("raw_products", "raw_reviews", "stop_words")
    )
    output_dir = output_path(dataset.spark, output, RUN_FOLDER)
    return run_product_health(
        dataset.spark,
        products_path,
        reviews_path,
        output_dir,
        stop_words_path,
        settings,
    )


def product_health_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline, from raw tables through all three models, and return the published report."""
    return _run_health_job(ShopDataset(spark, data_dir), output, settings).report


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline and return its published metrics: row counts, holdout scores and topic names."""
    return flatten_metrics(
        _run_health_job(ShopDataset(spark, data_dir), output, settings).metrics
    )


def rescore_health_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the full pipeline, then rescore with its saved models after adding catalogue updates and new reviews."""
    dataset = ShopDataset(spark, data_dir)
    output_dir = output_path(spark, output, "rescoring")
    initial_run = _run_health_job(dataset, output_dir, settings)
    report = rescore_products(
        spark,
        models=output_path(spark, output_dir, RUN_FOLDER),
        products=dataset.path("raw_products"),
        review_exports=[dataset.path(name) for name in REVIEW_EXPORTS],
        output=output_path(spark, output_dir, "rescored"),
        updates=dataset.path("product_updates"),
        time_formats=settings.time_formats,
    )
    return health.join_previous_report(report, initial_run.report)


def risk_flag_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each product's monthly point-in-time baseline flag and return the next month's negative rate per flag."""
    dataset = ShopDataset(spark, data_dir)
    history = backtest.flag_history(dataset.products(), dataset.reviews())
    return backtest.flag_outcomes(
        write_parquet(history, output_path(spark, output, "flag_history"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's quality score, four scaled score components and overall rank."""
    return health.rank_products(ShopDataset(spark, data_dir).features())


def baseline_health_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a health report without models: category means as expected ratings, review titles as complaints."""
    return write_report(
        ShopDataset(spark, data_dir).baseline_report(),
        output_path(spark, output, "baseline_report"),
    )


def category_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty high-risk products with the most negative reviews in each category."""
    return summaries.category_watchlist(ShopDataset(spark, data_dir).baseline_report())


def uncertain_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged products with so few reviews that sampling error could explain the flag."""
    return summaries.uncertain_flags(
        health.with_risk_flag(
            health.with_category_gap(ShopDataset(spark, data_dir).features())
        )
    )


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare brands by product range, review volume, negative rate and product health."""
    return summaries.brand_scorecard(ShopDataset(spark, data_dir).features())


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings, median price and negative feedback at every level of the category hierarchy."""
    return summaries.category_rollup(ShopDataset(spark, data_dir).features())
