"""Build the tables behind a report page, in display order, from the published report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfpulse.operators import selections
from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime.scratch import materialize
from shelfpulse.sources.sinks import read_report


def build_page_tables(
    report: DataFrame, selected: DataFrame, filter_ids: DataFrame
) -> dict[str, DataFrame]:
    """Return the page tables by name. Facet options use the full report; all other tables use the selected rows."""
    selected = materialize(selected)
    return {
        "choices": selections.facet_options(report).orderBy("facet", "place"),
        "headline_figures": selections.summary_metrics(selected, filter_ids),
        "top_products": selections.top_products(selected).orderBy("filter_id", "place"),
        "risk_distribution": selections.risk_distribution(selected).orderBy(
            "filter_id", "risk_flag"
        ),
        "gap_chart_points": selections.gap_chart_points(selected),
        "top_complaints": selections.top_complaints(selected).orderBy(
            "filter_id", "place"
        ),
        "products": selections.ranked_products(selected).orderBy("filter_id", "place"),
    }


def build_report_page(
    spark: SparkSession,
    report_path: str,
    brands: Sequence[str] = (),
    categories: Sequence[str] = (),
    risk_flags: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the output of :func:`build_page_tables` for a single ad hoc filter."""
    report = read_report(spark, report_path)
    selected = selections.select_products(report, brands, categories, risk_flags)
    tables = build_page_tables(report, selected, spark.range(1).toDF("filter_id"))
    tables["products"] = tables["products"].drop("place")
    return {name: table.drop("filter_id") for name, table in tables.items()}


def build_page_layout(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the page sections into ``label`` and ``figure`` rows per ``filter_id``, ``page_section`` and ``place``."""

    def build_section(
        df: DataFrame, name: Column | str, label_column: str, value: Column
    ) -> DataFrame:
        projected = df.select(
            "filter_id",
            F.lit(name),
            F.col("place").cast("bigint"),
            label_column,
            value.cast("double"),
        )
        return projected.toDF("filter_id", "page_section", "place", "label", "figure")

    summary = tables["headline_figures"]
    facets = summary.select(
        "filter_id", F.explode(F.lit(list(selections.FACETS.values()))).alias("facet")
    )
    metric_names = summary.drop("filter_id").columns
    metrics = summary.unpivot("filter_id", metric_names, "name", "value")
    flag_position = F.row_number().over(
        Window.partitionBy("filter_id").orderBy("risk_flag")
    )
    metric_position = F.array_position(F.lit(metric_names), F.col("name"))
    sections = (
        build_section(
            join_lookup(tables["choices"], facets, ["facet"], "inner"),
            F.col("facet"),
            "facet_value",
            F.lit(None),
        ),
        build_section(
            metrics.withColumn("place", metric_position), "kpis", "name", F.col("value")
        ),
        build_section(
            tables["risk_distribution"].withColumn("place", flag_position),
            "risks",
            "risk_flag",
            F.col("n_products"),
        ),
        build_section(
            tables["top_complaints"], "complaints", "topic", F.col("n_products")
        ),
        build_section(
            tables["products"], "products", "product_id", F.col("quality_score")
        ),
    )
    return reduce(DataFrame.unionByName, sections)
