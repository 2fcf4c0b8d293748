"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfpulse.functions.cells import ISO, TIME_FORMATS, TimeFormats
from shelfpulse.functions.scores import RISK_FLAGS
from shelfpulse.models.rating import BoostedTrees, RandomForest
from shelfpulse.models.topics import TopicSettings
from shelfpulse.plans.health_run import RunSettings, run_product_health
from shelfpulse.plans.locations import InputLocation, OutputPaths
from shelfpulse.plans.metrics import flatten_metrics
from shelfpulse.plans.preparation import prepare_data
from shelfpulse.plans.report_page import build_report_page
from shelfpulse.plans.rescoring import rescore_products
from shelfpulse.queries.index import all_queries
from shelfpulse.runtime.session import build_session
from shelfpulse.sources.sinks import write_parquet
from shelfpulse.streaming import jobs

LEARNERS = {learner.model_type: learner for learner in (BoostedTrees(), RandomForest())}
NAMED_TIME_FORMATS = {time_format.name: time_format for time_format in TIME_FORMATS}
STANDALONE_STREAMING_JOBS = {
    "clean": jobs.CleanReviewsJob,
    "stats": jobs.ProductStatsJob,
    "alerts": jobs.NegativeAlertsJob,
}
RUN_DEPENDENT_STREAMING_JOBS = ("brands", "scores", "topics")


def _get_input_location(paths: Sequence[str]) -> InputLocation:
    return paths[0] if len(paths) == 1 else paths


def _get_time_formats(args: argparse.Namespace) -> TimeFormats:
    return [NAMED_TIME_FORMATS[name] for name in args.time_formats]


def _show_or_save(tables: dict[str, DataFrame], output_dir: str | None) -> None:
    for name, df in tables.items():
        if output_dir is None:
            print(name)
            df.show(truncate=40)
        else:
            write_parquet(df, f"{output_dir}/{name}")


def _cmd_prepare(args: argparse.Namespace) -> None:
    products = _get_input_location(args.products)
    reviews = _get_input_location(args.reviews)
    data = prepare_data(
        build_session(), products, reviews, args.output, _get_time_formats(args)
    )
    print(
        f"Prepared {data.products.count()} products and {data.reviews.count()} reviews in {args.output}"
    )


def _cmd_run(args: argparse.Namespace) -> None:
    learner = LEARNERS[args.learner]
    settings = RunSettings(
        rating_model=replace(learner, n_trees=args.trees or learner.n_trees),
        topic_model=TopicSettings(n_topics=args.topics),
        time_formats=_get_time_formats(args),
    )
    products = _get_input_location(args.products)
    reviews = _get_input_location(args.reviews)
    run = run_product_health(
        build_session(), products, reviews, args.output, args.stop_words, settings
    )
    flatten_metrics(run.metrics).show(vertical=True, truncate=False)


def _cmd_rescore(args: argparse.Namespace) -> None:
    products = _get_input_location(args.products)
    exports = [
        _get_input_location(paths) for paths in (args.reviews, *args.next_reviews)
    ]
    spark = build_session()
    report = rescore_products(
        spark,
        args.run,
        products,
        exports,
        args.output,
        args.updates,
        _get_time_formats(args),
    )
    print(f"Rescored {report.count()} products in {args.output}")


def _cmd_report(args: argparse.Namespace) -> None:
    _show_or_save(
        build_report_page(
            build_session(), args.report, args.brand, args.category, args.risk
        ),
        args.output,
    )


def _cmd_stream(args: argparse.Namespace) -> None:
    if args.job in RUN_DEPENDENT_STREAMING_JOBS and args.run is None:
        raise ValueError(
            f"The '{args.job}' stream needs --run, the output folder of a product health run"
        )
    spark = build_session()
    job_args = (spark, args.inbox, args.output)
    if args.job == "brands":
        job = jobs.BrandDailyFeedbackJob(
            *job_args, spark.read.parquet(OutputPaths.of(args.run).product_features)
        )
    elif args.job == "scores":
        job = jobs.ScoreReviewsJob(*job_args, OutputPaths.of(args.run).sentiment_model)
    elif args.job == "topics":
        job = jobs.ComplaintTopicsJob(*job_args, OutputPaths.of(args.run).topic_model)
    else:
        job = STANDALONE_STREAMING_JOBS[args.job](*job_args)
    job.start(args.every, args.max_batch_bytes).awaitTermination()


def _cmd_query(args: argparse.Namespace) -> None:
    query = all_queries()[args.name]
    output_kwargs = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    _show_or_save(
        {"result": query(build_session(), args.tables, **output_kwargs)}, args.output
    )


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse", description="Product health analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    inputs = argparse.ArgumentParser(add_help=False)
    inputs.add_argument(
        "--products",
        nargs="+",
        required=True,
        help="catalogue CSV files in order, or a Parquet table",
    )
    inputs.add_argument(
        "--reviews",
        nargs="+",
        required=True,
        help="review CSV files in order, or a Parquet table",
    )
    inputs.add_argument(
        "--output",
        required=True,
        help="folder for the outputs; earlier ones are replaced",
    )
    inputs.add_argument(
        "--time-formats",
        nargs="+",
        choices=NAMED_TIME_FORMATS,
        default=[ISO.name],
        help="tried in this order",
    )

    prepare = commands.add_parser(
        "prepare",
        parents=[inputs],
        help="clean both inputs and build the product features",
    )
    prepare.set_defaults(action=_cmd_prepare)

    run = commands.add_parser(
        "run",
        parents=[inputs],
        help="fit the three models and publish the health report",
    )
    run.add_argument(
        "--stop-words",
        help="Parquet table with a 'word' column (default: Spark's English list)",
    )
    run.add_argument(
        "--learner",
        choices=LEARNERS,
        default=BoostedTrees.model_type,
        help="the rating model",
    )
    run.add_argument("--trees", type=int, help="number of trees of the rating model")
    run.add_argument(
        "--topics",
        type=int,
        default=TopicSettings.n_topics,
        help="number of complaint topics",
    )
    run.set_defaults(action=_cmd_run)

    rescore = commands.add_parser(
        "rescore", parents=[inputs], help="publish the report again from saved models"
    )
    rescore.add_argument(
        "--run",
        required=True,
        help="output folder of the product health run whose models to use",
    )
    rescore.add_argument("--updates", help="Parquet table of later catalogue records")
    rescore.add_argument(
        "--next-reviews",
        nargs="+",
        action="append",
        default=[],
        help="a later export; repeatable",
    )
    rescore.set_defaults(action=_cmd_rescore)

    report = commands.add_parser(
        "report", help="figures and chart data for a selection from a published report"
    )
    report.add_argument("report", help="folder of the published report")
    report.add_argument(
        "--brand", action="append", default=[], help="keep this brand; may be repeated"
    )
    report.add_argument(
        "--category",
        action="append",
        default=[],
        help="keep this primary category; may be repeated",
    )
    report.add_argument(
        "--risk",
        action="append",
        default=[],
        choices=RISK_FLAGS,
        help="keep this flag; likewise",
    )
    report.add_argument(
        "--output",
        help="save the tables here as Parquet instead of showing their first rows",
    )
    report.set_defaults(action=_cmd_report)

    stream = commands.add_parser(
        "stream", help="keep a table current with arriving review files"
    )
    stream.add_argument(
        "job", choices=[*STANDALONE_STREAMING_JOBS, *RUN_DEPENDENT_STREAMING_JOBS]
    )
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of review records arrive",
    )
    stream.add_argument(
        "--output", required=True, help="folder for the job's table and checkpoint"
    )
    stream.add_argument(
        "--run",
        help="output folder of the product health run whose catalogue or model to use",
    )
    stream.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    stream.add_argument(
        "--max-batch-bytes",
        type=int,
        help="work off a backlog in batches of this size, oldest first",
    )
    stream.set_defaults(action=_cmd_stream)

    query = commands.add_parser("query", help="run one ready-made query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument(
        "--output",
        help="save the result, and whatever the query writes, in this folder",
    )
    query.set_defaults(action=_cmd_query)

    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        action=_cmd_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid input, print a one-line error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    try:
        args.action(args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        print(f"shelfpulse: {error}", file=sys.stderr)
        return 1
    return 0
