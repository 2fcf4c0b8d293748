"""Output sinks. Each writer fully overwrites its previous output; table writers return the saved rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfpulse import schemas
from shelfpulse.runtime import filesystem

# RFC 4180. Spark's defaults would escape quotes with backslashes and trim leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Cap the file size, since a multiline CSV file is not splittable and is read by a single task.
MAX_CSV_FILE_RECORDS = 1_000_000

# Written last to every output, regardless of the cluster's default.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether the table or model at ``path`` was fully written, based on its success marker."""
    return filesystem.exists(spark, f"{path}/{SUCCESS_MARKER}")


def _overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    filesystem.require_safe_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Save a table as Parquet."""
    _overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`. A header or value that does not match ``schema`` fails the job."""
    return spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **CSV_OPTIONS
    ).csv(path, schema)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Save a table as a folder of CSV files with headers. File names sort in row order."""
    _overwrite_writer(df, path).options(
        maxRecordsPerFile=MAX_CSV_FILE_RECORDS, **CSV_OPTIONS
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_json_document(single_row_df: DataFrame, path: str) -> DataFrame:
    """Save a single nested row as a folder with one JSON file."""
    _overwrite_writer(single_row_df.coalesce(1), path).json(
        path, ignoreNullFields=False
    )
    return single_row_df.sparkSession.read.json(path, single_row_df.schema)


def write_model(spark: SparkSession, pipeline: PipelineModel, path: str) -> None:
    """Save a fitted pipeline in MLlib's format."""
    filesystem.require_safe_overwrite(spark, path)
    pipeline.write().session(spark).overwrite().save(path)
    filesystem.write_new_file(spark, f"{path}/{SUCCESS_MARKER}")


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Publish a health report as CSV, highest quality score first."""
    return write_csv(
        report.select(*schemas.HEALTH_REPORT).orderBy(
            F.desc("quality_score"), "product_id"
        ),
        path,
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a published health report with its declared schema."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(
            f"There is no health report at {path}; run the product health job first"
        )
    if not is_finished(spark, path):
        raise FileNotFoundError(
            f"The health report at {path} is unfinished; run the product health job again"
        )
    return read_csv(spark, path, schemas.to_ddl(schemas.HEALTH_REPORT))
