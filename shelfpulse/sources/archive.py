"""Archive tables with one export file per row: ``file_id``, ``kind``, ``file_name`` and ``content``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.sources.csv_exports import ExportFolder, split_fields, unquoted

REQUIRED_COLUMNS = {
    "products": schemas.PRODUCT_COLUMNS,
    "reviews": schemas.REVIEW_COLUMNS,
}

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = rf"(?!\r?(?:\n|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

FILES_PER_BUNDLE = 2_000

# On local disk, Hadoop would write a .crc checksum file per data file, doubling the cost of file creation.
_UNPACKING_OPTIONS = {
    "maxRecordsPerFile": 1,
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def unpack_files(archive: DataFrame, kind: str, folder: str) -> ExportFolder:
    """Extract the archived files of one ``kind`` into a new ``folder``, writing and committing them on the executors.

    Files are bucketed into subfolders and numbered within each in ``file_id`` order.
    """
    files = archive.filter(F.col("kind") == kind)
    n_bundles = max(
        archive.sparkSession.sparkContext.defaultParallelism,
        math.ceil(files.count() / FILES_PER_BUNDLE),
    )
    files = files.withColumn("bundle", F.pmod(F.hash("file_id"), F.lit(n_bundles)))
    sorted_files = files.repartition(n_bundles, "file_id").sortWithinPartitions(
        "bundle", "file_id"
    )
    writer = sorted_files.select("content", "bundle").write.options(
        **_UNPACKING_OPTIONS
    )
    writer.partitionBy("bundle").text(folder, compression="none")
    file_no = F.row_number().over(Window.partitionBy("bundle").orderBy("file_id")) - 1
    return ExportFolder(
        folder,
        files.select("bundle", file_no.alias("file_no"), F.col("file_id").cast("long")),
    )


def check_columns(archive: DataFrame) -> DataFrame:
    """Return each archived file's record count and its missing and extra columns, without extracting it."""
    text = F.regexp_replace("content", r"\A\x{FEFF}", "")
    header_names = F.transform(
        split_fields(F.regexp_extract("text", _RECORD_PATTERN, 0)), unquoted
    )
    required = F.coalesce(
        *(
            F.when(F.col("kind") == kind, F.lit(list(columns)))
            for kind, columns in REQUIRED_COLUMNS.items()
        )
    )
    files = (
        archive.filter(F.col("kind").isin(*REQUIRED_COLUMNS))
        .withColumn("text", text)
        .withColumn(
            "n_rows", F.regexp_count("text", F.lit(_RECORD_PATTERN)).cast("bigint")
        )
        .withColumns(
            {
                "names": F.when(F.col("n_rows") > 0, header_names).otherwise(F.array()),
                "required": required,
            }
        )
    )
    return files.select(
        "file_id",
        "kind",
        "file_name",
        F.greatest(F.col("n_rows") - 1, F.lit(0)).alias("n_records"),
        F.sort_array(F.array_except("required", "names")).alias("missing_columns"),
        F.sort_array(F.array_except("names", "required")).alias("extra_columns"),
    ).withColumn("is_complete", F.size("missing_columns") == 0)
