"""Read CSV exports whose headers differ between files, preserving record order.

Spark's reader applies one file's header to all files by position. This module maps columns using
each file's own header, which the executors parse like any other record. Quoting follows RFC 4180;
LF and CRLF both terminate a record, and empty lines and a byte order mark are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse.functions.cells import as_text
from shelfpulse.operators.joins import join_lookup
from shelfpulse.operators.ranking import with_running_total
from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import materialize
from shelfpulse.sources.csv_blocks import QUOTED_TEXT_PATTERN, assemble_records


@dataclass(frozen=True)
class ExportFolder:
    """A folder with one ``file_id=<number>`` subfolder per export file, for when there are too many files to list.

    If ``file_ids`` is set, the files are instead Spark-numbered part files in ``bundle=<number>`` subfolders, and
    ``file_ids`` maps each ``bundle`` and ``file_no`` to its ``file_id``.
    """

    path: str
    file_ids: DataFrame | None = None


# Files in read order, or keyed by ids that define that order.
FileList = Sequence[str] | Mapping[int, str] | ExportFolder


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields, keeping their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f'((?:"{QUOTED_TEXT_PATTERN}")?+[^,]*+),')
    )


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a field that is fully enclosed in quotes. Other fields are returned unchanged."""
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _decode_uri(uri_column: str) -> Column:
    return F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B")))


def get_export_paths(files: FileList) -> list[str]:
    """Return the paths that must exist to read ``files``."""
    if isinstance(files, ExportFolder):
        return [files.path]
    return list(files.values() if isinstance(files, Mapping) else files)


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    hidden_paths = [
        path for path in paths if path.rsplit("/", 1)[-1].startswith(("_", "."))
    ]
    if hidden_paths:
        raise ValueError(
            f"Spark skips files whose names start with '_' or '.': {', '.join(hidden_paths)}"
        )
    try:
        with filesystem.limit_listing_parallelism(spark):
            return spark.read.text(
                sorted(set(map(_escape_glob, paths))),
                lineSep="\n",
                recursiveFileLookup=True,
            )
    except AnalysisException:
        filesystem.require_paths(spark, paths)
        raise


def _with_file_ids(df: DataFrame, files: FileList) -> DataFrame:
    if isinstance(files, ExportFolder) and files.file_ids is not None:
        join_keys = {
            name: F.regexp_extract(
                "file_path", r"/bundle=(\d+)/[^/]+\.c(\d+)\.txt$", group
            ).try_cast("int")
            for group, name in enumerate(("bundle", "file_no"), 1)
        }
        df = df.withColumns(join_keys).join(files.file_ids, list(join_keys), "left")
    elif isinstance(files, ExportFolder):
        id_from_path = F.regexp_extract("file_path", r"/file_id=(-?\d+)/[^/]+$", 1)
        df = df.withColumn("file_id", id_from_path.try_cast("long"))
    else:
        spark = df.sparkSession
        paths = get_export_paths(files)
        ids = list(files) if isinstance(files, Mapping) else range(len(paths))
        lookup = pa.table(
            {
                "file_id": pa.array(ids, pa.int64()),
                "listed_path": filesystem.qualify_paths(spark, paths),
            }
        )
        df = df.join(
            spark.createDataFrame(lookup),
            _decode_uri("file_path") == F.col("listed_path"),
            "left",
        )
    unknown_file_error = F.raise_error(
        F.concat(F.lit("Read a file that has no place in the order: "), "file_path")
    )
    return df.withColumn("file_id", F.coalesce("file_id", unknown_file_error))


class CsvExports:
    """Single-scan reader for export files of any size. Raises ``FileNotFoundError`` listing any missing files."""

    def __init__(self, spark: SparkSession, files: FileList) -> None:
        self._records = assemble_records(_read_lines(spark, get_export_paths(files)))
        position = F.col("position")
        file_stats = self._records.groupBy("file_path").agg(
            F.collect_list(F.when(position == 0, F.col("value")))[0].alias("header"),
            F.max(position).alias("n_records"),
        )
        names = F.transform(split_fields(F.col("header")), unquoted).alias("names")
        self._files = materialize(
            _with_file_ids(file_stats, files).select(
                "file_path", "file_id", "n_records", names
            )
        )

    @cached_property
    def columns(self) -> set[str]:
        """The union of column names across all file headers."""
        return {
            name
            for (name,) in self._files.select(F.explode("names")).distinct().collect()
        }

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Return each record's ``file_id``, 1-based ``record_no`` and ``ingest_order``, and ``columns`` as strings.

        A field is null if it holds a missing-value marker or its file has no column with that exact name.
        """
        indices = F.transform(
            F.lit(list(columns)),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )
        layouts = self._files.withColumn("indices", indices).drop("names")
        layouts = with_running_total(layouts, ["file_id"], "n_records", "last_order")
        records = join_lookup(
            self._records.filter("position > 0"), layouts, ["file_path"], "inner"
        )
        # Use a generator (explode) so the optimizer cannot inline the split into every downstream filter on a field.
        parsed = records.withColumn(
            "cells", F.explode(F.array(split_fields(F.col("value"))))
        )
        fields = (
            as_text(unquoted(F.get("cells", F.col("indices")[i])))
            for i in range(len(columns))
        )
        return parsed.select(
            "file_id",
            F.col("position").alias("record_no"),
            (F.col("last_order") - F.col("n_records") + F.col("position")).alias(
                "ingest_order"
            ),
            *(field.alias(name) for field, name in zip(fields, columns)),
        )
