"""Partition each bucket's pairwise comparisons into bounded-size tiles to spread skewed buckets across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign ``members`` to tiles so that every query node shares a tile with every member of its bucket.

    Input rows have ``bucket``, ``node``, ``is_seeker`` (true for query nodes), ``n_rows`` and ``n_columns``. Each bucket
    is a grid of ``n_rows`` query blocks by ``n_columns`` candidate blocks; all members, including queries, are candidates.
    Returns one row per ``tile`` and ``node``, flagged as a query (``seeks``) and/or a candidate (``is_sought``).
    """
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), size_col) for size_col in ("n_rows", "n_columns")
    )
    rows, columns = (
        F.sequence(F.lit(0), F.col(size_col) - 1)
        for size_col in ("n_rows", "n_columns")
    )

    def build_assignment(row: Column, column: Column) -> Column:
        return F.struct(
            F.struct("bucket", row.alias("row"), column.alias("column")).alias("tile"),
            "node",
            (F.col("is_seeker") & (row == node_row)).alias("seeks"),
            (column == node_column).alias("is_sought"),
        )

    column_tiles = F.transform(rows, lambda row: build_assignment(row, node_column))
    row_tiles = F.transform(
        F.array_remove(columns, node_column),
        lambda column: build_assignment(node_row, column),
    )
    return members.select(
        F.inline(
            F.when(F.col("is_seeker"), F.concat(column_tiles, row_tiles)).otherwise(
                column_tiles
            )
        )
    )
