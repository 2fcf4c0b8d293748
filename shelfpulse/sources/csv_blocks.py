"""Parallel record boundary detection for CSV files of any size.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell
whether it is inside quotes. This module reads files as text lines, which are splittable. Each block
tracks its quote state for both possible start states, a small per-block table resolves the actual
start state, and only the lines of multiline records are shuffled.

A quote state is 0 outside quotes and 1 inside. The ``step`` column is a state transition: the state
after a line or block, as an array indexed by the state before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse.operators.joins import join_lookup
from shelfpulse.runtime.scratch import materialize
from shelfpulse.runtime.shipping import ship_library

# A record this large indicates an unclosed quote, which would otherwise merge the rest of the file into one row.
RUNAWAY_RECORD_BYTES = 256 * 1024 * 1024

QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'\A(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_PATTERN}\z'
)
_QUOTE_STATES = (0, 1)
_LINE_STATES_SCHEMA = (
    "value string, file_path string, block long, line_no long, "
    "before array<long>, after array<long>, n_begun array<long>"
)


def _scan_quote_states(transitions: np.ndarray, start_states: np.ndarray) -> np.ndarray:
    """Return the quote state after each transition, with one column per start state.

    A transition preserves the state, flips it, or resets it to a constant. The result is therefore the
    value of the last reset (or the start state if there is none) with all subsequent flips applied.
    """
    from_outside, from_inside = transitions.T
    flips = np.cumsum(from_outside > from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(transitions)), -1)
    )[:, None]
    return (
        np.where(last_reset < 0, start_states, (from_outside + flips)[last_reset])
        + flips[:, None]
    ) % 2


def _track_quote_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's quote states and inclusive running count of record starts, for both block start states."""
    block_key = state = n_started = None
    for batch in batches:
        paths, blocks = batch["file_path"], batch["block"]
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])
        )
        for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            lines = batch.slice(start, end - start)
            if block_key != (
                block_key := (paths[start].as_py(), blocks[start].as_py())
            ):
                state, n_started = np.array(_QUOTE_STATES), 0
            after = _scan_quote_states(
                lines["step"].flatten().to_numpy().reshape(-1, 2), state
            )
            before = np.vstack([state, after[:-1]])
            running_counts = n_started + np.cumsum(
                (before == 0) & lines["is_filled"].to_numpy(False)[:, None], axis=0
            )
            state, n_started = after[-1], running_counts[-1]
            lines = lines.drop_columns(["step", "is_filled"])
            for name, pairs in {
                "before": before,
                "after": after,
                "n_begun": running_counts,
            }.items():
                offsets = np.arange(0, pairs.size + 1, 2)
                lines = lines.append_column(
                    name, pa.ListArray.from_arrays(offsets, pairs.ravel())
                )
            yield lines


def _with_quote_states(lines: DataFrame) -> DataFrame:
    line = F.col("value")
    transition = F.array(
        line.rlike(_ENDS_INSIDE_QUOTES_PATTERN),
        F.concat(F.lit('"'), line).rlike(_ENDS_INSIDE_QUOTES_PATTERN),
    )
    annotated_lines = lines.select(
        "value",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_no"),
        F.when(line.contains('"'), transition.cast("array<int>"))
        .otherwise(F.lit(list(_QUOTE_STATES)))
        .alias("step"),
        (~line.isin("", "\r")).alias("is_filled"),
    )
    ship_library(lines.sparkSession)
    return annotated_lines.mapInArrow(_track_quote_states, _LINE_STATES_SCHEMA)


def _resolve_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's actual ``start`` state (see :func:`_scan_quote_states`) and record offset in its file."""

    def get_last_value(name: str) -> Column:
        return F.array(
            *(
                F.max_by(F.col(name)[start_state], "line_no")
                for start_state in _QUOTE_STATES
            )
        )

    blocks = lines.groupBy("file_path", "block")
    blocks = blocks.agg(
        get_last_value("after").alias("step"),
        get_last_value("n_begun").alias("n_records"),
    )
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = F.col("step")[0]
    from_inside = F.col("step")[1]
    flips = F.col("flips")
    last_reset_value = F.last(
        F.when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    )
    return (
        blocks.withColumn(
            "flips", F.count_if(from_outside > from_inside).over(preceding_blocks)
        )
        .withColumn(
            "start", (F.zeroifnull(last_reset_value.over(preceding_blocks)) + flips) % 2
        )
        .withColumn(
            "offset",
            F.zeroifnull(
                F.sum(F.col("n_records")[F.col("start")]).over(preceding_blocks)
            ),
        )
        .select("file_path", "block", "start", "offset")
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble an LF-delimited text scan into records: ``file_path``, ``position`` (0 for the header) and ``value``.

    The value is unparsed and excludes the line terminator. Carriage returns inside quotes are preserved.
    """
    line_states = materialize(_with_quote_states(lines))
    before, after, n_started = (
        F.col(name)[F.col("start")] for name in ("before", "after", "n_begun")
    )
    indexed_lines = join_lookup(
        line_states,
        _resolve_block_start_states(line_states),
        ["file_path", "block"],
        "inner",
    )
    indexed_lines = indexed_lines.withColumn(
        "position", F.col("offset") + n_started - 1
    )

    multiline_groups = indexed_lines.filter(before + after > 0).groupBy(
        "file_path", "position"
    )
    record_sizes = multiline_groups.agg(
        F.sum(F.octet_length("value") + 1).alias("n_bytes")
    )
    if oversized := record_sizes.filter(
        F.col("n_bytes") > RUNAWAY_RECORD_BYTES
    ).first():
        raise ValueError(
            f"A quote in record {oversized.position} of {oversized.file_path} is not closed"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))[
        "value"
    ]
    multiline_df = multiline_groups.agg(F.array_join(sorted_lines, "\n").alias("value"))
    single_line_df = indexed_lines.filter(
        (before + after == 0) & ~F.col("value").isin("", "\r")
    )
    value = F.col("value")
    stripped_value = F.when(
        value.endswith("\r"), F.left(value, F.length(value) - 1)
    ).otherwise(value)
    return (
        single_line_df.select(*multiline_df.columns)
        .union(multiline_df)
        .withColumn("value", stripped_value)
    )
