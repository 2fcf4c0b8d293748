"""Partitioning and checkpointing of the input to iterative model training.

Training runs hundreds of short stages, each with task scheduling and lineage serialization
overhead. To reduce it, the input uses no more partitions than its size warrants and is
checkpointed, which also lets it survive executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from shelfpulse.runtime.scratch import checkpoint_frame


class InsufficientDataError(ValueError):
    """Raised when the input is valid but has too little data to fit a model."""


def repartition_training_input(
    examples: DataFrame, n_rows: int, min_rows_per_partition: int
) -> DataFrame:
    """Checkpoint the input, repartitioning it if small. Large inputs keep their scan partitions to avoid a shuffle."""
    n_partitions = math.ceil(n_rows / min_rows_per_partition)
    is_small = n_partitions < examples.sparkSession.sparkContext.defaultParallelism
    return checkpoint_frame(
        examples.repartition(n_partitions) if is_small else examples
    )
