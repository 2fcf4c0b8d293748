"""Reduce allocation and garbage collection overhead in Python workers that run NumPy tasks."""

from __future__ import annotations

import gc
from functools import cache

import numpy as np

# Just under the upper limit of glibc's dynamic mmap threshold.
REUSED_BYTES = 31 * 1024 * 1024


@cache
def reuse_freed_memory() -> None:
    """Let this process reuse the memory of temporary arrays across batches.

    glibc releases free memory beyond twice the largest array freed so far, and those pages must then be mapped again.
    Allocating and freeing one large, untouched array raises that trim threshold. Other allocators are unaffected.
    """
    np.empty(REUSED_BYTES, np.uint8)


@cache
def prepare_for_short_tasks() -> None:
    """Enable memory reuse and exclude the objects loaded so far from garbage collection.

    A worker collects garbage after every task, and traversing all imported modules takes longer than one training
    iteration. This runs once per process, so garbage from later tasks is still collected.
    """
    reuse_freed_memory()
    gc.collect()
    gc.freeze()
