"""Tests for Python worker garbage collection overhead between the many short tasks of a model fit."""

import subprocess
import sys
from pathlib import Path

import pytest

from tests.test_tree_memory import TREE_LEVEL_SCRIPT

GRADIENT_STEP_SCRIPT = """
from shelfpulse.models.logistic import Block, Point, _gradient_and_loss
one = np.ones(1, np.int32)
_gradient_and_loss(Point(np.zeros(3), np.ones(2), np.ones(2)), Block(one, one, np.ones(1), one, one))
"""

TWO_TASK_GC_SCRIPT = """
import gc
import numpy as np
{step}
cycle = []
cycle.append(cycle)
{step}
del cycle
print(gc.collect(), len(gc.get_objects()))
"""


@pytest.mark.parametrize(
    "step", [TREE_LEVEL_SCRIPT, GRADIENT_STEP_SCRIPT], ids=["trees", "logistic"]
)
def test_gc_collects_cycles_without_traversing_imported_modules(step):
    command = [sys.executable, "-c", TWO_TASK_GC_SCRIPT.format(step=step)]
    n_collected, n_tracked = map(
        int, subprocess.check_output(command, cwd=Path(__file__).parents[1]).split()
    )
    assert n_collected > 0
    assert n_tracked < 1_000
