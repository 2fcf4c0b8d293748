"""Tests for worker memory usage during tree training."""

from tests.page_faults import measure_page_faults_per_batch

TREE_LEVEL_SCRIPT = """
from shelfpulse.models.histograms import DRAW_BITS, Growth, Slice, Tree, sum_slice
growth = Growth((2,), 1, 1, 1, 1.0, np.array([0, 2**DRAW_BITS]), 1.0)
sum_slice(growth, Tree.root(0), Slice(np.zeros(1, np.uint64), np.ones(1), np.zeros((1, 1), np.uint8)))
"""


def test_histogram_aggregation_reuses_worker_memory():
    assert measure_page_faults_per_batch(TREE_LEVEL_SCRIPT) < 100
