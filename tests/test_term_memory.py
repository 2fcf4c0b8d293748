"""Tests for worker memory usage when counting terms or scoring reviews."""

import pytest

from tests.page_faults import measure_page_faults_per_batch

# The review text is synthetic.
TERM_BATCH_SCRIPT = """
import pyarrow as pa
from shelfpulse.functions.term_arrays import known_term_counts, term_totals
texts = pa.array(["good cream"])
"""


@pytest.mark.parametrize(
    "step", ["term_totals(texts, True)", "known_term_counts(texts, texts, True)"]
)
def test_term_counting_reuses_worker_memory(step):
    assert measure_page_faults_per_batch(TERM_BATCH_SCRIPT + step) < 100
