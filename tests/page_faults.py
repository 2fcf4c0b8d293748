"""Measure page faults to check whether a fresh worker process reuses memory for temporary arrays."""

import subprocess
import sys
from pathlib import Path

_PAGE_FAULT_SCRIPT = """
import resource
import numpy as np
{first_step}
for _ in range(4):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    arrays = [np.ones(250_000) for _ in range(12)]
    del arrays
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


def measure_page_faults_per_batch(setup_code):
    """Run ``setup_code`` in a subprocess and return the minor page faults per 24 MB batch of arrays after warm-up."""
    command = [sys.executable, "-c", _PAGE_FAULT_SCRIPT.format(first_step=setup_code)]
    return int(subprocess.check_output(command, cwd=Path(__file__).parents[1]))
