"""Entry point for ``python -m shelfpulse`` and for ``spark-submit``."""

import sys

from shelfpulse.cli import main

sys.exit(main())
