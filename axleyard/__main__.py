"""CLI entry point for ``python -m axleyard`` and ``spark-submit``."""

import sys

from axleyard.cli import main

sys.exit(main())
