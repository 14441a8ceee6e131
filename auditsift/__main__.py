"""CLI entry point for ``python -m auditsift`` and ``spark-submit``."""

import sys

from auditsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
