"""CLI entry point for ``python -m martflow`` and ``spark-submit``."""

import sys

from martflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
