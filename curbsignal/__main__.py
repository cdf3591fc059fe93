"""CLI entry point for ``python -m curbsignal`` and ``spark-submit``."""

import sys

from curbsignal.cli import main

if __name__ == "__main__":
    sys.exit(main())
