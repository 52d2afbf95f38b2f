"""CLI entry point for ``python -m propensa`` and ``spark-submit``."""

import sys

from propensa.cli import main

if __name__ == "__main__":
    sys.exit(main())
