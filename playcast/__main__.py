"""CLI entry point for ``python -m playcast`` and ``spark-submit``."""

import sys

from playcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
