"""Entry point for ``python -m fieldops`` and ``spark-submit``."""

import sys

from fieldops.cli import main

if __name__ == "__main__":
    sys.exit(main())
