"""Entry point for python -m cardgauge and for spark-submit."""

import sys

from cardgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
