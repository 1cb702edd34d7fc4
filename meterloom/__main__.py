"""Entry point for ``python -m meterloom`` and for ``spark-submit``."""

import sys

from meterloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
