"""Run a job with ``python -m orderloom`` or ``spark-submit``."""

import sys

from orderloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
