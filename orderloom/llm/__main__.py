"""Entry point for ``python -m orderloom.llm`` and for ``spark-submit``."""

import sys

from orderloom.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
