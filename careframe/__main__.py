"""Entry point for ``python -m careframe`` and ``spark-submit``."""

import sys

from careframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
