"""Entry point for ``python -m locuslake`` and ``spark-submit``."""

import sys

from locuslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
