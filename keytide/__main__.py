"""Entry point for ``python -m keytide`` and ``spark-submit``."""

import sys

from keytide.cli import main

if __name__ == "__main__":
    sys.exit(main())
