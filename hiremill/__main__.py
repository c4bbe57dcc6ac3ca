"""Entry point for ``python -m hiremill`` and ``spark-submit``."""

import sys

from hiremill.cli import main

if __name__ == "__main__":
    sys.exit(main())
