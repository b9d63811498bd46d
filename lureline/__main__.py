"""Entry point for ``python -m lureline`` and for ``spark-submit``."""

import sys

from lureline.cli import main

if __name__ == "__main__":
    sys.exit(main())
