"""Entry point for ``python -m marketmart`` and ``spark-submit``."""

import sys

from marketmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
