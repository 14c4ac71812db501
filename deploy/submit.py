"""Entry point for ``spark-submit``; application arguments go to the ``playledger`` CLI."""

import sys

from playledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
