"""Entry point for `python -m reeltally` and for spark-submit."""

import sys

from reeltally.cli import main

if __name__ == "__main__":
    sys.exit(main())
