"""Entry point for `python -m yieldloom` and for spark-submit."""

import sys

from yieldloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
