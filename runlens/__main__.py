"""CLI entry point for `python -m runlens` and `spark-submit`."""

import sys

from runlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
