"""CLI entry point for `python -m patronlake` and `spark-submit`."""

import sys

from patronlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
