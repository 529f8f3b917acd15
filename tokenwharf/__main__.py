"""CLI entry point. Run with `python -m tokenwharf`, or pass this file to spark-submit."""

import sys

from tokenwharf.cli import main

if __name__ == "__main__":
    sys.exit(main())
