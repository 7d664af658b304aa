"""CLI entry point. Run with ``python -m tillhouse`` or pass this script to spark-submit."""

import sys

from tillhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
