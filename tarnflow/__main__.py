"""CLI entry point. Run `python -m tarnflow` or pass this file to `spark-submit`."""

import sys

from tarnflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
