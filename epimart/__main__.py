"""Entry point for `python -m epimart` and `spark-submit`."""

import sys

from epimart.cli import main

if __name__ == "__main__":
    sys.exit(main())
