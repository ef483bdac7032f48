"""Entry point for `python -m rosterforge` and `spark-submit`."""

import sys

from rosterforge.cli import main

if __name__ == "__main__":
    sys.exit(main())
