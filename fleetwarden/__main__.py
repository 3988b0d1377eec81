"""Run with `python -m fleetwarden` or `spark-submit`."""

import sys

from fleetwarden.cli import main

if __name__ == "__main__":
    sys.exit(main())
