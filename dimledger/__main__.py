"""Entry point for `python -m dimledger` and `spark-submit`."""

import sys

from dimledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
