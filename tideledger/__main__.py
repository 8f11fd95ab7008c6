"""Entry point for ``python -m tideledger`` and ``spark-submit``."""

import sys

from tideledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
