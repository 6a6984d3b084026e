"""Entry point for ``python -m faultwatch``."""

import sys

from faultwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
