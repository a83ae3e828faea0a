"""Entry point for ``python -m macropanel`` and ``spark-submit``."""

import sys

from macropanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
