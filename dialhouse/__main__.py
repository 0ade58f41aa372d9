"""Entry point for ``python -m dialhouse`` and for spark-submit."""

import sys

from dialhouse.cli import main

sys.exit(main())
