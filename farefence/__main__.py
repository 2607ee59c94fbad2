"""CLI entry point for ``python -m farefence`` and spark-submit."""

import sys

from farefence.cli import main

sys.exit(main())
