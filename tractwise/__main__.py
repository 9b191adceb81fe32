"""CLI entry point for ``python -m tractwise``."""

import sys

from tractwise.cli import main

sys.exit(main())
