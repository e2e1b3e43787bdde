"""Entry point for ``python -m edgemate`` and ``spark-submit edgemate/__main__.py``."""

import sys

from edgemate.cli import main

sys.exit(main())
