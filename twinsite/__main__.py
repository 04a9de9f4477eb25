"""CLI entry point. Run ``python -m twinsite`` or pass this file to ``spark-submit``."""

import sys

from twinsite.cli import main

sys.exit(main())
