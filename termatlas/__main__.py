"""Entry point for `python -m termatlas` and spark-submit."""

import sys

from termatlas.cli import main

sys.exit(main())
