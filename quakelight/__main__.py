"""Entry point for ``python -m quakelight``."""

import sys

from quakelight.cli import main

sys.exit(main())
