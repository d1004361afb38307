"""Command-line entry point for the corpus queries: ``python -m quakelight.llm NAME --data FOLDER``."""

import sys

from quakelight.cli import main, discover_entry_points
from quakelight.llm import queries

sys.exit(main(["run", *sys.argv[1:]], functions=discover_entry_points(queries)))
