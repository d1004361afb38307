"""Risk models. A sample table has a ``features`` array, a binary (0/1) ``label`` and row identifier columns."""
