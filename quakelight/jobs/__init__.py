"""Jobs that persist their results. Each takes a session and an input data directory, and returns its main table.

Results are written to the store at ``output`` and models to ``model_dir``. If these are omitted, a job uses the
shared checkpoint directory, which is convenient for trial runs. As with the queries, each ``*_sql`` module holds the
reference SQL for the corresponding jobs.
"""
