"""End-to-end jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler runs. Jobs that publish tables write them
under the session's shared checkpoint folder (``spark.checkpoint.dir``) at
deterministic paths, so a rerun replaces what the previous run wrote.
"""
