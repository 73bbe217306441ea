"""End-to-end jobs. Each takes a session and a folder holding the input tables as
``<folder>/<table>.parquet`` and returns its result as a DataFrame.

Jobs that write files (prepared CSV, prediction logs, saved models, stream output and
checkpoints) write under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""
