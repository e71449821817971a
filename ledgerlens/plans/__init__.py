"""Named jobs.  Each takes a session and the folder holding the bank tables
(``<folder>/<table>.parquet``), runs one business question with its
parameters and returns the result as a DataFrame.  Jobs that must leave
files behind write them under ``spark.checkpoint.dir`` in a fresh run folder.

Some modules also carry the question as DuckDB SQL over the same tables
(constants ending in ``_SQL``); the tests compare the two.
"""
