"""Named queries. Each takes a SparkSession and a data directory with one ``<table>.parquet`` per input table.

Non-streaming queries also accept ``images`` and ``datas`` directories in place of the two archives.
Queries that run jobs write to a new scratch directory and do not modify the data directory.
"""
