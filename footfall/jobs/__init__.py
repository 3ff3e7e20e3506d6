"""Entry points of the form ``job(spark, tables_dir) -> DataFrame``.

Each reads the raw tables below ``tables_dir`` with their declared schemas and returns the
result of one plan. Jobs that write (the cleaning and reporting jobs, exports, merges and
streams) put their output below the session's shared checkpoint folder and return what they
read back or a summary of what they wrote.
"""
