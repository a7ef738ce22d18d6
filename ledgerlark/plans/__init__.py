"""The jobs, their runner and log, merges, reports, replays and rule checks.

``queries`` holds one function per job or report that reads a folder of
tables; ``sql`` holds DuckDB statements that state what each one returns.
"""
