"""Batch jobs for the user-registration star schema, grouped by area.

Functions that take ``(spark, data_dir)`` run a job on the tables in a directory and return its
result. They write to a new workspace, so the input directory is never modified. The other functions
take DataFrames, tables and directories, and do modify any warehouse passed to them. Each area's
``duckdb_sql`` module computes the same results in plain SQL, as an independent check.
"""
