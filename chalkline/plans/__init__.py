"""Batch jobs. Each takes a session, a source of tables and its own options.

A module named ``*_sql`` states the results of the jobs beside it as plain DuckDB SQL, for their
default options. The tests hold every job to its SQL.
"""
