"""Every job and report, exposed as a function of ``(spark, folder)`` over a ledger export.

The export is read-only. Jobs that write run in a scratch namespace against copies of the tables
they modify, and their results are read back from there. Each ``*_sql`` module provides an
independent reference implementation in DuckDB SQL, and the tests compare the two.
"""
