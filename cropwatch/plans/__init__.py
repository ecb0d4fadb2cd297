"""Jobs: each reads the input tables from a data folder and returns a DataFrame.

Every job here takes ``(spark, data_dir)`` plus keyword parameters, runs on whole
tables, and rounds doubles to six places for reporting.  The ``*_SQL`` constants
beside them state the same results in plain SQL over the input tables; the test
suite runs them in DuckDB and compares.
"""
